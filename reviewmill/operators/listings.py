"""Conform both providers' store listings to a common business schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reviewmill import schemas
from reviewmill.functions.fields import parse_address, map_lenient, map_strict
from reviewmill.functions.text import slug, strip
from reviewmill.operators.places import with_geocoded

# G's opening status for a permanently closed store.
CLOSED_STATUS = "Permanently closed"

# A state code that Y often assigns to stores located elsewhere.
SUSPECT_STATE_CODE = "AB"


def filter_by_brand(listings: DataFrame, brand: str) -> DataFrame:
    """Return the listings whose name exactly matches `brand`."""
    return listings.filter(col("name") == brand)


def drop_permanently_closed(g_listings: DataFrame) -> DataFrame:
    """Drop permanently closed G listings. G stores the opening status in `state`; unknown statuses are kept."""
    return g_listings.filter(~col("state").eqNullSafe(CLOSED_STATUS))


def with_address_parts(g_listings: DataFrame) -> DataFrame:
    """Parse the address into `city` (as a slug), `state` and `postal_code`, overwriting the opening status."""
    return g_listings.withColumns(parse_address("address", "name")).withColumn(
        "city", slug(strip("city"))
    )


def conform_g_listings(
    g_listings: DataFrame, state_names: Mapping[str, str]
) -> DataFrame:
    """Conform G's listings to the business schema. Drops exact duplicates but keeps recrawls with changed values."""
    column_mapping = {
        "gmap_id": "business_id",
        "avg_rating": "stars",
        "num_of_reviews": "review_count",
    }
    parsed_df = g_listings.withColumnsRenamed(column_mapping).withColumns(
        parse_address("address", "name")
    )
    deduped_df = (
        parsed_df.withColumn("source", lit("G"))
        .selectExpr(*schemas.BUSINESS.names)
        .distinct()
    )
    return deduped_df.withColumns(
        {"city": slug(strip("city")), "state": map_lenient(col("state"), state_names)}
    )


def conform_y_listings(
    y_listings: DataFrame,
    state_names: Mapping[str, str],
    gazetteer: DataFrame,
    max_km: float,
) -> DataFrame:
    """Conform Y's listings to the business schema.

    Unmapped state codes become null. `SUSPECT_STATE_CODE` is corrected by reverse geocoding where possible.
    """
    geocoded_df = with_geocoded(
        y_listings, col("state") == SUSPECT_STATE_CODE, gazetteer, "state_name", max_km
    )
    mapped_state = map_strict(
        col("state"), {**state_names, SUSPECT_STATE_CODE: SUSPECT_STATE_CODE}
    )
    columns = {
        "city": slug("city"),
        "state": coalesce(slug("geocoded"), mapped_state),
        "source": lit("Y"),
    }
    return geocoded_df.withColumns(columns).selectExpr(*schemas.BUSINESS.names)
