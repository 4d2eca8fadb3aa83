"""Address parsing, reverse geocoding and cross-provider entity resolution for store listings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from reviewmill.operators import matching
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.listings import filter_by_brand, with_address_parts
from reviewmill.operators.places import reverse_geocode
from reviewmill.operators.spatial import COORDINATES
from reviewmill.plans.brand import BrandTables
from reviewmill.session import checkpoint_with_metrics
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike, read

__all__ = [
    "parse_addresses",
    "reverse_geocode_listings",
    "shared_names",
    "match_by_name",
    "link_store_listings",
    "store_ratings_across_providers",
]

logger = logging.getLogger(__name__)


def _read_all_listings(spark: SparkSession, data: InputsLike) -> DataFrame:
    listings = {
        "G": read(spark, data, "g_businesses").selectExpr(
            "gmap_id AS business_id", "name", *COORDINATES
        ),
        "Y": read(spark, data, "y_businesses").selectExpr(
            "business_id", "name", *COORDINATES
        ),
    }
    return union_with_label(listings, "source")


def _read_y_listings_by_category(
    spark: SparkSession, data: InputsLike, pattern: str
) -> DataFrame:
    return read(spark, data, "y_businesses").filter(col("categories").rlike(pattern))


def parse_addresses(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Parse the city, state and postal code from each G listing's address."""
    parsed = with_address_parts(read(spark, data, "g_businesses"))
    return parsed.select("gmap_id", "address", "city", "state", "postal_code")


def reverse_geocode_listings(
    spark: SparkSession, data: InputsLike, max_km: float = 50.0
) -> DataFrame:
    """Look up the state of each distinct store location using the nearest gazetteer point within `max_km`."""
    listings = _read_all_listings(spark, data).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    locations = listings.groupBy(*COORDINATES).agg(count("*").alias("listings"))
    geocoded = locations.join(
        reverse_geocode(listings, read(spark, data, "gazetteer"), max_km),
        COORDINATES,
        "left",
    )
    result, metrics = checkpoint_with_metrics(
        geocoded.select(*locations.columns, "point_id", "state_code", "distance_km"),
        misses=count_if(isnull("point_id")),
    )
    logger.info("%d coordinate pairs found no state", metrics["misses"])
    return result


def shared_names(
    spark: SparkSession, data: InputsLike, pattern: str = "Beauty"
) -> DataFrame:
    """Return business names found in both G and Y, limited to Y listings whose categories match the regex `pattern`."""
    return matching.shared_names(
        _read_y_listings_by_category(spark, data, pattern),
        read(spark, data, "g_businesses"),
    )


def match_by_name(
    spark: SparkSession, data: InputsLike, pattern: str = "Beauty"
) -> DataFrame:
    """Find the nearest G listing with the same name for each Y listing whose categories match the regex `pattern`."""
    return matching.find_nearest_name_matches(
        _read_y_listings_by_category(spark, data, pattern),
        read(spark, data, "g_businesses"),
    )


def link_store_listings(
    spark: SparkSession, data: InputsLike, max_km: float = 0.2
) -> DataFrame:
    """Assign a shared `store_id` to listings from either provider that refer to the same physical store."""
    return matching.link_stores(_read_all_listings(spark, data), max_km)


def store_ratings_across_providers(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    max_km: float = 0.2,
) -> DataFrame:
    """Compare G and Y ratings for each of the brand's physical stores. `stars_gap` is the G mean minus the Y mean.

    All years are included. Stores rated on only one provider are kept, with a null `stars_gap`.
    """
    linked = matching.link_stores(
        filter_by_brand(_read_all_listings(spark, data), study.brand), max_km
    )
    aggregates = count("stars").alias("ratings"), F.sum("stars").alias("stars")
    listing_totals = (
        BrandTables(spark, data, study)
        .records()
        .groupBy("source", "business_id")
        .agg(*aggregates)
    )
    by_store = linked.join(listing_totals, ["source", "business_id"], "left").groupBy(
        "store_id", "store_listings"
    )

    def agg_ratings(source: str) -> tuple[Column, Column]:
        ratings, stars = (
            F.sum(when(col("source") == source, col(name)))
            for name in ("ratings", "stars")
        )
        prefix = source.lower()
        return zeroifnull(ratings).alias(f"{prefix}_ratings"), try_divide(
            stars, ratings
        ).alias(f"{prefix}_stars")

    return by_store.agg(*agg_ratings("G"), *agg_ratings("Y")).withColumn(
        "stars_gap", expr("g_stars - y_stars")
    )
