"""Jobs that conform individual datasets.

Jobs that build a table overwrite it in the warehouse at `warehouse` (a new warehouse by default) and return the stored
table. Records that cannot be conformed are counted and logged.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from reviewmill import schemas
from reviewmill.jobs.run import open_warehouse
from reviewmill.operators import feeds, places
from reviewmill.operators.listings import SUSPECT_STATE_CODE
from reviewmill.operators.reviews import DedupeMode, y_dump_records
from reviewmill.operators.spatial import COORDINATES
from reviewmill.plans.brand import BrandTables
from reviewmill.session import (
    checkpoint_with_metrics,
    run_concurrently,
    get_output_path,
)
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike, checked, read, validate_target_path
from reviewmill.sources.warehouse import (
    G_BUSINESSES,
    G_REVIEWS,
    Y_BUSINESSES,
    Y_REVIEWS,
)
from reviewmill.sources.writers import write_csv, write_parquet

__all__ = [
    "conform_g_businesses",
    "conform_y_businesses",
    "conform_g_reviews",
    "conform_y_reviews",
    "conform_g_reviews_clean_deduped",
    "conform_y_reviews_deduped",
    "build_crosswalk",
    "conform_g_feed",
    "conform_y_feed",
    "resolve_states",
]

logger = logging.getLogger(__name__)


def conform_g_businesses(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the G business table from the brand's open stores, parsing addresses into city, state and postal code."""
    businesses = BrandTables(spark, checked(data), study).g_businesses()
    return open_warehouse(spark, warehouse).replace(G_BUSINESSES, businesses)


def conform_y_businesses(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the Y business table from the brand's stores, using coordinates to correct the suspect state code."""
    businesses = BrandTables(spark, checked(data), study).y_businesses()
    stored_df = open_warehouse(spark, warehouse).replace(Y_BUSINESSES, businesses)
    unresolved_count = (
        stored_df.filter(col("state") == SUSPECT_STATE_CODE)
        .select(*COORDINATES)
        .distinct()
        .count()
    )
    logger.info(
        "%d coordinate pairs with state %s found no state",
        unresolved_count,
        SUSPECT_STATE_CODE,
    )
    return stored_df


def conform_g_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
    stores: Collection[str] | None = None,
) -> DataFrame:
    """Build the G review table from distinct reviews with text, for the brand's open stores or the given `stores`."""
    reviews = BrandTables(spark, checked(data), study).g_reviews(stores=stores)
    return open_warehouse(spark, warehouse).replace(G_REVIEWS, reviews)


def conform_y_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the Y review table from the brand's reviews with a valid date in the study years, keeping duplicates."""
    brand = BrandTables(spark, checked(data), study)
    reviews = brand.y_reviews()
    invalid_date_df = y_dump_records(brand.y_dump).filter("posted IS NULL")
    stored_df, invalid_date_count = run_concurrently(
        spark,
        lambda: open_warehouse(spark, warehouse).replace(Y_REVIEWS, reviews),
        invalid_date_df.count,
    )
    logger.info("%d of the brand's Y reviews had no valid date", invalid_date_count)
    return stored_df


def conform_g_reviews_clean_deduped(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the brand's G reviews for analysis, deduplicated ignoring case and punctuation."""
    return BrandTables(spark, data, study).g_reviews(DedupeMode.CLEAN_TEXT)


def conform_y_reviews_deduped(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the brand's Y reviews for analysis, with duplicate posts removed."""
    brand = BrandTables(spark, data, study)
    null_counts = {
        column: count_if(isnull(column)) for column in schemas.Y_REVIEW.names
    }
    (reviews, metrics), count_before_dedupe = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(
            brand.y_reviews(DedupeMode.RAW_TEXT), rows=count("*"), **null_counts
        ),
        brand.y_reviews().count,
    )
    logger.info(
        "%d duplicate rows were removed", count_before_dedupe - metrics.pop("rows")
    )
    logger.info("nulls per column: %s", metrics)
    return reviews


def build_crosswalk(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    out: str | None = None,
) -> DataFrame:
    """Map each of the brand's G listings to its place ID in the G feed.

    Writes the mapping to `out/crosswalk` and the unmatched addresses to `out/unmatched`, both as CSV.
    """
    crosswalk_path = get_output_path(spark, out, "crosswalk")
    unmatched_path = get_output_path(spark, out, "unmatched")
    is_unmatched = col("place_id") == places.MISSING_PLACE_ID
    match_results = BrandTables(spark, checked(data), study).crosswalk()
    match_results, metrics = checkpoint_with_metrics(
        match_results, unmatched=count_if(is_unmatched)
    )
    crosswalk = match_results.select(*schemas.CROSSWALK.names)
    run_concurrently(
        spark,
        lambda: write_csv(crosswalk, crosswalk_path),
        lambda: write_csv(
            match_results.filter(is_unmatched).select("business_id", "address"),
            unmatched_path,
        ),
    )
    logger.info(
        "%d addresses have no candidate; see %s", metrics["unmatched"], unmatched_path
    )
    return crosswalk


def conform_g_feed(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Convert the brand's distinct G feed entries with text to review rows, mapping place IDs to store IDs."""
    brand = BrandTables(spark, checked(data), study)
    (entries, metrics), stores = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(
            feeds.g_entries(brand.raw("g_feed")), undated=count_if(isnull("posted"))
        ),
        lambda: brand.feed_stores,
    )
    logger.info("%d entries of G's feed had no valid date", metrics["undated"])
    return feeds.conform_g_entries(entries, stores)


def conform_y_feed(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Convert every Y feed entry to a review row, parsing the rating from its label."""
    reviews, metrics = checkpoint_with_metrics(
        BrandTables(spark, checked(data)).y_feed(),
        undated=count_if(isnull("year")),
        unrated=count_if(isnull("stars")),
    )
    logger.info(
        "%(undated)d entries of Y's feed had no valid date and %(unrated)d no valid rating",
        metrics,
    )
    return reviews


def resolve_states(
    spark: SparkSession, data: InputsLike, max_km: float = 50.0, out: str | None = None
) -> DataFrame:
    """Resolve each G listing's state from its address or coordinates, and write Parquet output to `out/g_listings`."""
    listings, state_codes, gazetteer = (
        read(spark, checked(data), name)
        for name in ("g_businesses", "state_codes", "gazetteer")
    )
    resolved_df = places.resolve_states(listings, state_codes, gazetteer, max_km)
    stored_df = write_parquet(
        resolved_df,
        validate_target_path(
            spark, data, "g_businesses", get_output_path(spark, out, "g_listings")
        ),
    )
    unresolved_count = (
        stored_df.filter("state_code IS NULL").select(*COORDINATES).distinct().count()
    )
    logger.info("%d coordinate pairs found no state", unresolved_count)
    return stored_df.select("gmap_id", "address", "state_code", "method")
