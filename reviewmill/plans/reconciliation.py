"""Reconciliation reports that compare listing review counts with the dumps, and feeds with stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from reviewmill.operators import feeds
from reviewmill.operators.columns import union_by_name, union_with_label
from reviewmill.operators.incremental import Batch
from reviewmill.operators.reviews import drop_null_text
from reviewmill.plans.brand import BrandTables, union_dump_records
from reviewmill.session import checkpoint_with_metrics, run_concurrently
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike, read, scan
from reviewmill.sources.warehouse import G_REVIEWS, Y_REVIEWS, Warehouse

__all__ = [
    "listed_versus_collected",
    "probe_existing_reviews",
    "verify_feed_load",
    "unmatched_feed_places",
]


def listed_versus_collected(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Return each store's listed review count, its review count in the dump, and the difference.

    Listings and reviews are unioned and aggregated together, which avoids join skew from high-volume stores.
    """
    listed_counts = {
        "G": read(spark, data, "g_businesses").selectExpr(
            "gmap_id AS business_id", "num_of_reviews AS listed"
        ),
        "Y": read(spark, data, "y_businesses").selectExpr(
            "business_id", "review_count AS listed"
        ),
    }
    listings = union_with_label(listed_counts, "source").withColumn(
        "is_listing", lit(True)
    )
    records = union_dump_records(
        scan(spark, data, "g_reviews"), read(spark, data, "y_reviews")
    )
    combined = union_by_name(
        [listings, records.selectExpr("source", "business_id", "false AS is_listing")]
    )
    store_counts = combined.groupBy("source", "business_id").agg(
        expr("bool_or(is_listing) AS is_listed"),
        expr("max(listed) AS listed"),
        expr("count_if(NOT is_listing) AS collected"),
    )
    return store_counts.withColumn("gap", expr("listed - collected"))


def probe_existing_reviews(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the brand's Y reviews that the Y feed could redeliver, based on store and user IDs, with their count."""
    brand = BrandTables(spark, data, study)
    batch = Batch.of(brand.y_feed().select("business_id", "user_id"))
    overlap, metrics = checkpoint_with_metrics(
        batch.overlap_with(brand.y_reviews()), rows=count("*")
    )
    return overlap.withColumn("overlap_rows", lit(metrics["rows"]).cast("long"))


def count_missing_feed_reviews(
    brand: BrandTables, g_target: DataFrame, y_target: DataFrame
) -> DataFrame:
    """Count feed reviews per source and month, and how many are missing from the target review tables."""

    def reconcile(feed: DataFrame, target: DataFrame) -> DataFrame:
        return Batch.of(feed, ("year", "month")).reconcile(
            target, ["source", "year", "month"]
        )

    checks = lambda: reconcile(brand.g_feed(), g_target), lambda: reconcile(
        brand.y_feed(), y_target
    )
    return union_by_name(run_concurrently(brand.spark, *checks))


def verify_feed_load(
    spark: SparkSession, data: InputsLike, warehouse: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count feed reviews not yet loaded into the warehouse, per source and month. This check is read-only."""
    target = Warehouse(spark, warehouse)
    return count_missing_feed_reviews(
        BrandTables(spark, data, study), target.read(G_REVIEWS), target.read(Y_REVIEWS)
    )


def unmatched_feed_places(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the G feed place IDs with no match in the crosswalk. Their reviews are dropped on every load.

    `entries` counts feed entries with non-null text, including duplicates; `last_fetched` is their latest fetch date.
    """
    brand = BrandTables(spark, data, study)
    by_place = drop_null_text(feeds.g_entries(brand.raw("g_feed"))).groupBy("store_key")
    place_stats = by_place.agg(
        count("*").alias("entries"),
        F.max("fetched_at").cast("date").alias("last_fetched"),
    )
    known_keys = brand.feed_stores.table.select("store_key").distinct()
    return place_stats.join(known_keys, "store_key", "left_anti").withColumnRenamed(
        "store_key", "place_id"
    )
