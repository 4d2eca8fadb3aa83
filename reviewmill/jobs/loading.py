"""Jobs that load dumps and feeds into the warehouse's append-only business and review tables.

Loads are idempotent: only new rows are appended, so an interrupted or partially failed job is safe to rerun. A failed
dataset is logged and does not block the others. `now` overrides the audit log timestamp.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    count,
    count_distinct,
    length,
    lit,
    zeroifnull,
)

from reviewmill import schemas
from reviewmill.jobs.run import DAYS_REPLACED, AuditEntry, Run
from reviewmill.jobs.updates import ReviewUpdates
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.incremental import Batch
from reviewmill.operators.reviews import drop_null_text, with_integer_hour
from reviewmill.operators.sentiment import SentimentModel, score
from reviewmill.plans.brand import BrandTables, load_default_model
from reviewmill.session import run_concurrently
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.changes import FileChanges
from reviewmill.sources.inputs import InputsLike, checked, read_feed_date_range
from reviewmill.sources.readers import read_csv
from reviewmill.sources.side_tables import update_id_table
from reviewmill.sources.warehouse import (
    G_BUSINESSES,
    G_REVIEWS,
    SCORED_REVIEWS,
    STREAMED_Y_REVIEWS,
    TABLES,
    Y_BUSINESSES,
    Y_REVIEWS,
    Table,
    Warehouse,
    feed_days_table,
)

__all__ = [
    "load_history",
    "table_summary",
    "load_feeds",
    "daily_refresh",
    "backfill_feed_days",
    "feed_days_summary",
    "reload_table_from_csv",
    "compact_table",
]


def load_history(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    study: Study = DEFAULT_STUDY,
    now: datetime | None = None,
) -> Run:
    """Conform both providers' listings and review dumps and load them into their four tables.

    The listings are small, so they are conformed in full. A rerun reads only new and changed dump files, unless a store
    added since the last run needs a backfill from the other files.
    """
    run = Run(Warehouse(spark, warehouse), now)
    brand = BrandTables(spark, checked(data), study)
    updates = ReviewUpdates(run, brand, partial(FileChanges, spark, brand.data))

    def load_reviews(table: Table) -> None:
        with run.step(table):
            updates.load_dump(table, "dump-files")

    load_listings = partial(
        run.load_each,
        {Y_BUSINESSES: brand.y_businesses, G_BUSINESSES: brand.g_businesses},
    )
    run_concurrently(
        spark,
        load_listings,
        partial(load_reviews, Y_REVIEWS),
        partial(load_reviews, G_REVIEWS),
    )
    return run


def table_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the row count, distinct store count and total text length of each business and review table."""

    def compute_stats(table: Table) -> DataFrame:
        text_chars = F.sum(length("text")) if "text" in table.schema.names else lit(0)
        return (
            Warehouse(spark, warehouse)
            .read(table)
            .agg(
                count("*").alias("table_rows"),
                count_distinct("business_id").alias("stores"),
                zeroifnull(text_chars).cast("long").alias("text_chars"),
            )
        )

    tables = G_BUSINESSES, Y_BUSINESSES, G_REVIEWS, Y_REVIEWS
    return union_with_label(
        {table.name: compute_stats(table) for table in tables}, "dataset"
    )


def load_feeds(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    study: Study = DEFAULT_STUDY,
    now: datetime | None = None,
) -> Run:
    """Merge both feeds into the review tables and verify that all of their reviews are present.

    G place IDs are mapped using the `crosswalk` dataset in `data`, or a crosswalk built from the listings if there is
    none. A rerun reads only new and changed files, unless a place added to the crosswalk needs a backfill.
    """
    run = Run(Warehouse(spark, warehouse), now)
    brand = BrandTables(spark, checked(data), study)
    updates = ReviewUpdates(run, brand, partial(FileChanges, spark, brand.data))

    def merge_feed(feed: str, table: Table) -> None:
        with run.step(table, feed):
            updates.load_feed(table, "feed-files")

    run_concurrently(
        spark,
        partial(merge_feed, "g_feed", G_REVIEWS),
        partial(merge_feed, "y_feed", Y_REVIEWS),
    )
    return run


def daily_refresh(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    day: date,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    now: datetime | None = None,
) -> Run:
    """Load and score new reviews from feed items fetched on or after `day`, regardless of review date.

    The reviews to score are derived from the stored tables, so a rerun recovers from an interruption between loading
    and scoring. Table reads are pruned to the months in the batch, and feeds in `day-folders` skip earlier days.
    """
    run = Run(Warehouse(spark, warehouse), now)
    with_sentiment = partial(score, model=model or load_default_model(spark, data))

    def refresh_feed(
        feed: str, table: Table, conform: Callable[[BrandTables], DataFrame]
    ) -> None:
        with run.step(table, feed):
            recent_inputs = checked(data).using(
                **{feed: read_feed_date_range(spark, checked(data), feed, day)}
            )
            batch = Batch.of(
                conform(BrandTables(spark, recent_inputs, study)), table.partition_by
            )
            run.load(table, batch, dataset=feed)
            if batch.size:
                run.verify(table, batch, dataset=feed)
                stored_df = batch.stored_in(
                    run.warehouse.read_to_compare(table, partitions=batch.partitions)
                )
                run.load(
                    SCORED_REVIEWS,
                    with_integer_hour(drop_null_text(stored_df)),
                    finish=with_sentiment,
                )

    run_concurrently(
        spark,
        partial(refresh_feed, "g_feed", G_REVIEWS, BrandTables.g_feed),
        partial(refresh_feed, "y_feed", Y_REVIEWS, BrandTables.y_feed),
    )
    return run


def backfill_feed_days(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    first_day: date = date.min,
    last_day: date = date.max,
    now: datetime | None = None,
) -> Run:
    """Overwrite the `*_feed_days` partitions in the given date range with the raw items from both feeds.

    Use this to reingest late or incomplete days. Other days are neither read nor rewritten, and a day with no
    documents is stored as empty.
    """
    run = Run(Warehouse(spark, warehouse), now)

    def backfill(feed: str) -> None:
        table = feed_days_table(feed)
        with run.step(table):
            items = read_feed_date_range(
                spark, checked(data), feed, first_day, last_day
            ).withColumn("run_id", lit(run.run_id))
            rows_loaded = run.warehouse.replace_partitions(
                table, items, lambda day: f"{first_day}" <= day <= f"{last_day}"
            )
            run.record(AuditEntry(table.name, DAYS_REPLACED, rows_loaded))

    run_concurrently(spark, *(partial(backfill, feed) for feed in schemas.FEEDS))
    return run


def feed_days_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the run ID and the counts of items, distinct stores and non-null entries per source and fetch date."""

    def compute_stats(feed: str, store_id_col: str) -> DataFrame:
        return (
            Warehouse(spark, warehouse)
            .read(feed_days_table(feed))
            .groupBy("fetch_date")
            .agg(
                count("*").alias("items"),
                count_distinct(store_id_col).alias("stores"),
                zeroifnull(F.sum(array_size(array_compact("reviews")))).alias(
                    "entries"
                ),
                F.max("run_id").alias("run_id"),
            )
        )

    return union_with_label(
        {
            "G": compute_stats("g_feed", "place_id"),
            "Y": compute_stats("y_feed", "business_id"),
        },
        "source",
    )


def _overwrite_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    stored_df = warehouse.replace(table, rows)
    update_id_table(warehouse, table)
    return stored_df


def reload_table_from_csv(
    spark: SparkSession, csv: str, warehouse: str, table: str
) -> DataFrame:
    """Overwrite the given table with a CSV export. A missing or invalid export leaves the table unchanged."""
    return _overwrite_table(
        Warehouse(spark, warehouse),
        TABLES[table],
        read_csv(spark, csv, TABLES[table].schema),
    )


def compact_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Compact a table's many small loads into a single load. Stop all writers to the table first."""
    target_warehouse = Warehouse(spark, warehouse)
    full_table = STREAMED_Y_REVIEWS if table == Y_REVIEWS.name else TABLES[table]
    return _overwrite_table(
        target_warehouse, full_table, target_warehouse.read(full_table)
    ).select(*TABLES[table].schema.names)
