"""End-to-end pipeline from raw dumps and feeds to the table used by the dashboard and the topic explorer.

Bronze holds the `raw_*` tables, silver the business and review tables, and gold the `topic_input` table. Each layer is
built from the previous layer's stored tables, and every load is logged.

Runs are incremental. Reviews are a join of raw rows with stores, so the delta is the new raw rows joined with existing
stores, plus all raw rows joined with new stores. If there are no new rows or stores, no reviews are read.
Bronze files are sorted by store, so backfilling a new store's reviews reads only the pages that may contain them.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, struct

from reviewmill.jobs.backlog import Backlog
from reviewmill.jobs.run import REPLACED, AuditEntry, Run, open_warehouse
from reviewmill.jobs.updates import ReviewUpdates
from reviewmill.operators import reviews
from reviewmill.operators.columns import union_by_name
from reviewmill.operators.sentiment import SentimentModel, score
from reviewmill.plans.brand import BrandTables, load_default_model
from reviewmill.session import (
    checkpoint_with_metrics,
    run_concurrently,
    repartition_if_small,
)
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.changes import Changes, get_progress_dir
from reviewmill.sources.inputs import (
    InputsLike,
    Inputs,
    Location,
    as_inputs,
    checked,
    read,
)
from reviewmill.sources.warehouse import (
    G_BUSINESSES,
    G_REVIEWS,
    INGESTED_FILES,
    TOPIC_INPUT,
    Y_BUSINESSES,
    Y_REVIEWS,
    Table,
    raw_table,
)

__all__ = ["build_review_layers"]

# Maps each raw dataset to its store ID column.
BRONZE_KEYS = {
    "g_businesses": "gmap_id",
    "y_businesses": "business_id",
    "g_reviews": "gmap_id",
    "y_reviews": "business_id",
    "g_feed": "place_id",
    "y_feed": "business_id",
}


def _ingest(run: Run, data: Inputs, dataset: str) -> None:
    """Load a raw dataset. For file sources, read only files within the modification time range of the changed files.

    Files are marked as ingested only after their rows are written. An interruption between the two steps repeats the
    comparison on the next run, but creates no duplicates.
    """
    spark = run.warehouse.spark
    table = raw_table(dataset)
    source = data.source(dataset)

    def sort_by_store(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(BRONZE_KEYS[dataset])

    if not isinstance(source, Location) or not source.is_files:
        run.load(table, read(spark, data, dataset), sort_by_store)
        return
    files = source.files(spark).withColumn("dataset", lit(dataset))
    if run.warehouse.loads(table):
        files = files.join(
            run.warehouse.read(INGESTED_FILES), files.columns, "left_anti"
        )
        files, metrics = checkpoint_with_metrics(
            files, since=F.min("modified_millis"), until=F.max("modified_millis")
        )
        if metrics["since"] is None:
            run.skip(table)
            return
        data = data.using(
            **{
                dataset: replace(
                    source,
                    modified_since=metrics["since"],
                    modified_until=metrics["until"],
                )
            }
        )
    run.load(table, read(spark, data, dataset), sort_by_store)
    run.warehouse.append(INGESTED_FILES, files)


def _build_bronze(run: Run, data: InputsLike) -> Inputs:
    """Ingest the raw datasets unchanged and return inputs backed by the bronze tables."""

    def ingest(dataset: str) -> None:
        with run.step(raw_table(dataset)):
            _ingest(run, checked(data), dataset)

    run_concurrently(
        run.warehouse.spark, *(partial(ingest, dataset) for dataset in BRONZE_KEYS)
    )
    run.raise_on_failure()
    return as_inputs(data).using(
        **{dataset: run.warehouse.read(raw_table(dataset)) for dataset in BRONZE_KEYS}
    )


def _build_silver(run: Run, brand: BrandTables) -> None:
    """Conform the listings in full, as they are small, and load each provider's review dump before its feed."""
    updates = ReviewUpdates(
        run,
        brand,
        lambda dataset, progress_dir: Changes.of(
            run.warehouse, raw_table(dataset), progress_dir
        ),
    )

    def load_reviews(table: Table) -> None:
        with run.step(table):
            updates.load_dump(table, "dump")
            updates.load_feed(table, "feed")

    load_listings = partial(
        run.load_each,
        {G_BUSINESSES: brand.g_businesses, Y_BUSINESSES: brand.y_businesses},
    )
    run_concurrently(
        brand.spark,
        load_listings,
        partial(load_reviews, G_REVIEWS),
        partial(load_reviews, Y_REVIEWS),
    )
    run.raise_on_failure()


def _refresh_gold_locations(run: Run, businesses: DataFrame) -> None:
    """Rewrite gold, without rescoring, if a late-arriving listing changed the city or state of existing reviews."""
    gold_df = run.warehouse.read(TOPIC_INPUT)
    location = struct("city", "state")
    existing_locations = gold_df.select(
        "source", "business_id", location.alias("stored_place")
    ).distinct()
    if (
        not reviews.with_store_location(existing_locations, businesses)
        .filter(location != col("stored_place"))
        .isEmpty()
    ):
        run.warehouse.replace(
            TOPIC_INPUT,
            reviews.with_store_location(gold_df.drop("city", "state"), businesses),
        )
        Backlog(run.warehouse, TOPIC_INPUT).mark_done()
        row_count = run.warehouse.count(TOPIC_INPUT)
        run.record(AuditEntry(TOPIC_INPUT.name, REPLACED, row_count, row_count))


def _build_gold(run: Run, model: SentimentModel) -> None:
    warehouse = run.warehouse
    listing_tables = (G_BUSINESSES, Y_BUSINESSES)
    businesses = union_by_name(map(warehouse.read, listing_tables))

    def get_listing_changes() -> list[Changes]:
        return [
            Changes.of(
                warehouse, table, get_progress_dir(warehouse, TOPIC_INPUT, "places")
            )
            for table in listing_tables
        ]

    def enrich(unscored_df: DataFrame) -> DataFrame:
        return score(
            reviews.with_store_location(repartition_if_small(unscored_df), businesses),
            model,
        )

    with run.step(TOPIC_INPUT):
        needs_location_check = warehouse.count(TOPIC_INPUT) and any(
            changes.pending for changes in get_listing_changes()
        )
        Backlog(warehouse, TOPIC_INPUT).load(run, enrich)
        if needs_location_check:
            _refresh_gold_locations(run, businesses)
        for changes in get_listing_changes():
            changes.mark_done()
    run.raise_on_failure()


def build_review_layers(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Update the bronze, silver and gold layers, and summarise gold by source, state and year.

    The pipeline stops at the first layer that fails, so no layer is built from incomplete input. A rerun finishes the
    remaining work, ingests new raw files, and backfills reviews for late-arriving stores.
    """
    run = Run(open_warehouse(spark, warehouse), now)
    _build_silver(run, BrandTables(spark, checked(_build_bronze(run, data)), study))
    _build_gold(run, model or load_default_model(spark, data))

    return (
        run.warehouse.read(TOPIC_INPUT)
        .groupBy("source", "state", "year")
        .agg(
            count("*").alias("reviews"),
            count_distinct("business_id").alias("stores"),
            count_if(col("sentiment") == 1).alias("positive"),
            avg("stars").alias("mean_stars"),
        )
    )
