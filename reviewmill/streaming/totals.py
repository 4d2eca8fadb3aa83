"""Streaming aggregations that maintain running totals in the warehouse.

Spark's state store holds the totals, and each micro-batch upserts those that changed. Batches write full totals rather
than increments, so replays are idempotent. There is no watermark, so late rows are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewmill.operators import feeds, summaries
from reviewmill.sources.inputs import InputsLike
from reviewmill.sources.warehouse import (
    FEED_DELAYS,
    STORE_TOTALS,
    KeyedTable,
    Warehouse,
)
from reviewmill.streaming.landing import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing,
    start,
)

__all__ = ["stream_store_totals", "stream_daily_feed_counts"]


def _start_upsert_stream(
    totals_df: DataFrame, warehouse: Warehouse, table: KeyedTable, pace: TriggerConfig
) -> StreamingQuery:
    return start(
        totals_df, warehouse, table.name, partial(warehouse.upsert, table), pace
    )


def stream_store_totals(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each G store's review count, mean rating and latest review time in `store_totals`."""
    totals_df = summaries.compute_store_totals(
        read_landing(spark, data, "g_reviews", pace)
    )
    return _start_upsert_stream(
        totals_df, Warehouse(spark, warehouse), STORE_TOTALS, pace
    )


def stream_daily_feed_counts(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain counts of delivered and late-arriving reviews per publication date in `feed_delays`."""
    entries_df = feeds.union_feed_entries(
        read_landing(spark, data, "g_feed", pace),
        read_landing(spark, data, "y_feed", pace),
    )
    return _start_upsert_stream(
        feeds.summarize_delivery_delays(entries_df),
        Warehouse(spark, warehouse),
        FEED_DELAYS,
        pace,
    )
