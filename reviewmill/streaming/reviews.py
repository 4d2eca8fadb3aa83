"""Streams that append reviews to the warehouse. None uses a watermark, so reviews can arrive arbitrarily late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year
from pyspark.sql.streaming import StreamingQuery

from reviewmill.functions.dates import from_epoch_millis
from reviewmill.functions.text import clean_text
from reviewmill.jobs.run import Run
from reviewmill.operators import feeds, reviews
from reviewmill.operators.joins import Lookup
from reviewmill.operators.sentiment import SentimentModel, score
from reviewmill.plans.brand import BrandTables, load_default_model
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike
from reviewmill.sources.warehouse import (
    FEED_REVIEWS,
    SCORED_G_DUMP,
    STREAMED_Y_REVIEWS,
    Warehouse,
)
from reviewmill.streaming.by_file import append_by_file
from reviewmill.streaming.distinct import append_distinct
from reviewmill.streaming.landing import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landed_files,
    read_landing,
)

__all__ = ["stream_y_reviews", "stream_feed_reviews", "stream_sentiment"]


def stream_y_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    study: Study = DEFAULT_STUDY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Conform Y's dump as it lands and append each batch to the Y review table exactly once, keeping duplicate posts.

    The exactly-once guarantee holds even if the checkpoint is lost. The brand's store lookup is snapshotted at startup.
    """
    store_lookup = Lookup.saved(
        BrandTables(spark, data, study).y_listings.select("business_id").distinct()
    )
    brand_reviews_df = reviews.filter_by_stores(
        read_landed_files(spark, data, "y_reviews", pace), store_lookup, "business_id"
    )
    conformed_df = reviews.conform_y_dump(
        brand_reviews_df, study.first_year, study.last_year, keep=["landed_file"]
    )
    return append_by_file(
        conformed_df, Warehouse(spark, warehouse), STREAMED_Y_REVIEWS, "y_dump", pace
    )


def stream_feed_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    study: Study = DEFAULT_STUDY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append both feeds to the `feed_reviews` table, deduplicating redelivered reviews.

    The crosswalk of G's place IDs is snapshotted at startup.
    """
    g_feed_df = read_landing(spark, data, "g_feed", pace)
    y_feed_df = read_landing(spark, data, "y_feed", pace)
    g_reviews_df = feeds.conform_g_deliveries(
        feeds.g_entries(g_feed_df), BrandTables(spark, data, study).feed_stores
    )
    combined_df = reviews.union_providers(
        g_reviews_df, feeds.conform_y_entries(feeds.y_entries(y_feed_df))
    )
    return append_distinct(
        combined_df, Run(Warehouse(spark, warehouse)), FEED_REVIEWS, pace
    )


def stream_sentiment(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str,
    model: SentimentModel | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score the sentiment of incoming G reviews for all stores, skipping reviews already in `scored_g_dump`."""
    run = Run(Warehouse(spark, warehouse))
    posted_at = from_epoch_millis(col("time"))
    with_sentiment = partial(
        score,
        model=model or load_default_model(spark, data),
        cleaned=clean_text("text"),
    )

    raw_df = read_landing(spark, data, "g_reviews", pace).select(
        "gmap_id", "user_id", "time", "rating", "text"
    )
    reviews_df = reviews.drop_null_text(raw_df).withColumns(
        {"year": year(posted_at), "month": month(posted_at)}
    )
    return append_distinct(reviews_df, run, SCORED_G_DUMP, pace, finish=with_sentiment)
