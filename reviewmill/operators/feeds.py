"""Unnesting and conforming the scraped feeds, whose items each hold the reviews seen on one visit to a store."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from reviewmill.functions import dates
from reviewmill.functions.fields import parse_star_label
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.operators.places import MISSING_PLACE_ID
from reviewmill.operators.reviews import conform_review_records, drop_null_text

_ENTRY_DEDUPE_KEYS = "store_key", "user_id", "stars", "text", "written", "posted"


def fetched_since(day: date) -> Column:
    """Whether an item was fetched on or after `day`."""
    return col("fetched_at") >= lit(day.isoformat()).cast("timestamp_ntz")


def _explode_entries(feed: DataFrame, store_column: str, **fields: Column) -> DataFrame:
    item = feed.withColumnRenamed(store_column, "store_key")
    listed = item.selectExpr(
        "item_id",
        "fetched_at",
        "store_key",
        "posexplode(reviews) AS (entry_index, entry)",
    )
    return listed.filter("entry IS NOT NULL").withColumns(fields)


def g_entries(feed: DataFrame) -> DataFrame:
    """One row per non-null review of G's feed.

    Beside the raw `entry` stand its user_id, stars and text, and its date both as `written` and as a `posted` moment.
    """
    return _explode_entries(
        feed,
        "place_id",
        user_id=col("entry.reviewer_id"),
        stars=col("entry.stars"),
        text=col("entry.text"),
        written=col("entry.published_at_date"),
        posted=dates.parse_iso_moment("entry.published_at_date"),
    )


def y_entries(feed: DataFrame) -> DataFrame:
    """As `g_entries`, for Y's feed. It gives only the day of a review, so `posted` is always midnight."""
    return _explode_entries(
        feed,
        "business_id",
        user_id=col("entry.user_ids"),
        stars=parse_star_label("entry.stars"),
        text=col("entry.reviews"),
        written=col("entry.fechas"),
        posted=dates.parse_day("entry.fechas").cast("timestamp_ntz"),
    )


def union_feed_entries(g_feed: DataFrame, y_feed: DataFrame) -> DataFrame:
    """The entries of both feeds, batch or streaming, with their `source` and the UTC day as `review_date`."""
    entries = union_with_label(
        {"G": g_entries(g_feed).drop("entry"), "Y": y_entries(y_feed).drop("entry")},
        "source",
    )
    return entries.withColumn("review_date", col("posted").cast("date"))


def build_store_lookup(crosswalk: DataFrame) -> Lookup:
    """The stores behind each id that G's feed uses. The feed names a store without a place by its own id."""
    store_key = when(col("place_id") == MISSING_PLACE_ID, col("business_id")).otherwise(
        col("place_id")
    )
    return Lookup.saved(
        crosswalk.select(store_key.alias("store_key"), "business_id").distinct()
    )


def conform_g_deliveries(entries: DataFrame, stores: Lookup) -> DataFrame:
    """G's entries with text, batch or streaming, as conformed reviews of each store at their place."""
    return conform_review_records(
        join_lookup(
            drop_null_text(entries).select(*_ENTRY_DEDUPE_KEYS), stores, "store_key"
        ),
        "G",
    )


def conform_g_entries(entries: DataFrame, stores: Lookup) -> DataFrame:
    """As `conform_g_deliveries`, with each entry once however often it was delivered."""
    return conform_g_deliveries(
        drop_null_text(entries).select(*_ENTRY_DEDUPE_KEYS).distinct(), stores
    )


def conform_y_entries(entries: DataFrame) -> DataFrame:
    """Y's entries as conformed reviews, repeats included."""
    return conform_review_records(
        entries.withColumnRenamed("store_key", "business_id"), "Y"
    )


def filter_published_since(entries: DataFrame, cutoff: date) -> DataFrame:
    """The entries that each provider's scraper counts as new: G's from the cut-off day on, Y's after it."""
    days_after = datediff("review_date", lit(cutoff.isoformat()))
    return entries.filter(
        when(col("source") == "G", days_after >= 0).otherwise(days_after > 0)
    )


def summarize_delivery_delays(entries: DataFrame) -> DataFrame:
    """Deliveries per source and day of publication, and how many came over one and over eight days later."""
    delay = datediff(col("fetched_at").cast("date"), "review_date")
    return entries.groupBy("source", "review_date").agg(
        count("*").alias("deliveries"),
        count_if(delay > 1).alias("over_one_day"),
        count_if(delay > 8).alias("over_eight_days"),
    )


def summarize_daily_visits(items: DataFrame, store_column: str) -> DataFrame:
    """Per `store_key` and `day` of items with a `fetch_date`: whether a visit `succeeded`, and the `failures`.

    A visit failed if it brought no list of reviews, or reports an error. An empty list is a success.
    """
    # One field's list is null just when the whole list is, and asking for it leaves the texts unread.
    failed = isnull("reviews.stars")
    if "has_error" in items.columns:
        failed |= col("has_error").eqNullSafe(True)
    visits = items.groupBy(
        col(store_column).alias("store_key"), col("fetch_date").alias("day")
    )
    return visits.agg(
        bool_or(~failed).alias("succeeded"), count_if(failed).alias("failures")
    )


def zip_and_explode(items: DataFrame, lists: Mapping[str, str]) -> DataFrame:
    """Pair parallel lists by position into one row each; `lists` maps a list column to the name of its values.

    The first list sets the number of rows. `same_length` is false where the lists differ in length, since a scraper
    that skipped a value has then shifted the later ones.
    """
    lengths = [zeroifnull(array_size(name)) for name in lists]
    same_length = size(array_distinct(array(*lengths))) == 1
    positions = posexplode(next(iter(lists))).alias("entry_index", "_value")
    return items.select("*", same_length.alias("same_length"), positions).select(
        *(name for name in items.columns if name not in lists),
        "entry_index",
        *(
            get(name, "entry_index").alias(value_name)
            for name, value_name in lists.items()
        ),
        "same_length",
    )
