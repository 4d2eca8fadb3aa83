"""Conform both providers' review dumps to a common review schema.

A conformed review keeps the month, year and hour but not the day. The stage at which deduplication runs therefore
determines which reviews count as duplicates. `DedupeMode` makes this configurable.
"""

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, year

from reviewmill import schemas
from reviewmill.functions import dates
from reviewmill.functions.text import clean_text
from reviewmill.operators.joins import Lookup, join_lookup

# Store IDs, as either a table or an in-memory collection.
Stores = DataFrame | Lookup | Collection[str]


class DedupeMode(Enum):
    """Whether otherwise identical reviews are deduplicated on raw text, on cleaned text or not at all."""

    NEVER = "never"
    RAW_TEXT = "raw"
    CLEAN_TEXT = "clean"


def filter_by_stores(reviews: DataFrame, stores: Stores, key_col: str) -> DataFrame:
    """Return the reviews whose `key_col` is in `stores`. Duplicate store IDs do not produce duplicate reviews."""
    if isinstance(stores, DataFrame):
        stores = Lookup.of(stores.select(key_col).distinct())
    if isinstance(stores, Lookup):
        return join_lookup(
            reviews, stores, key_col, "left_semi", stored=True
        ).selectExpr(*reviews.columns)
    return reviews.filter(col(key_col).isin(list(stores)))


def drop_null_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews with null `text`. Empty strings are kept."""
    return reviews.filter("text IS NOT NULL")


def with_integer_hour(reviews: DataFrame) -> DataFrame:
    """Convert `hour` from either provider's format to an integer."""
    return reviews.withColumn("hour", dates.whole_hour(col("hour")))


def union_providers(g_reviews: DataFrame, y_reviews: DataFrame) -> DataFrame:
    """Union the conformed reviews from both providers."""
    return g_reviews.unionByName(with_integer_hour(y_reviews))


def conform_review_records(
    df: DataFrame,
    source: str,
    dedupe: DedupeMode = DedupeMode.NEVER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform records from source 'G' or 'Y' to the review schema.

    Expects user_id, business_id, stars, raw text and a `posted` timestamp. Columns in `keep` are appended after the
    review columns.
    """
    posted = col("posted")
    hour = dates.clock_time(posted) if source == "Y" else F.hour(posted)
    derived_cols = {
        "month": month(posted),
        "year": year(posted),
        "hour": hour,
        "source": lit(source),
    }
    df = df.withColumns(derived_cols).selectExpr(*schemas.REVIEW.names, *keep)
    if dedupe is DedupeMode.RAW_TEXT:
        df = df.distinct()
    df = df.withColumn("text", clean_text("text"))
    return df.distinct() if dedupe is DedupeMode.CLEAN_TEXT else df


def g_dump_records(dump: DataFrame) -> DataFrame:
    """Add the common columns `business_id`, `stars` and `posted` to provider G's dump."""
    posted = dates.from_epoch_millis(col("time"))
    return dump.withColumns(
        {
            "business_id": dump["gmap_id"],
            "stars": dump["rating"].cast("double"),
            "posted": posted,
        }
    )


def y_dump_records(dump: DataFrame) -> DataFrame:
    """Add the common column `posted` to provider Y's dump."""
    return dump.withColumn("posted", dates.parse_moment("date"))


def conform_g_dump(
    dump: DataFrame,
    first_year: int,
    last_year: int,
    dedupe: DedupeMode = DedupeMode.RAW_TEXT,
) -> DataFrame:
    """Conform provider G's reviews in the given year range, dropping those with null text."""
    filtered_df = drop_null_text(dump).filter(
        dates.epoch_millis_in_year_range(col("time"), first_year, last_year)
    )
    return conform_review_records(g_dump_records(filtered_df), "G", dedupe)


def conform_y_dump(
    dump: DataFrame,
    first_year: int,
    last_year: int,
    dedupe: DedupeMode = DedupeMode.NEVER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform provider Y's reviews with a valid date in the given year range, including those with null text."""
    filtered_df = dump.filter(
        dates.timestamp_string_in_year_range(col("date"), first_year, last_year)
    )
    return conform_review_records(y_dump_records(filtered_df), "Y", dedupe, keep)


def with_store_location(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add the store's `city` and `state`, joining on source and business ID. Both are null for unmatched stores.

    If a store has multiple rows, the first by state and then city is used, with nulls last.
    """
    first_location = expr("min(struct(state IS NULL, state, city IS NULL, city))")
    stores = businesses.groupBy("source", "business_id").agg(
        first_location.alias("first")
    )
    locations = stores.select("source", "business_id", "first.city", "first.state")
    joined_df = join_lookup(reviews, locations, ["source", "business_id"], "left")
    return joined_df.selectExpr(*reviews.columns, "city", "state")
