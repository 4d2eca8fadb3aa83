"""Profiling and data quality reports for the raw data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    desc_nulls_last,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    split,
    xxhash64,
)

from reviewmill.functions.dates import parse_moment
from reviewmill.operators import feeds, profiling, reviews
from reviewmill.operators.columns import union_by_name, union_with_label
from reviewmill.operators.ranking import get_top_n
from reviewmill.plans.brand import union_dump_records
from reviewmill.session import run_concurrently, get_output_path
from reviewmill.sources.inputs import (
    InputsLike,
    checked,
    read,
    read_repartitioned,
    scan,
)
from reviewmill.sources.writers import write_parquet

__all__ = [
    "profile_tables",
    "empty_elite_share",
    "duplicate_counts",
    "distinct_counts",
    "preview_latest_reviews",
    "validate_raw_reviews",
    "approx_distinct_reviewers",
    "approx_review_length_quantiles",
]

DUMPS = ("g_reviews", "g_businesses", "y_reviews", "y_businesses", "y_users")

# Ignored when deduplicating, because they differ between copies of a double-posted review.
_DEDUPE_IGNORED_COLUMNS = {"y_reviews": ("review_id", "useful", "funny", "cool")}

_RECORD_EXTRACTORS = {
    "g_reviews": reviews.g_dump_records,
    "y_reviews": reviews.y_dump_records,
    "g_feed": feeds.g_entries,
    "y_feed": feeds.y_entries,
}

# HyperLogLog sketches with 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15


def profile_tables(
    spark: SparkSession, data: InputsLike, datasets: Sequence[str] = DUMPS
) -> DataFrame:
    """Return the data type, null count and null percentage of every column in the dumps."""
    return union_with_label(
        {name: profiling.profile_nulls(read(spark, data, name)) for name in datasets},
        "dataset",
    )


def empty_elite_share(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Return the share of Y users who never had elite status."""
    return profiling.profile_empty_strings(
        read(spark, data, "y_users"), "elite"
    ).withColumnRenamed("rows", "user_rows")


def duplicate_counts(
    spark: SparkSession, data: InputsLike, datasets: Sequence[str] = DUMPS
) -> DataFrame:
    """Count duplicate rows in each dump. Y review IDs and votes are ignored in order to detect double posts."""
    dfs = {
        name: read_repartitioned(spark, data, name).drop(
            *_DEDUPE_IGNORED_COLUMNS.get(name, ())
        )
        for name in datasets
    }
    return union_with_label(
        {name: profiling.count_duplicates(df) for name, df in dfs.items()}, "dataset"
    )


def distinct_counts(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Return exact distinct counts of stores, users, coordinates and category strings in the raw data."""
    g_reviews = scan(spark, data, "g_reviews")
    y_reviews = read(spark, data, "y_reviews")
    dfs = {
        "g_stores": g_reviews.select("gmap_id"),
        "g_reviewers": g_reviews.select("user_id"),
        "y_stores": y_reviews.select("business_id"),
        "y_reviewers": y_reviews.select("user_id"),
        "g_coordinates": read(spark, data, "g_businesses").select(
            "latitude", "longitude"
        ),
        "y_categories": read(spark, data, "y_businesses").select(
            explode_outer(split("categories", ","))
        ),
    }
    return union_with_label(
        {name: profiling.count_distinct_rows(df) for name, df in dfs.items()}, "measure"
    )


def preview_latest_reviews(
    spark: SparkSession, data: InputsLike, n: int = 5
) -> DataFrame:
    """Return the `n` latest reviews in the Y dump. Reviews without a valid date sort last."""
    y_reviews = read(spark, data, "y_reviews").withColumn(
        "posted", parse_moment("date")
    )
    latest = get_top_n(
        y_reviews, n, (desc_nulls_last("posted"), "review_id"), "row_rank"
    )
    return latest.select(
        "row_rank", "review_id", "business_id", "stars", "date", "text"
    )


def validate_raw_reviews(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Count records with invalid dates, invalid ratings or null text in the dumps and feeds.

    Rejected records are written with their quality issues to `out/quarantine/<dataset>`. Raises an error if an input's
    columns or types do not match its declared schema.
    """
    quarantine_path = get_output_path(spark, out, "quarantine")

    def validate(dataset: str) -> DataFrame:
        records = _RECORD_EXTRACTORS[dataset](read(spark, checked(data), dataset))
        rejected = write_parquet(
            profiling.with_quality_issues(records).filter("size(faults) > 0"),
            f"{quarantine_path}/{dataset}",
        )
        combined = union_by_name(
            [records.selectExpr("true AS is_record"), rejected.select("faults")]
        )
        return combined.selectExpr(
            "count(is_record) AS records",
            *(
                f"count_if(array_contains(faults, '{issue}')) AS {issue}"
                for issue in profiling.QUALITY_ISSUES
            ),
            "count(faults) AS rejected",
            "count(is_record) - count(faults) AS accepted",
        )

    counts = run_concurrently(
        spark, *(partial(validate, dataset) for dataset in _RECORD_EXTRACTORS)
    )
    return union_with_label(dict(zip(_RECORD_EXTRACTORS, counts)), "dataset")


def approx_distinct_reviewers(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Estimate distinct reviewers per provider and year. Rows with a null year hold each provider's overall count.

    The dumps are scanned once; the overall count is computed by merging the yearly HyperLogLog sketches.
    """
    records = union_dump_records(
        scan(spark, data, "g_reviews"), read(spark, data, "y_reviews")
    ).filter("user_id IS NOT NULL")
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    yearly_sketches = records.groupBy("source", "year").agg(
        count("*").alias("reviews"), sketch.alias("sketch")
    )
    exploded = yearly_sketches.filter("year IS NOT NULL").withColumn(
        "year", expr("explode(array(year, NULL))")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return exploded.groupBy("source", "year").agg(
        F.sum("reviews").alias("reviews"), estimate.alias("reviewers")
    )


def approx_review_length_quantiles(
    spark: SparkSession, data: InputsLike, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate review length percentiles per provider and rating, with a rank error of at most 0.1%.

    Useful for choosing a sentiment model's maximum input length.
    """
    records = reviews.drop_null_text(
        union_dump_records(
            scan(spark, data, "g_reviews"), read(spark, data, "y_reviews")
        )
    )
    quantiles = percentile_approx(
        length("text"), [percentile / 100 for percentile in percentiles], 1000
    )
    length_stats = records.groupBy("source", "stars").agg(
        count("*").alias("reviews"), quantiles.alias("lengths")
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "lengths")).alias(
        "percentile", "text_length"
    )
    return length_stats.select("*", pairs).select(
        "source", "stars", "percentile", "reviews", "text_length"
    )
