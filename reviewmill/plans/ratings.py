"""Brand rating reports across all years of the raw dumps, including closed stores and duplicate reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from reviewmill.functions.dates import parse_moment
from reviewmill.operators.summaries import mean_stars
from reviewmill.plans.brand import BrandTables
from reviewmill.session import get_output_path
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike
from reviewmill.sources.writers import publish_csv

__all__ = ["rating_histogram", "mean_stars_by_year", "rating_column_counts"]

_HAS_YEAR_AND_STARS = "year IS NOT NULL AND stars IS NOT NULL"


def rating_histogram(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    out: str | None = None,
) -> DataFrame:
    """Count reviews per provider, year and rating, and export the result as CSV to `out/rating_histogram`."""
    ratings = BrandTables(spark, data, study).records().filter(_HAS_YEAR_AND_STARS)
    group_keys = ["source", "year", "stars"]
    histogram = ratings.groupBy(*group_keys).agg(count("*").alias("reviews"))
    return publish_csv(
        histogram, get_output_path(spark, out, "rating_histogram"), order_by=group_keys
    )


def mean_stars_by_year(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    by: Sequence[str] = ("source", "year"),
) -> DataFrame:
    """Return the mean rating grouped by `by`, which accepts any of source, year, business_id, user_id and stars."""
    return mean_stars(
        BrandTables(spark, data, study).records().filter(_HAS_YEAR_AND_STARS), by
    )


def rating_column_counts(
    spark: SparkSession, data: InputsLike, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count non-null values in each column of the brand's Y reviews, as `n_<column>`, per year and rating."""
    y_reviews = BrandTables(spark, data, study).y_dump
    ratings = y_reviews.withColumn("year", year(parse_moment("date"))).filter(
        _HAS_YEAR_AND_STARS
    )
    non_null_counts = (
        count(column).alias(f"n_{column}")
        for column in y_reviews.columns
        if column != "stars"
    )
    return ratings.groupBy("year", "stars").agg(*non_null_counts)
