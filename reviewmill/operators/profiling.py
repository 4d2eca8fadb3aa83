"""Data profiling and data quality metrics for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from reviewmill.functions.fields import nested_literal, format_percent
from reviewmill.functions.rows import row_fingerprint

QUALITY_ISSUES = ("bad_date", "bad_stars", "null_text")


def _quote_field_name(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _aggregate_per_column(df: DataFrame, **metrics: Sequence[str]) -> DataFrame:
    """Return one row per column in a single scan. Each metric is a list of SQL aggregates, one per column."""
    array_exprs = [
        f"array({', '.join(aggregates)}) AS {name}"
        for name, aggregates in metrics.items()
    ]
    column_types = nested_literal(df.dtypes, "array<array<string>>")
    exploded_df = df.selectExpr("count(*) AS row_count", *array_exprs).select(
        "*", posexplode(column_types).alias("n", "column")
    )
    metric_exprs = (f"{name}[n] AS {name}" for name in metrics)
    return exploded_df.selectExpr(
        "column[0] AS column_name", "column[1] AS data_type", "row_count", *metric_exprs
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return column_name, data_type, row_count, non_null, null_count and null_share for each column.

    `null_share` is a formatted string such as '12.5 %'.
    """
    counts = _aggregate_per_column(
        df, non_null=[f"count({_quote_field_name(field)})" for field in df.schema]
    )
    null_counts = counts.withColumn("null_count", expr("row_count - non_null"))
    return null_counts.withColumn(
        "null_share", format_percent(col("null_count"), col("row_count"))
    )


def profile_content(df: DataFrame) -> DataFrame:
    """Return row_count, non_null and chars (total length, strings only) for each column.

    Use these metrics to reconcile a copy with its source.
    """
    char_count_exprs = [
        (
            f"coalesce(sum(length({_quote_field_name(field)})), 0)"
            if isinstance(field.dataType, StringType)
            else "BIGINT(NULL)"
        )
        for field in df.schema
    ]
    non_null_exprs = [f"count({_quote_field_name(field)})" for field in df.schema]
    return _aggregate_per_column(
        df, non_null=non_null_exprs, chars=char_count_exprs
    ).drop("data_type")


def profile_empty_strings(df: DataFrame, column: str) -> DataFrame:
    """Return a one-row summary of a string column: total `rows`, `empty_rows`, `null_rows` and `empty_percent`."""
    value = col(column)
    counts = df.agg(
        count("*").alias("rows"),
        count_if(value == "").alias("empty_rows"),
        count_if(value.isNull()).alias("null_rows"),
    )
    return counts.withColumn(
        "empty_percent", try_divide(100 * col("empty_rows"), "rows")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of full-row deduplication: `rows_before`, `rows_after` and `duplicates`."""
    fingerprint_counts = df.groupBy(row_fingerprint(df.schema)).count()
    counts = fingerprint_counts.selectExpr(
        "coalesce(sum(count), 0) AS rows_before", "count(*) AS rows_after"
    )
    return counts.withColumn("duplicates", expr("rows_before - rows_after"))


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return one row with the exact distinct row count as `distinct_values`. Null counts as a value."""
    return df.distinct().selectExpr("count(*) AS distinct_values")


def with_quality_issues(df: DataFrame) -> DataFrame:
    """Validate `posted`, `stars` and `text`, and add `faults`: an array of the `QUALITY_ISSUES` found in each row."""
    failure_conditions = (
        isnull("posted"),
        ~col("stars").between(1, 5).eqNullSafe(True),
        isnull("text"),
    )
    issue_labels = (
        when(condition, issue)
        for issue, condition in zip(QUALITY_ISSUES, failure_conditions)
    )
    return df.withColumn("faults", array_compact(array(*issue_labels)))
