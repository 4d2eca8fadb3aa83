"""Ranks and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reviewmill.session import checkpoint

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, n: int, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def with_running_total(
    df: DataFrame,
    amount: Column,
    total_col: str,
    by: Sequence[str] = (),
    order_by: SortOrder = (),
) -> DataFrame:
    """Add the inclusive running total of `amount` within each group. Uses the input order if `order_by` is empty.

    A window over the whole group would sort it in a single task. Instead, each partition computes a local running
    total and adds an offset from the preceding partitions' subtotals, which take one row per group and partition.
    """
    if order_by:
        df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    # Checkpoint so that partition IDs and row positions are stable across both branches below and across retries.
    helper_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
        "_amount": amount,
    }
    indexed_df = checkpoint(df.withColumns(helper_cols)).withColumn(
        "_part", struct(*by, "_slice")
    )

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = indexed_df.groupBy("_part", *by, "_slice").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = partition_totals.select(
        "_part", zeroifnull(F.sum("_amount").over(offset_window)).alias("_offset")
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = indexed_df.withColumn(
        "_within", F.sum("_amount").over(running_window)
    ).join(offsets, "_part")
    return local_totals.select(
        *df.columns, (col("_offset") + col("_within")).alias(total_col)
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`. Scales to very large groups."""
    return with_running_total(df, lit(1), rank_col, by, order_by).withColumn(
        rank_col, col(rank_col).cast("int")
    )
