"""Gap detection for events that are expected daily."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    lit,
    when,
)


def find_date_gaps(
    status_df: DataFrame,
    entities: DataFrame,
    keys: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Return maximal date ranges in [`start`, `end`] without a success: (keys..., first_day, last_day, days, failures).

    `status_df` must hold rows (keys..., day, succeeded, failures) within the period, for keys present in `entities`.
    No rows are generated for missing dates: each success closes the gap since the previous one, and every entity
    gets a sentinel success on the day after the period.
    """
    day_before = date_sub(lit(f"{start}"), 1)
    day_after = date_add(lit(f"{end}"), 1)
    sentinels = entities.select(
        *keys,
        day_after.alias("day"),
        lit(True).alias("succeeded"),
        lit(0).alias("failures"),
    )
    daily = status_df.unionByName(sentinels).groupBy(*keys, "day")
    daily = daily.agg(
        bool_or("succeeded").alias("succeeded"), F.sum("failures").alias("failures")
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_success = coalesce(
        F.max(when(col("succeeded"), col("day"))).over(preceding_window), day_before
    )
    gap_groups = daily.withColumn("first_day", date_add(last_success, 1)).groupBy(
        *keys, "first_day"
    )
    return gap_groups.agg(
        date_sub(F.max("day"), 1).alias("last_day"),
        datediff(F.max("day"), "first_day").alias("days"),
        F.sum(when(col("succeeded"), 0).otherwise(col("failures"))).alias("failures"),
    ).filter("days > 0")
