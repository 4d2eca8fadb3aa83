"""Temporary storage for a job's intermediate tables, and a skew-aware join based on known key frequencies."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from reviewmill.session import new_scratch_path
from reviewmill.sources import paths

_MAX_HOT_KEYS = 10_000
_HOT_KEY_MIN_ROWS = 100


class Scratch:
    """A context manager that stores Parquet tables in its own scratch subdirectory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, scratch_dir = paths.resolve(self._spark, self._folder)
        file_system.delete(scratch_dir, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back. The table survives executor loss and allows column pruning."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, frequency_col: str
) -> DataFrame:
    """Inner join `df` with `lookup` without sending all rows of a hot key to a single task.

    `lookup` has one fixed-width row per key, and its `frequency_col` holds that key's row count in `df`. Only the
    lookup rows for the most frequent keys (at most 10,000) are broadcast; all other keys use a shuffle join. Both
    inputs are read more than once, so they should be materialized.
    """
    hot_lookup = (
        lookup.filter(col(frequency_col) >= _HOT_KEY_MIN_ROWS)
        .orderBy(desc(frequency_col), join_key)
        .limit(_MAX_HOT_KEYS)
    )
    non_skewed_df = df.join(
        broadcast(hot_lookup.select(join_key)), join_key, "left_anti"
    )
    return df.join(broadcast(hot_lookup), join_key).unionByName(
        non_skewed_df.join(lookup, join_key)
    )
