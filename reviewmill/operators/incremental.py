"""Compare an incoming batch with a stored table for incremental loads.

Reviews have no primary key, so rows are matched by null-safe equality on all columns. One stored row matches all of
its duplicates in a batch, while duplicates of a row that is not stored are all treated as new.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewmill.functions.rows import row_fingerprint
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.joins import Lookup, get_broadcast_limit, join_lookup
from reviewmill.session import checkpoint_with_metrics

ID_COLUMNS = ("business_id", "user_id")

# Estimated broadcast size of one fingerprint or id.
_KEY_BYTES = 96

Partition = tuple[int | None, ...]


def keys_fit_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` fingerprints or ids fit within the broadcast limit."""
    return row_count * _KEY_BYTES <= get_broadcast_limit(spark)


def filter_partitions(
    df: DataFrame, columns: Sequence[str], partitions: Iterable[Partition]
) -> DataFrame:
    """Return rows whose integer `columns` match one of `partitions`. Other partitions are pruned."""
    if not columns:
        return df
    value_lists = [
        ", ".join("INT(NULL)" if value is None else f"{value:d}" for value in part)
        for part in partitions
    ]
    in_list = ", ".join(f"array({value_list})" for value_list in value_lists)
    return df.filter(
        f"array({', '.join(columns)}) IN ({in_list})" if in_list else "false"
    )


def get_lookback_months(as_of: date, lookback_days: int) -> list[tuple[int, int]]:
    """Return each (year, month) from `lookback_days` before `as_of` through `as_of`."""
    days = (as_of - timedelta(offset) for offset in range(lookback_days + 1))
    return sorted({(day.year, day.month) for day in days})


@dataclass(frozen=True)
class Batch:
    """Incoming rows, checkpointed once so that the compare, write and verify steps all see the same data."""

    keyed: DataFrame
    schema: StructType
    size: int
    partition_by: Sequence[str]
    partitions: Sequence[Partition]

    @classmethod
    def of(cls, df: DataFrame, partition_by: Sequence[str] = ()) -> "Batch":
        """Checkpoint `df` with row fingerprints and record which partitions of the stored table it touches."""
        keyed, metrics = checkpoint_with_metrics(
            df.withColumn("fingerprint", row_fingerprint(df.schema)),
            size=count("*"),
            partitions=collect_set(array(*partition_by)),
        )
        return cls(
            keyed,
            df.schema,
            metrics["size"],
            partition_by,
            [tuple(part) for part in metrics["partitions"]],
        )

    @property
    def rows(self) -> DataFrame:
        return self.keyed.drop("fingerprint")

    @property
    def is_small(self) -> bool:
        return keys_fit_broadcast(self.keyed.sparkSession, self.size)

    def _values(self, column: str) -> Lookup:
        """Return a lookup of the batch's values in a key column. Small batches skip the size measurement."""
        values = self.keyed.select(column)
        return (
            Lookup(values, small=True)
            if self.is_small
            else Lookup.saved(values.distinct())
        )

    def _candidates(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that could match a batch row, fingerprinted over the batch's columns.

        Only the batch's partitions are read, and only the `fingerprint` column if the table stores one. For a small
        batch, nearly all rows in those partitions are filtered out at the scan, so the table is not shuffled.
        """
        pruned_df = filter_partitions(stored_df, self.partition_by, self.partitions)
        if "fingerprint" in stored_df.columns:
            batch_fingerprints = broadcast(self.keyed.select("fingerprint"))
            return (
                pruned_df.join(batch_fingerprints, "fingerprint", "left_semi")
                if self.is_small
                else pruned_df
            )
        if self.is_small:
            row_hash = xxhash64(*self.schema.names).alias("quick")
            pruned_df = pruned_df.select("*", row_hash).join(
                broadcast(self.keyed.select(row_hash)), "quick", "left_semi"
            )
        return pruned_df.select(
            *stored_df.columns, row_fingerprint(self.schema).alias("fingerprint")
        )

    def stored_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a batch row, including stored duplicates."""
        batch_fingerprints = self._values("fingerprint")
        return join_lookup(
            self._candidates(stored_df), batch_fingerprints, "fingerprint", "left_semi"
        ).drop("fingerprint")

    def new_fingerprints(self, stored_df: DataFrame) -> DataFrame:
        """Return the batch's distinct fingerprints that are not yet stored. A bucketed table is not shuffled."""
        # Grouping by fingerprint alone would partition this side by the join key, and Spark would shuffle the table to match.
        batch_fingerprints = (
            self.keyed.select("fingerprint", F.hash("fingerprint"))
            .distinct()
            .select("fingerprint")
        )
        return batch_fingerprints.join(
            self._candidates(stored_df).select("fingerprint"),
            "fingerprint",
            "left_anti",
        )

    def unseen_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the batch rows that match no stored row. Columns present only in the stored table are ignored."""
        if self.is_small:
            existing_keys = self._candidates(stored_df).select("fingerprint").distinct()
            return self.keyed.join(
                broadcast(existing_keys), "fingerprint", "left_anti"
            ).drop("fingerprint")
        # A large batch is mostly a rerun with few new rows. Comparing fingerprints first avoids shuffling full rows.
        new_keys = Lookup.saved(self.new_fingerprints(stored_df))
        return join_lookup(
            self.keyed, new_keys, "fingerprint", "left_semi", stored=True
        ).drop("fingerprint")

    def reconcile(self, stored_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each group's `batch_rows` and `missing_rows` counts and its `status`, 'complete' or 'pending'."""
        labeled_df = union_with_label(
            {"batch": self.rows, "missing": self.unseen_in(stored_df)}, "tally"
        )
        counts = (
            count_if(col("tally") == label).alias(f"{label}_rows")
            for label in ("batch", "missing")
        )
        status = when(col("missing_rows") == 0, "complete").otherwise("pending")
        return labeled_df.groupBy(*by).agg(*counts).withColumn("status", status)

    def overlap_with(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows whose `business_id` and, if the batch has that column, `user_id` occur in the batch.

        The two ids need not come from the same batch row, and null ids never match.
        """
        overlap_df = stored_df
        for column in (name for name in ID_COLUMNS if name in self.schema.names):
            overlap_df = join_lookup(
                overlap_df, self._values(column), column, "left_semi", stored=True
            )
        return overlap_df.selectExpr(*stored_df.columns)
