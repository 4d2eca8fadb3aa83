"""Skew-aware joins between a large table and a smaller lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewmill.functions.rows import row_bytes
from reviewmill.session import checkpoint, checkpoint_with_metrics, estimate_size_bytes

BROADCAST_BYTES_KEY = "spark.reviewmill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Size estimates come from compressed files, so they are trusted only when below the limit by this factor.
_COMPRESSION_RATIO = 8
# Per-row overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 48
_MAX_HOT_KEYS = 1000
_NUM_SALTS = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast limit in bytes, from the session's `BROADCAST_BYTES_KEY` setting."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Return whether a table's data fits in `max_bytes`. Scans the table unless its files are well below the limit."""
    if estimate_size_bytes(table) * _COMPRESSION_RATIO <= max_bytes:
        return True
    return (table.agg(F.sum(row_bytes(table.schema))).first()[0] or 0) <= max_bytes


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and whether it is known to be small enough to broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, table: "DataFrame | Lookup") -> "Lookup":
        """Check a table's size once for reuse across joins. Checkpoints and measures it unless its files are small."""
        if isinstance(table, Lookup):
            return table
        if estimate_size_bytes(table) * _COMPRESSION_RATIO <= get_broadcast_limit(
            table.sparkSession
        ):
            return cls(table, small=True)
        return cls.saved(table)

    @classmethod
    def saved(cls, table: DataFrame) -> "Lookup":
        """Checkpoint a table and measure its size in the same pass."""
        saved_df, metrics = checkpoint_with_metrics(
            table, bytes=F.sum(row_bytes(table.schema) + _ROW_OVERHEAD_BYTES)
        )
        return cls(
            saved_df,
            small=(metrics["bytes"] or 0) <= get_broadcast_limit(table.sparkSession),
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join, so no hot key in `rows` is concentrated in one task.

    A small lookup is broadcast. For a large one, only the hot keys' entries are broadcast, so their rows avoid the
    shuffle. The remaining keys, each with at most 0.1% of the rows, use a shuffle join. This takes several passes
    over `rows`, so it is checkpointed first, unless `stored` indicates that it is read directly from storage.

    A stream's hot keys cannot be known in advance, so every key is salted across `_NUM_SALTS` tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = Lookup.of(lookup)
    if lookup.small:
        return rows.join(broadcast(lookup.table), join_keys, how)
    if rows.isStreaming:
        salted_lookup = lookup.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        salted_rows = rows.withColumn(
            "_salt", pmod(F.hash(*rows.columns), lit(_NUM_SALTS))
        )
        return salted_rows.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")

    rows = rows if stored else checkpoint(rows)
    # Hashing also covers null keys, and a collision only causes an extra key to be treated as hot.
    key_hash = xxhash64(*join_keys)
    top_keys = (
        rows.groupBy(key_hash.alias("hot_key"))
        .count()
        .orderBy(desc("count"), "hot_key")
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(checkpoint(top_keys.select("hot_key")))
    is_hot = key_hash == col("hot_key")

    hot_lookup = Lookup.saved(lookup.table.join(hot_keys, is_hot, "left_semi"))
    if not hot_lookup.small:
        # Both sides are skewed on the same keys. Adaptive query execution splits skewed partitions on either side.
        return rows.join(lookup.table, join_keys, how)
    hot_joined = rows.join(hot_keys, is_hot, "left_semi").join(
        broadcast(hot_lookup.table), join_keys, how
    )
    return hot_joined.unionByName(
        rows.join(hot_keys, is_hot, "left_anti").join(lookup.table, join_keys, how)
    )
