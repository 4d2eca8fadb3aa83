"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing" (1979). Each text is keyed by a 64-bit hash. A
directory maps key prefixes to buckets and doubles whenever an overflowing bucket needs another bit to split. Each task
owns a range of buckets, and the `owner` column holds that partition's id. Texts that share a key are chained and
compared byte for byte, so a hash collision never merges two different documents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from reviewmill.llm.expressions import text_digest, text_or_empty
from reviewmill.llm.staging import skew_join
from reviewmill.session import checkpoint, checkpoint_with_metrics, resolve_output_dir

HashFunction = Callable[[Column], Column]

_KEY_BITS = 63
# The directory is broadcast, so cap it at about a million slots. Beyond that, buckets grow and tasks stream them.
_MAX_DEPTH = 20
# Measure sizes with this many more prefix bits than uniform data would need, so skewed buckets can split further.
_EXTRA_DEPTH = 3
_PARTITION_BYTES = 256 * 1024 * 1024
_MAX_BUFFER_BYTES = 8 * 1024 * 1024
# A lookup that touches more partitions than this falls back to a full scan.
_SMALL_PARTITION_COUNT = 1000


def _hash_key(text: Column | str, hash_of: HashFunction) -> Column:
    """Return a non-negative hash key, so that sorting by key also sorts by bucket."""
    return shiftrightunsigned(hash_of(text_or_empty(text)), 64 - _KEY_BITS).alias("key")


def _slot(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth).alias("slot")


def _text_bytes(text: str) -> Column:
    return (octet_length(text_or_empty(text)) + 1).alias("bytes")


def _build_probes(
    docs: DataFrame, id: str, text: str, hash_of: HashFunction
) -> DataFrame:
    """Checkpoint the columns needed for index planning and lookups: (doc_id, key, digest, bytes)."""
    return checkpoint(
        docs.select(
            col(id).alias("doc_id"),
            _hash_key(text, hash_of),
            text_digest(text).alias("digest"),
            _text_bytes(text),
        )
    )


def grow_directory(prefix_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """Split buckets that exceed `capacity` and return the local depth of each slot's bucket.

    `prefix_bytes` holds the total bytes per fixed-length key prefix, which limits how far buckets can split. The
    directory starts with one slot and doubles while any single-slot bucket overflows. Those buckets split; the others
    keep their depth and gain slots.
    """
    depths = np.zeros(1, np.int64)
    while len(depths) < len(prefix_bytes):
        needs_split = (2**depths == len(depths)) & (
            prefix_bytes.reshape(len(depths), -1).sum(axis=1) > capacity
        )
        if not needs_split.any():
            break
        depths = np.repeat(depths + needs_split, 2)
    return depths


def _plan_directory(sized_keys: DataFrame, bucket_bytes: int) -> pa.Table:
    """Assign each slot to a bucket (identified by its first slot) and to a size-balanced range partition."""
    # Count duplicates once: splitting cannot separate them, and they are merged before the shuffle.
    distinct_keys, metrics = checkpoint_with_metrics(
        sized_keys.distinct(), bytes=F.sum("bytes")
    )
    total_bytes = metrics["bytes"] or 1
    prefix_bits = min(
        _MAX_DEPTH, (total_bytes // bucket_bytes).bit_length() + _EXTRA_DEPTH
    )
    histogram = (
        distinct_keys.groupBy(_slot(prefix_bits))
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
    )
    prefix_bytes = np.zeros(2**prefix_bits, np.int64)
    prefix_bytes[histogram["slot"].to_numpy()] = histogram["bytes"].to_numpy()

    depths = grow_directory(prefix_bytes, bucket_bytes)
    slots = np.arange(len(depths))
    buckets = slots - slots % (len(depths) >> depths)
    slot_bytes = prefix_bytes.reshape(len(depths), -1).sum(axis=1)
    start_fractions = (np.cumsum(slot_bytes) - slot_bytes)[buckets] / (total_bytes + 1)
    num_tasks = max(
        int(sized_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _PARTITION_BYTES,
    )
    partition_ids = np.unique(
        (start_fractions * num_tasks).astype(np.int64), return_inverse=True
    )[1]
    return pa.table(
        {
            "slot": slots,
            "bucket": buckets,
            "local_depth": depths,
            "owner": partition_ids.astype(np.int32),
        }
    )


def _find_first_equal_rows(
    keys: np.ndarray, texts: pa.Array, order: np.ndarray
) -> np.ndarray:
    """Return, for each row, the index of the first row in `order` with identical text. `order` must sort by key.

    Each pass compares the unresolved rows with the next entry in their key's collision chain.
    """
    first_indices = np.arange(len(keys))
    pending = order
    while len(pending):
        candidates = pending[np.searchsorted(keys[pending], keys[pending])]
        pending, candidates = (
            pending[pending != candidates],
            candidates[pending != candidates],
        )
        is_equal = np.asarray(
            pc.equal(
                texts.take(pending).fill_null(""), texts.take(candidates).fill_null("")
            )
        )
        first_indices[pending[is_equal]] = candidates[is_equal]
        pending = pending[~is_equal]
    return first_indices


def _merge_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate entries by text, keeping the largest id and summing group sizes. The result is sorted by key."""
    order = (
        pc.sort_indices(entries, [("key", "ascending"), ("keep_id", "descending")])
        .to_numpy()
        .astype(np.int64)
    )
    first_indices = _find_first_equal_rows(
        entries["key"].to_numpy(), entries["text"], order
    )
    keep_indices = order[first_indices[order] == order]
    sizes = np.bincount(first_indices, entries["group_size"].to_numpy())[
        keep_indices
    ].astype(np.int64)
    return entries.take(keep_indices).set_column(
        entries.schema.get_field_index("group_size"), "group_size", pa.array(sizes)
    )


def _merge_into(buffer: pa.RecordBatch | None, batch: pa.RecordBatch) -> pa.RecordBatch:
    return _merge_duplicates(
        pa.concat_batches([buffer.cast(batch.schema), batch]) if buffer else batch
    )


def merge_before_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine entries (key, keep_id, group_size, text) map-side, so heavily duplicated texts do not skew the shuffle.

    Duplicated texts are buffered and merged with later occurrences until the task ends or the buffer exceeds 8 MiB.
    """
    buffer = None
    for batch in batches:
        merged = _merge_into(buffer, batch)
        has_duplicates = pc.greater(merged["group_size"], 1)
        yield merged.filter(pc.invert(has_duplicates))
        buffer = merged.filter(has_duplicates)
        if buffer.nbytes > _MAX_BUFFER_BYTES:
            yield buffer
            buffer = None
    if buffer:
        yield buffer


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in batches sorted by key. Only the last key's entries are buffered between batches."""
    buffer = None
    for batch in batches:
        merged = _merge_into(buffer, batch)
        keys = merged["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        yield merged.slice(0, last_key_start)
        buffer = merged.slice(last_key_start)
    if buffer is not None:
        yield buffer


@dataclass(frozen=True)
class HashIndex:
    """Index of distinct texts, stored in `<folder>/directory` and `<folder>/entries` (a sorted file per partition)."""

    spark: SparkSession
    folder: str
    hash_of: HashFunction = xxhash64

    def directory(self) -> DataFrame:
        """Return one row per slot: (slot, bucket, local_depth, owner)."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return one row per distinct text: (owner, key, digest, keep_id, group_size), plus `record` if stored."""
        return self.spark.read.parquet(f"{self.folder}/entries")

    def look_up(
        self, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, text_sha256) for each row of `docs` whose text is in the index.

        The directory is used to prune partitions. Entries that share a hash key are distinguished by SHA-256 digest.
        """
        return self.answer(_build_probes(docs, id, text, self.hash_of))

    def answer(self, probes: DataFrame) -> DataFrame:
        """Look up already materialized probe rows (doc_id, key, digest). See `look_up` for the output."""
        directory = self.directory()
        slots = probes.select(_slot(int(math.log2(directory.count()))))
        owners = (
            slots.join(broadcast(directory), "slot")
            .select("owner")
            .distinct()
            .take(_SMALL_PARTITION_COUNT + 1)
        )
        owner_filter = (
            col("owner").isin([row.owner for row in owners])
            if len(owners) <= _SMALL_PARTITION_COUNT
            else lit(True)
        )
        entries = (
            self.entries()
            .filter(owner_filter)
            .select("digest", "keep_id", "group_size")
        )
        return skew_join(
            probes.select("doc_id", "digest"), entries, "digest", "group_size"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
        )


def build_index(
    docs: DataFrame,
    output_dir: str | None = None,
    id: str = "doc_id",
    text: str = "text",
    store_records: bool = False,
    bucket_bytes: int = 1024 * 1024,
    hash_of: HashFunction = xxhash64,
    sized_keys: DataFrame | None = None,
) -> HashIndex:
    """Index the distinct texts of `docs` in a new `output_dir`, which defaults to a fresh path on shared storage.

    A bucket overflows when its distinct texts exceed `bucket_bytes`. With `store_records`, each entry includes the
    full retained row. Passing precomputed `sized_keys` (key, bytes) saves a scan of the texts. Spark commits the
    files, so losing an executor only requires rerunning its tasks.
    """
    spark = docs.sparkSession
    index = HashIndex(
        spark, resolve_output_dir(spark, output_dir, "hash-index"), hash_of
    )
    sized_keys = (
        docs.select(_hash_key(text, hash_of), _text_bytes(text))
        if sized_keys is None
        else sized_keys
    )
    directory = _plan_directory(sized_keys, bucket_bytes)
    spark.createDataFrame(directory).coalesce(1).write.parquet(
        f"{index.folder}/directory"
    )

    payload_cols = (
        [name for name in docs.columns if name != text] if store_records else []
    )
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in payload_cols)
    payload = [struct(*quoted_cols).alias("others")] if payload_cols else []
    entries = docs.select(
        _hash_key(text, hash_of),
        col(id).alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        col(text).alias("text"),
        *payload,
    )
    slot_owners = broadcast(index.directory().select("slot", "owner"))
    routed = (
        entries.withColumn("slot", _slot(int(math.log2(len(directory)))))
        .join(slot_owners, "slot")
        .drop("slot")
    )
    deduplicated = (
        routed.mapInArrow(merge_before_shuffle, routed.schema)
        .repartitionById(pc.max(directory["owner"]).as_py() + 1, "owner")
        .sortWithinPartitions("key")
        .mapInArrow(_merge_sorted_batches, routed.schema)
    )

    fields = (
        (col("text") if name == text else col("others")[name]).alias(name)
        for name in docs.columns
    )
    record = [struct(*fields).alias("record")] if store_records else []
    output = deduplicated.select(
        "owner",
        "key",
        text_digest("text").alias("digest"),
        "keep_id",
        "group_size",
        *record,
    )
    output.write.parquet(f"{index.folder}/entries")
    return index


def find_exact_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group exact duplicates and return (doc_id, keep_id, group_size, kept, text_sha256) for each row of `docs`.

    Texts of any length are compared byte for byte, with null treated as empty. Each group keeps its largest id; a null
    id is kept only if the group has no other. Rows with the same id and text are all counted and all get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    probes = _build_probes(docs, id, text, xxhash64)
    return build_index(
        docs, id=id, text=text, sized_keys=probes.select("key", "bytes")
    ).answer(probes)


def drop_exact_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns and only one row per (id, text) pair."""
    return (
        build_index(docs, id=id, text=text, store_records=True)
        .entries()
        .select("record.*")
    )
