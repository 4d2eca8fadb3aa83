"""Latent Dirichlet allocation (LDA) by expectation maximisation (EM), for a vocabulary of any size.

Each document partition is stored as one block of arrays, which is not shuffled between iterations. In each iteration a
block allocates its term occurrences to topics. These counts are shuffled by term and summed, and each block receives
the global counts of its own terms. No task holds the full topic matrix, and no per-document data is shuffled.

Initialisation and updates match MLlib's `em` optimizer, so the same seed gives the same topics. MLlib is much slower
because it rebuilds a graph with an edge per document-term pair in every iteration.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from reviewmill.session import get_checkpoint_dir

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERM_SMOOTHING = 0.1
_ITERATIONS_PER_CHECKPOINT = 5
# Per-topic totals are aggregated as the counts of a sentinel term that is present in every block.
_TOTALS_TERM_INDEX = -1
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_STATE_MASK = 2**48 - 1
_DRAWS_AT_ONCE = 2**15


class _DocTermBlock(NamedTuple):
    """A sparse document-term matrix. `lengths` counts each document's contiguous cells; `columns` indexes `terms`."""

    terms: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    occurrences: np.ndarray


class _TopicCounts(NamedTuple):
    """A block's expected occurrence counts by term and by document, with one row per topic."""

    terms: np.ndarray
    by_term: np.ndarray
    by_document: np.ndarray


# (block ID, subset of the block's terms, their counts with one row per topic)
_CountsSlice = tuple[int, np.ndarray, np.ndarray]


def _serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition of (document, term_index) rows into a single row holding its block's arrays."""
    if non_empty_batches := [batch for batch in batches if batch.num_rows]:
        doc_ids, term_indices = (
            column.to_numpy()
            for column in pa.Table.from_batches(non_empty_batches).columns
        )
        terms, columns = np.unique(
            np.append(_TOTALS_TERM_INDEX, term_indices), return_inverse=True
        )
        rows = np.unique(doc_ids, return_inverse=True)[1]
        cells, occurrences = np.unique(
            rows * len(terms) + columns[1:], return_counts=True
        )
        block = _DocTermBlock(
            terms, np.bincount(cells // len(terms)), cells % len(terms), occurrences
        )
        yield pa.record_batch(
            {
                name: [values.astype(np.int32).tobytes()]
                for name, values in block._asdict().items()
            }
        )


def _deserialize_block(row: Row) -> _DocTermBlock:
    return _DocTermBlock(*(np.frombuffer(values, np.int32) for values in row))


def _generate_java_random_doubles(seed: int, count: int) -> np.ndarray:
    """Return the first `count` doubles of `java.util.Random(seed)`, to match MLlib's initialisation."""
    powers = np.cumprod(np.full(2 * _DRAWS_AT_ONCE, _MULTIPLIER, np.uint64))
    offsets = (np.cumsum(powers) - powers + 1) * _INCREMENT
    state = (seed ^ _MULTIPLIER) & _STATE_MASK
    samples = np.empty((count // _DRAWS_AT_ONCE + 1, _DRAWS_AT_ONCE))
    for row in samples:
        states = (powers * state + offsets) & _STATE_MASK
        state, row[:] = (
            states[-1],
            ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53,
        )
    return samples.ravel()[:count]


def _allocate_topic_counts(block: _DocTermBlock, weights: np.ndarray) -> _TopicCounts:
    """Allocate each cell's occurrences to topics in proportion to its column of `weights`. Overwrites `weights`."""
    weights *= block.occurrences / weights.sum(axis=0)
    by_document = np.add.reduceat(
        weights, np.cumsum(block.lengths) - block.lengths, axis=1
    )
    by_term = np.stack(
        [np.bincount(block.columns, topic_weights) for topic_weights in weights]
    )
    by_term[:, 0] = by_document.sum(axis=1)
    return _TopicCounts(block.terms, by_term, by_document)


def _initialize_block_counts(
    numbered: tuple[int, _DocTermBlock], topics: int, seed: int
) -> tuple[int, _TopicCounts]:
    block_id, block = numbered
    return block_id, _allocate_topic_counts(
        block,
        _generate_java_random_doubles(seed + block_id, len(block.columns) * topics)
        .reshape(-1, topics)
        .T,
    )


def _update_block_counts(
    parts: Iterable[_DocTermBlock | _TopicCounts | _CountsSlice], vocabulary_size: int
) -> _TopicCounts:
    """Run one EM update for a block, given the block, its previous counts and the global counts of its terms."""
    [block], [counts], slices = (
        [part for part in parts if type(part) is part_type]
        for part_type in (_DocTermBlock, _TopicCounts, tuple)
    )
    global_counts = _sum_term_counts(slices)[1]
    topic_term_probs = (global_counts + _TERM_SMOOTHING) / (
        global_counts[:, :1] + vocabulary_size * _TERM_SMOOTHING
    )
    weights = np.repeat(
        counts.by_document + 1 / len(global_counts), block.lengths, axis=1
    )
    for topic_weights, term_probs in zip(weights, topic_term_probs):
        topic_weights *= term_probs.take(block.columns)
    return _allocate_topic_counts(block, weights)


def _sum_term_counts(pieces: Iterable[_CountsSlice]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and their total counts, summed in block order for deterministic rounding."""
    _, terms, counts = zip(*sorted(pieces, key=lambda counts_slice: counts_slice[0]))
    unique_terms, positions = np.unique(np.concatenate(terms), return_inverse=True)
    return unique_terms, np.stack(
        [np.bincount(positions, topic_counts) for topic_counts in np.hstack(counts)]
    )


def _shard_by_term(counts_rdd: RDD, num_shards: int) -> RDD:
    """Split each block's counts by vocabulary shard and group the slices by shard."""

    def split_into_shards(
        numbered: tuple[int, _TopicCounts],
    ) -> Iterator[tuple[int, _CountsSlice]]:
        block_id, (terms, by_term, _) = numbered
        order = np.argsort(terms % num_shards, kind="stable")
        shard_ids, offsets = np.unique(terms[order] % num_shards, return_index=True)
        for shard_id, indices in zip(shard_ids.tolist(), np.split(order, offsets[1:])):
            yield shard_id, (block_id, terms[indices], by_term[:, indices])

    return counts_rdd.flatMap(split_into_shards).groupByKey(num_shards).values()


def _get_global_counts_per_block(
    pieces: Iterable[_CountsSlice],
) -> list[tuple[int, _CountsSlice]]:
    unique_terms, global_counts = _sum_term_counts(pieces)
    return [
        (
            block_id,
            (block_id, terms, global_counts[:, np.searchsorted(unique_terms, terms)]),
        )
        for block_id, terms, _ in pieces
    ]


def _to_term_weight_rows(
    pieces: Iterable[_CountsSlice],
) -> list[tuple[int, list[float]]]:
    terms, global_counts = _sum_term_counts(pieces)
    return [
        (term, weights)
        for term, weights in zip(terms.tolist(), global_counts.T.tolist())
        if term != _TOTALS_TERM_INDEX
    ]


def fit_topic_counts(
    occurrences_df: DataFrame,
    vocabulary_size: int,
    topics: int,
    seed: int,
    iterations: int,
) -> DataFrame:
    """Fit LDA and return each `term_index` with its `weights`, the term's expected occurrence count per topic.

    `occurrences_df` has one (`document`, `term_index`) row per occurrence. It must be partitioned by document, with
    partitions small enough for their arrays to fit in a task's memory.
    """
    spark = occurrences_df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    block_schema = ", ".join(f"{name} binary" for name in _DocTermBlock._fields)
    serialized_rdd = (
        occurrences_df.select("document", "term_index")
        .mapInArrow(_serialize_block, block_schema)
        .rdd
    )
    num_partitions = serialized_rdd.getNumPartitions()
    # Unlike a DataFrame, an RDD keeps its partitioner across Python steps and checkpoints, so grouping needs no shuffle.
    partitioned_rdd = serialized_rdd.mapPartitionsWithIndex(
        lambda block_id, rows: ((block_id, row) for row in rows)
    ).partitionBy(num_partitions)
    blocks_rdd = partitioned_rdd.mapValues(_deserialize_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    counts_rdd = blocks_rdd.map(
        partial(_initialize_block_counts, topics=topics, seed=seed),
        preservesPartitioning=True,
    )
    cached_rdds = [counts_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for iteration in range(1, iterations + 1):
            global_counts_rdd = (
                _shard_by_term(counts_rdd, num_partitions)
                .flatMap(_get_global_counts_per_block)
                .partitionBy(num_partitions)
            )
            grouped_rdd = (
                blocks_rdd.union(counts_rdd)
                .union(global_counts_rdd)
                .groupByKey(num_partitions)
            )
            counts_rdd = grouped_rdd.mapValues(
                partial(_update_block_counts, vocabulary_size=vocabulary_size)
            )
            cached_rdds.append(counts_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                counts_rdd.checkpoint()
                counts_rdd.count()
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        return (
            _shard_by_term(counts_rdd, num_partitions)
            .flatMap(_to_term_weight_rows)
            .toDF("term_index int, weights array<double>")
        )
    finally:
        for rdd in (blocks_rdd, *cached_rdds):
            rdd.unpersist()
