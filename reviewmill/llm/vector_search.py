"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The dimensions are split into
m slices. For a query, each slice gives a partial score for every row, and a row's score is their sum.

1. Each task takes the local top k of every slice. The k-th best score among all these candidates is a safe cutoff.
2. The cutoffs are broadcast. A row that reaches a cutoff scores at least cutoff / m in some slice, so only partial
   scores at or above that uniform threshold are needed. They also give an upper bound on their rows' scores.
3. The missing partial scores are looked up for rows whose upper bound reaches the best cutoff known so far.

Partial scores may be negative, so an incomplete sum is not a lower bound, and phase 1 scores its candidates in full.
A task holds all m slices of its rows and runs the last two phases in one pass. It therefore emits at most k rows per
query, even if a third of all vectors are duplicates of the query, and corpus vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    greatest,
    lit,
    size,
    transform,
)

from reviewmill.llm.staging import Scratch
from reviewmill.operators.ranking import get_top_n_per_group, with_running_total
from reviewmill.session import new_scratch_path

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score long"

# Sentinel: every real score lies strictly between this value and its negation.
_NO_SCORE = -(2**62)
# Dtypes, fastest first, with the magnitude up to which their integer sums are exact (including a safety margin).
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**61}
_QUERIES_AT_ONCE = 128
_ROWS_AT_ONCE = 4096
_COMPONENTS_AT_ONCE = 2**21


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, each truncated or zero-padded to `width`."""
    vectors, matrix = pc.list_slice(vectors, 0, width), np.zeros(
        (len(vectors), width), np.int64
    )
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _select_exact_dtype(queries: np.ndarray, rows: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products of `queries` and `rows` without rounding."""
    abs_queries, abs_rows = (np.abs(matrix.astype(float)) for matrix in (queries, rows))
    norm_bound = (
        np.linalg.norm(abs_queries, axis=1).max(initial=0)
        * np.linalg.norm(abs_rows, axis=1).max()
    )
    score_bound = min(
        norm_bound, abs_queries.max(axis=0, initial=0) @ abs_rows.max(axis=0)
    )
    for dtype, limit in _EXACT_INTEGER_LIMITS.items():
        if score_bound < limit:
            return dtype
    raise OverflowError(
        "the components are too large for 64-bit scores; lower the scale"
    )


def iter_partial_scores(
    queries: np.ndarray, rows: np.ndarray, slices: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and exact partial scores, indexed by (slice, query, row), for each batch of queries."""
    dtype = _select_exact_dtype(queries, rows)
    slice_pairs = list(
        zip(
            *(
                np.array_split(matrix.astype(dtype), slices, axis=1)
                for matrix in (queries, rows)
            )
        )
    )

    def score_batch(start: int) -> tuple[np.ndarray, np.ndarray]:
        query_indices = np.arange(start, min(start + _QUERIES_AT_ONCE, len(queries)))
        partial_scores = np.empty((slices, len(query_indices), len(rows)), dtype)
        for slice_scores, (query_slice, row_slice) in zip(partial_scores, slice_pairs):
            np.matmul(query_slice[query_indices], row_slice.T, out=slice_scores)
        return query_indices, partial_scores

    return map(score_batch, range(0, len(queries), _QUERIES_AT_ONCE))


def _exceeds_bounds(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag the scores above their query's bound. A bound that the cast rounds is outside the score range either way."""
    return scores > bounds.astype(scores.dtype)[:, None]


def _places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as `np.nonzero` for a matrix, several times faster when it is sparse."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _top_k_mask(scores: np.ndarray, lower_bounds: np.ndarray, k: int) -> np.ndarray:
    """Flag the entries that are in the top k of their row of `scores` and above that row's lower bound."""
    mask = _exceeds_bounds(scores, lower_bounds)
    rows_over_k = np.flatnonzero(mask.view(np.uint8).sum(axis=1, dtype=np.uint16) > k)
    if len(rows_over_k):
        mask[rows_over_k] = False
        mask[rows_over_k[:, None], np.argpartition(scores[rows_over_k], -k)[:, -k:]] = (
            True
        )
    return mask


class TopKAccumulator:
    """The running top k rows for each query, ordered by descending score and then by ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates, given as parallel arrays of query indices, row ids and full scores, into the top k."""
        kth_scores = self.scores[query_indices, -1]
        k = self.scores.shape[1]
        qualifies = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_indices, -1]
        )
        updated_queries = np.unique(query_indices[qualifies])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[qualifies]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[qualifies]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[qualifies]]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class QueryBlock:
    """A bounded block of queries, with the search phases that a task runs over its batches of (id, vector) rows."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    slices: int
    skip_own_id: bool

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query indices, row ids and partial scores for each tile of queries and rows.

        Excluded self-matches get `_NO_SCORE` in every slice.
        """
        width = self.vectors.shape[1]
        chunk_size = min(_ROWS_AT_ONCE, _COMPONENTS_AT_ONCE // width + 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ids = chunk["id"].to_numpy()
            skip_self_match = np.isin(self.ids, ids) & self.skip_own_id
            for query_indices, partial_scores in iter_partial_scores(
                self.vectors, _to_matrix(chunk["vector"], width), self.slices
            ):
                for query in np.flatnonzero(skip_self_match[query_indices]):
                    partial_scores[:, query, ids == self.ids[query_indices[query]]] = (
                        _NO_SCORE
                    )
                yield query_indices, ids, partial_scores

    def _report(self, top_k: TopKAccumulator, cutoffs: np.ndarray) -> pa.RecordBatch:
        query, position = np.nonzero(top_k.scores >= cutoffs[:, None])
        matches = {
            "vec_id": top_k.ids[query, position],
            "score": top_k.scores[query, position],
        }
        return pa.record_batch({"query": query, "query_id": self.ids[query], **matches})

    def no_cutoffs(self) -> np.ndarray:
        """Return per-query cutoffs that every real score reaches."""
        return np.full(len(self.ids), _NO_SCORE + 1)

    def gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run phase 1: fully score the local top rows of each slice, and yield the top k per query."""
        top_k, *top_k_by_slice = (
            TopKAccumulator(len(self.ids), self.k) for _ in range(1 + self.slices)
        )
        for query_indices, ids, partial_scores in self._tiles(batches):
            is_candidate = np.zeros(partial_scores.shape[1:], bool)
            for slice_scores, slice_top_k in zip(partial_scores, top_k_by_slice):
                query, row = _places(
                    _top_k_mask(
                        slice_scores, slice_top_k.scores[query_indices, -1], self.k
                    )
                )
                slice_top_k.offer(
                    query_indices[query],
                    ids[row],
                    slice_scores[query, row].astype(np.int64),
                )
                is_candidate[query, row] = True
            query, row = _places(is_candidate)
            top_k.offer(
                query_indices[query],
                ids[row],
                partial_scores[:, query, row].sum(axis=0).astype(np.int64),
            )
        yield self._report(top_k, self.no_cutoffs())

    def resolve(
        self, batches: Iterator[pa.RecordBatch], cutoffs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Run phases 2 and 3: yield the top k local rows that reach each query's cutoff."""
        top_k = TopKAccumulator(len(self.ids), self.k)
        thresholds = -(-cutoffs // self.slices)
        for query_indices, ids, partial_scores in self._tiles(batches):
            query, row = _places(
                _exceeds_bounds(partial_scores, thresholds[query_indices] - 1).any(
                    axis=0
                )
            )
            hit_scores = partial_scores[:, query, row].astype(np.int64, order="C")
            hit_queries = query_indices[query]
            meets_threshold = hit_scores >= thresholds[hit_queries]
            upper_bounds = np.where(
                meets_threshold, hit_scores, thresholds[hit_queries] - 1
            ).sum(axis=0)
            is_exact = meets_threshold.all(axis=0)
            top_k.offer(
                hit_queries[is_exact], ids[row[is_exact]], upper_bounds[is_exact]
            )

            needs_lookup = ~is_exact & (
                upper_bounds
                >= np.maximum(cutoffs[hit_queries], top_k.scores[hit_queries, -1])
            )
            top_k.offer(
                hit_queries[needs_lookup],
                ids[row[needs_lookup]],
                hit_scores[:, needs_lookup].sum(axis=0),
            )
        yield self._report(top_k, cutoffs)


def _search_block(corpus: DataFrame, queries: QueryBlock, path: str) -> None:
    sc = corpus.sparkSession.sparkContext
    k = queries.k
    order_by = [desc("score"), "vec_id"]
    # Unlike a task closure, a broadcast does not ship code, so broadcast the block's plain fields.
    block_bc = sc.broadcast(vars(queries))
    candidates = corpus.mapInArrow(
        lambda batches: QueryBlock(**block_bc.value).gather(batches), _CANDIDATE_SCHEMA
    )
    kth_best = (
        get_top_n_per_group(candidates, k, ["query"], order_by, "rank")
        .filter(col("rank") == k)
        .toArrow()
    )

    cutoffs = queries.no_cutoffs()
    cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
    cutoffs_bc = sc.broadcast(cutoffs)
    resolved = corpus.mapInArrow(
        lambda batches: QueryBlock(**block_bc.value).resolve(batches, cutoffs_bc.value),
        _CANDIDATE_SCHEMA,
    )
    get_top_n_per_group(resolved, k, ["query"], order_by, "rank").drop(
        "query"
    ).write.parquet(path)
    block_bc.destroy()
    cutoffs_bc.destroy()


def _quantise_vectors(df: DataFrame, id: str, vector: str, scale: float) -> DataFrame:
    """Return (id, vector) for the valid rows, with the components quantised to integers."""

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < float("inf")

    quantised = transform(
        vector, lambda component: floor(scale * component.cast("double"))
    )
    valid_df = df.filter(col(id).isNotNull() & forall(vector, is_finite))
    return valid_df.select(col(id).cast("long").alias("id"), quantised.alias("vector"))


def search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id: str = "vec_id",
    vector: str = "embedding",
    scale: float = 1024,
    skip_own_id: bool = True,
    slices: int = 2,
    block_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return up to `k` top-scoring rows of `corpus` for each row of `queries`, as (query_id, rank, vec_id, score).

    Each component x is quantised to floor(scale * x) and the score is the inner product of these integers, so it is
    identical on any machine. Ties go to the smaller id. With `skip_own_id`, a query never matches rows with its own id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows are ranked separately, and duplicate queries each get their own results. Other
    columns are ignored, and the result is empty if either input is. Scores that could overflow fail the job.

    Queries are broadcast in blocks that fit in `block_bytes` along with their top-k state, and the corpus is scanned
    twice per block. A task uses at most that much extra memory for each of the `slices`. Neither setting affects the
    result.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be at least 1")
    spark = corpus.sparkSession
    corpus_vectors = _quantise_vectors(corpus, id, vector, scale)
    output_dir = new_scratch_path(spark, "neighbours")
    with Scratch(spark) as scratch:
        numbered = scratch.save(
            with_running_total(
                _quantise_vectors(queries, id, vector, scale), lit(1), "number"
            )
        )
        n_queries, width = numbered.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        queries_per_block = max(block_bytes // (8 * (width + 2 * k + 2)), 1)
        for start in range(1, max(n_queries, 1) + 1, queries_per_block):
            block = numbered.filter(
                col("number").between(start, start + queries_per_block - 1)
            ).toArrow()
            ids, vectors = block["id"].to_numpy(), _to_matrix(
                block["vector"].combine_chunks(), width
            )
            _search_block(
                corpus_vectors,
                QueryBlock(ids, vectors, k, slices, skip_own_id),
                f"{output_dir}/{start}",
            )
    return (
        spark.read.schema(_RESULT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(output_dir)
    )
