"""Tests for the three-phase top-k search against a brute-force reference that scores every row for every query."""

import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import reports, reports_sql
from reviewmill.llm.vector_search import (
    TopKAccumulator,
    QueryBlock,
    iter_partial_scores,
    search,
)
from tests.llm.corpora import assert_matches_corpus_sql, documents
from tests.support import assert_same_rows

COLUMNS = "vec_id long, embedding array<double>"


def brute_force_top_k(
    rows: list[tuple], queries: list[tuple], k: int = 10, skip_own_id: bool = True
) -> list[tuple]:
    def quantize_valid_rows(input_rows: list[tuple]) -> list[tuple]:
        valid_rows = (
            row
            for row in input_rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return [
            (vec_id, [math.floor(1024 * x) for x in vector])
            for vec_id, vector in valid_rows
        ]

    results = []
    candidates = quantize_valid_rows(rows)
    for query_id, query in quantize_valid_rows(queries):
        eligible = (row for row in candidates if row[0] != query_id or not skip_own_id)
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def make_record_batch(ids, vectors) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": pa.array(ids, pa.int64()),
            "vector": pa.array(list(vectors), pa.list_(pa.int64())),
        }
    )


@pytest.mark.parametrize(
    ("slices", "block_bytes"),
    [(2, 2**25), (5, 4000)],
    ids=["one block", "several blocks"],
)
def test_search_matches_brute_force(spark, slices, block_bytes):
    rng = random.Random(0)
    hot_vector = [rng.gauss(0, 1) for _ in range(12)]
    rows = [
        (n, hot_vector if n % 3 == 0 else [rng.gauss(0, 1) for _ in range(12)])
        for n in range(-100, 1400)
    ]
    rows += [
        (2000 + n, [x + rng.gauss(0, 0.002) for x in hot_vector]) for n in range(200)
    ]
    corpus = documents(spark, rows, COLUMNS)
    actual = search(
        corpus, corpus.filter("vec_id % 50 = 0"), slices=slices, block_bytes=block_bytes
    )
    assert_same_rows(
        actual, brute_force_top_k(rows, [row for row in rows if row[0] % 50 == 0])
    )


@pytest.mark.parametrize(("k", "skip_own_id"), [(3, True), (50, False)])
def test_edge_case_vectors_match_brute_force(spark, k, skip_own_id):
    rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf]),
        (None, [9.0, 9.0]),
        (5, []),
    ]
    rows += [
        (6, [0.0, -0.0]),
        (7, [-1e-9, 0.5]),
        (7, [-1e-9, 0.5]),
        (7, [2.0]),
        (8, [-3.0, -1.0, 4.0]),
    ]
    rows += [
        (9, [300_000.001, 1.0]),
        (10, [300_000.002, -1.0]),
        (11, [0.01] * 20_000),
        (-(2**63), [0.25, 0.25]),
    ]
    corpus = documents(spark, rows, COLUMNS)
    assert_same_rows(
        search(corpus, corpus, k, skip_own_id=skip_own_id),
        brute_force_top_k(rows, rows, k, skip_own_id),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(-3, 3), min_size=4, max_size=4), min_size=1),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_pruning_by_per_slice_cutoff_preserves_top_k(vectors, k, slices):
    block = QueryBlock(
        np.array([0]), np.array(vectors[:1]), k, slices, skip_own_id=True
    )
    batch = make_record_batch(range(len(vectors)), vectors)
    expected = sorted(
        (-int(np.dot(vectors[0], vector)), n) for n, vector in enumerate(vectors) if n
    )[:k]
    [gathered] = block.gather(iter([batch[:3], batch[3:]]))
    cutoffs = (
        gathered["score"].to_numpy()[-1:] if len(gathered) == k else block.no_cutoffs()
    )
    [resolved] = block.resolve(iter([batch[:3], batch[3:]]), cutoffs)
    assert [(-row["score"], row["vec_id"]) for row in resolved.to_pylist()] == expected


def test_resolve_prunes_most_candidates_and_caps_duplicates_at_k(monkeypatch):
    vectors = np.random.default_rng(0).integers(-500, 500, (20_000, 64))
    block = QueryBlock(np.arange(20), vectors[:20], 10, 2, True)
    batch = make_record_batch(range(20_000), vectors)
    [gathered] = block.gather(iter([batch]))
    cutoffs = gathered["score"].to_numpy()[9::10]
    scored_counts = []
    original_offer = TopKAccumulator.offer
    monkeypatch.setattr(
        TopKAccumulator,
        "offer",
        lambda *args: (scored_counts.append(len(args[1])), original_offer(*args)),
    )
    list(block.resolve(iter([batch]), cutoffs))
    assert sum(scored_counts) < 0.05 * 20 * 20_000

    [resolved] = block.resolve(
        iter([make_record_batch(range(5000), vectors[[0] * 5000])]), cutoffs
    )
    assert [
        row["vec_id"] for row in resolved.to_pylist() if row["query_id"] == 0
    ] == list(range(1, 11))


def test_broadcasts_fit_size_limit_and_deserialize_without_this_package(
    spark, monkeypatch
):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    corpus = documents(spark, [(n, [0.5] * 100) for n in range(20)], COLUMNS)
    assert search(corpus, corpus, k=30, block_bytes=16_000).count() == 20 * 19
    assert len(payloads) == 4 and all(
        len(payload) <= 16_000 and b"reviewmill" not in payload for payload in payloads
    )


@pytest.mark.parametrize("size", [300, 700, 3000, 10**7, 10**8], ids="up to {}".format)
def test_partial_scores_are_exact_across_dtype_limits(size):
    vectors = np.random.default_rng(size).integers(size // 2, size, (200, 24))
    vectors[::7] *= -1
    for query_indices, partial_scores in iter_partial_scores(vectors, vectors, 3):
        expected = [
            part[query_indices] @ part.T for part in np.split(vectors, 3, axis=1)
        ]
        assert np.array_equal(partial_scores.astype(np.int64), expected)


def test_top_k_accumulates_across_batches_with_mixed_magnitudes_and_increasing_scores():
    rng = np.random.default_rng(0)
    vectors = np.concatenate(
        [
            rng.integers(-magnitude, magnitude, (50, 6))
            for magnitude in (10, 10**9, 100, 10**14, 10)
        ]
    )
    vectors = np.concatenate([vectors, np.arange(50)[:, None] * vectors[0] * 10**13])
    block = QueryBlock(np.arange(40), vectors[:40], 3, 2, True)
    batch = make_record_batch(range(300), vectors)
    batches = [batch.slice(start, 25) for start in range(0, 300, 25)]
    [gathered] = block.gather(iter(batches))
    [resolved] = block.resolve(iter(batches), gathered["score"].to_numpy()[2::3])
    rankings = (
        sorted(
            (-score, n)
            for n, score in enumerate(vectors @ vectors[query_id])
            if n != query_id
        )
        for query_id in range(40)
    )
    expected = [neighbor for ranking in rankings for neighbor in ranking[:3]]
    assert [(-row["score"], row["vec_id"]) for row in resolved.to_pylist()] == expected


def test_raises_when_scores_would_overflow():
    with pytest.raises(OverflowError):
        iter_partial_scores(np.array([[2**40]]), np.array([[2**40]]), 1)


def test_empty_corpus_or_queries_return_no_rows(spark):
    single_df = documents(spark, [(1, [1.0])], COLUMNS)
    empty_df = documents(spark, [], COLUMNS)
    assert (
        search(single_df, empty_df).isEmpty()
        and search(empty_df, single_df).isEmpty()
        and search(single_df, single_df).isEmpty()
    )


def test_report_matches_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.nearest_vectors(spark, sample), sample, reports_sql.NEAREST_VECTORS
    )
