"""Test exact deduplication with the extendible hash index against Python and SQL reference implementations."""

import hashlib
import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, shiftleft, xxhash64

from reviewmill.llm import reports, reports_sql
from reviewmill.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
    merge_before_shuffle,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_rows_kept,
    documents,
    random_text,
)
from tests.support import assert_same_rows

LONG_TEXT = "long " * 400_000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "Case",
            "case",
            "case ",
            "é",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ]
    ),
    *((100 + n, random_text(n % 150, 8)) for n in range(200)),
    *((1000 + n, "a third of all rows") for n in range(120)),
    *[(2000, "repeated row")] * 2,
    (2000, "repeated id"),
    (None, "case"),
    (None, "no id"),
]


def expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            keep_ids[text],
            len(ids),
            doc_id == keep_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "hash_of",
    [
        xxhash64,
        lambda text: shiftleft(length(text).cast("long"), 62),
        lambda text: length(text) * 0 + 2**40,
    ],
    ids=["good hash", "four keys", "one key"],
)
def test_groups_by_exact_bytes_despite_hash_collisions(spark, configure, hash_of):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    docs_df = documents(spark, ROWS)
    assert_same_rows(
        build_index(docs_df, bucket_bytes=500, hash_of=hash_of).look_up(docs_df),
        expected_dedup_rows(ROWS),
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, None),
            (4, "a"),
            (4, "a"),
            (None, "a"),
            (None, "b"),
            (4, "c"),
        ],
    )
    assert_rows_kept(
        drop_exact_duplicates(docs_df),
        docs_df,
        [(3, None), (4, "a"), (None, "b"), (4, "c")],
    )


def test_persisted_index_detects_duplicates_in_new_documents(spark, tmp_path):
    index = build_index(
        documents(spark, [(n, random_text(n, 8)) for n in range(200)]),
        str(tmp_path),
        bucket_bytes=500,
    )
    directory = index.directory().toPandas().sort_values("slot")
    assert directory.bucket.nunique() > 16 and directory.owner.is_monotonic_increasing
    assert (directory.groupby("bucket").owner.nunique() == 1).all()
    result_df = index.look_up(
        documents(spark, [(900, random_text(7, 8)), (901, "never seen")])
    )
    assert_same_rows(result_df.select("doc_id", "keep_id", "kept"), [(900, 7, False)])


@given(st.lists(st.integers(0, 30), min_size=32, max_size=32), st.integers(1, 200))
def test_buckets_split_only_until_within_capacity(cell_sizes, capacity):
    depths = grow_directory(np.array(cell_sizes), capacity)
    assert len(depths) == 2 ** depths.max()
    for slot, depth in enumerate(depths):
        cell = slot * 32 // len(depths)
        width = 32 >> depth
        assert width == 1 or sum(cell_sizes[cell - cell % width :][:width]) <= capacity
        assert (
            depth == 0
            or sum(cell_sizes[cell - cell % (2 * width) :][: 2 * width]) > capacity
        )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert find_exact_duplicates(docs_df).isEmpty()
    assert_rows_kept(drop_exact_duplicates(docs_df), docs_df, [])


def test_report_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.exact_copies(spark, sample), sample, reports_sql.EXACT_COPIES
    )


def run_map_side_dedup(batches: list[list[str]]) -> list[tuple]:
    """Return the (text, keep_id, group_size) rows a map task emits. IDs are sequential; equal-length texts share a hash key."""
    ids = itertools.count()
    record_batches = (
        pa.RecordBatch.from_pylist(
            [
                dict(key=len(text), keep_id=next(ids), group_size=1, text=text)
                for text in texts
            ]
        )
        for texts in batches
    )
    map_output = pa.Table.from_batches(merge_before_shuffle(record_batches))
    return [
        (row["text"], row["keep_id"], row["group_size"])
        for row in map_output.to_pylist()
    ]


def test_map_side_dedup_emits_frequent_text_once():
    map_output = run_map_side_dedup(
        [["hot", f"{n:03}", "hot"] for n in range(50)] + [["end"], ["hot"]]
    )
    assert map_output == [
        *((f"{n:03}", 3 * n + 1, 1) for n in range(50)),
        ("end", 150, 1),
        ("hot", 151, 101),
    ]


def test_map_side_dedup_flushes_buffer_over_size_limit():
    map_output = run_map_side_dedup([[letter * 3_000_000] * 2 for letter in "abca"])
    assert sorted((text[0], *rest) for text, *rest in map_output) == [
        ("a", 1, 2),
        ("a", 7, 2),
        ("b", 3, 2),
        ("c", 5, 2),
    ]
