"""Test near-duplicate clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reviewmill.llm import near_dedup, reports, reports_sql
from reviewmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from reviewmill.llm.sketches import (
    ShingleBlock,
    ParityFilter,
    SimilarityConfig,
    parity_bitmap,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_rows_kept,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_dedup(texts: list[str | None]) -> list[tuple]:
    sets, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 75 * (len(sets[i]) + len(sets[j]) - overlap):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (n, len(sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_adversarial_corpus() -> list[str | None]:
    original = random_text(1, 140)
    boilerplate = random_text(2, 60)
    long_text = random_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "É b",
        "é b",
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    # Pairs exactly at the threshold and one shingle below it, for sets smaller and larger than the sketch size.
    for size in (4, 40, 400):
        texts += [
            numbered_words(f"at{size}-", 0, size + 4),
            numbered_words(f"at{size}-", size // 4, size + 4),
        ]
        texts += [
            numbered_words(f"below{size}-", 0, size + 4),
            numbered_words(f"below{size}-", size // 4 + 1, size + 4),
        ]
    # A transitive chain with disjoint endpoints, many variants near the threshold, and isolated near-duplicate pairs.
    texts += [numbered_words("chain", 12 * step, 12 * step + 100) for step in range(40)]
    texts += [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(250)
    ] + [original] * 150
    texts += [
        replace_random_words(replace_random_words(original, seed, 6), 1000 + seed, 2)
        for seed in range(5, 250, 12)
    ]
    texts += [
        f"{boilerplate} {random_text(100 + seed, 2 + seed % 30)}" for seed in range(120)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_shingles", [500_000, 6_000], ids=["whole homes", "many small blocks"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    texts = make_adversarial_corpus()
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=block_shingles
    )
    assert_same_rows(clusters_df, brute_force_near_dedup(texts))


def test_templated_texts_get_about_one_block_assignment_without_missing_matches(
    spark, monkeypatch
):
    assignment_counts = []
    original_links = near_dedup._NearDuplicateSearch._links

    def links_spy(search, assignments, texts):
        assignment_counts.append(assignments.count())
        return original_links(search, assignments, texts)

    monkeypatch.setattr(near_dedup._NearDuplicateSearch, "_links", links_spy)
    texts = [replace_random_words(random_text(1, 400), seed, 10) for seed in range(600)]
    texts += [
        replace_random_words(text, 1000 + seed, 9)
        for seed, text in enumerate(texts[:20])
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=20_000
    )
    assert_same_rows(clusters_df, brute_force_near_dedup(texts))
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 1.2 * len(texts)


def test_parity_filter_passes_all_pairs_at_threshold_and_few_well_below():
    rng = np.random.default_rng(0)
    false_positives = []
    for union_size in [*range(4, 600, 4), 4000] * 3:
        hashes = rng.integers(-(2**63), 2**63, union_size)
        split = rng.integers(union_size // 4 + 1)
        query, sets = hashes[split:], [
            hashes[: union_size - missing + split]
            for missing in (union_size // 4, union_size * 2 // 5)
        ]
        sets += [hashes[:1], np.arange(3 * union_size), query]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        bitmaps = list(map(parity_bitmap, sets))
        parity_filter = ParityFilter(
            np.array([1, 2, 3, 4, 0]), sizes, bitmaps, SimilarityConfig()
        )
        candidates = set(parity_filter.passed_by(0, len(query), parity_bitmap(query)))
        assert {0} <= candidates <= {0, 1}
        false_positives.append(1 in candidates)
    assert np.mean(false_positives) < 0.05


def test_handles_null_and_duplicate_ids(spark, large_lookups):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    text_c = random_text(3, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, replace_random_words(text_a, 0, 1)),
        (None, text_b),
        (5, text_c),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        find_near_duplicates(docs).drop("n_shingles"),
        [
            *[(5, 5, True)] * 3,
            (None, 5, False),
            (7, 5, False),
            (None, None, True),
            (8, 8, True),
            (9, 9, True),
        ],
    )
    assert_rows_kept(
        drop_near_duplicates(docs),
        docs,
        [(5, text_a), (None, text_b), (5, text_c), (8, None), (9, "")],
    )


def test_sketches_pass_pairs_at_threshold_and_exact_check_rejects_pairs_just_below():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    required_overlaps = config.required_overlaps()
    for union_size in [*range(4, 400, 4), 4000] * 5:
        hashes = rng.integers(-(2**63), 2**63, union_size)
        max_missing = union_size // 4
        split = rng.integers(max_missing + 1)
        for missing, expected_edges in (
            (max_missing, {(0, 1)}),
            (max_missing + 1, set()),
        ):
            sets = [
                np.sort(hashes[split:]),
                np.sort(hashes[: union_size - missing + split]),
            ]
            assert (
                ShingleBlock(
                    np.arange(2), sets, config, required_overlaps
                ).link_residents()
                == expected_edges
            )


def test_rejects_sketch_size_too_small_for_target_miss_rate():
    with pytest.raises(ValueError, match="sketch"):
        SimilarityConfig(sketch_size=4)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.near_copies(spark, sample), sample, reports_sql.NEAR_COPIES
    )
