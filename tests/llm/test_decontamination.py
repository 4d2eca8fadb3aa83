"""Test winnowing-based decontamination against a brute-force sliding-window reference."""

import random
import re

import pytest

from reviewmill.llm import decontamination, reports, reports_sql
from reviewmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_rows_kept,
    assert_no_python_udfs,
    documents,
    random_text,
)
from tests.support import assert_same_rows

ITEM_COLUMNS = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, item_tokens in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(item_tokens) - window + 1, 1)):
            ngram_index.setdefault(item_tokens[start : start + window], set()).add(
                item_id
            )
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matches = [
            (pos, size)
            for size in sizes
            for pos in range(len(tokens) - size + 1)
            if tokens[pos : pos + size] in ngram_index
        ]
        matched_positions = {
            pos + offset for pos, size in matches for offset in range(size)
        }
        item_ids = {
            item_id
            for pos, size in matches
            for item_id in ngram_index[tokens[pos : pos + size]]
        } - {None}
        results.append(
            (doc_id, len(tokens), sorted(matched_positions), sorted(map(str, item_ids)))
        )
    return results


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(10, "ab"), (10, "abcdefgh"), (7, "abc")]
)
def test_finds_all_matches_in_repetitive_text(spark, window, vocabulary):
    rng = random.Random(0)
    min_words = 1 if len(vocabulary) > 4 else 6
    items = [
        (n, " ".join(rng.choices(vocabulary, k=n))) for n in range(min_words, 25)
    ] + [(30, "a " * 12)]
    docs = [(n, " ".join(rng.choices(vocabulary, k=n % 80))) for n in range(200)] + [
        (200, "a " * 40)
    ]
    docs += [
        (300 + n, f"{docs[n][1]} {text[2 * (n % 3) :]} {docs[n + 1][1]}")
        for n, text in items
    ]
    result_df = find_contamination(
        documents(spark, docs), documents(spark, items, ITEM_COLUMNS), window
    )
    assert_same_rows(result_df, brute_force_contamination(docs, items, window))


@pytest.mark.parametrize(
    "large", [False, True], ids=["small benchmark", "too large to broadcast"]
)
def test_handles_edge_case_documents_and_items(spark, request, large):
    if large:
        request.getfixturevalue("large_lookups")
    question = random_text(1, 30).split()
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:])),
        (10, "École du soir"),
        (None, "unnamed item text"),
    ]
    items += [(3, None), (4, ""), (5, "?!"), (2, " ".join(question))]
    contaminated = [
        (20, ", ".join(question[7:17]).upper()),
        (21, f"{random_text(2, 100_000)} {'_'.join(question[:12])}"),
    ]
    contaminated += [(None, "an unnamed item text"), *[(22, "l'École du soir")] * 2]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (22, "l'école du soir"),
        (None, " ".join(question[:9])),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = documents(spark, items, ITEM_COLUMNS)
    result_df = find_contamination(docs_df, benchmark_df)
    assert_no_python_udfs(result_df)
    assert_same_rows(result_df, brute_force_contamination(contaminated + clean, items))
    assert_rows_kept(drop_contaminated(docs_df, benchmark_df), docs_df, clean)


def test_shared_question_stem_does_not_cause_join_explosion(spark, monkeypatch):
    join_results = []
    join_lookup = decontamination.join_lookup

    def join_lookup_spy(*args):
        join_results.append(join_lookup(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "join_lookup", join_lookup_spy)
    stem = "which of the following statements about this is true"
    items = [(n, f"item{n} {stem} of{n} {random_text(n, 8)}") for n in range(500)]
    docs = [(n, f"{random_text(-n, 20)} {stem} doc{n}") for n in range(500)] + [
        (500, f"so {stem} of7")
    ]
    result_df = find_contamination(
        documents(spark, docs), documents(spark, items, ITEM_COLUMNS)
    )
    assert_same_rows(result_df, brute_force_contamination(docs, items))
    assert join_results[0].count() <= 3


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = documents(spark, [(1, "some words")], ITEM_COLUMNS)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert_same_rows(
        find_contamination(docs_df, benchmark_df.limit(0)), [(1, 2, [], [])]
    )


def test_report_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.contamination(spark, sample), sample, reports_sql.CONTAMINATION
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, sample, configure):
    configure("spark.sql.adaptive.enabled", False)
    execution = reports.contamination(spark, sample)._jdf.queryExecution()
    method_sizes = re.findall(
        "maxMethodCodeSize:([0-9]+)",
        spark._jvm.PythonSQLUtils.explainString(execution, "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000
