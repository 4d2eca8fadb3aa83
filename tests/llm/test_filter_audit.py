"""Test the filter audit against a brute-force run of every filter order over every document."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import length

from reviewmill.llm import reports, reports_sql
from reviewmill.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    find_removal_steps,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_text,
)
from tests.support import assert_same_rows, make_df

COLUMNS = "doc_id long, text string, source string"


def get_failed_filters(doc_id: int | None, text: str, docs: list[tuple]) -> set[str]:
    words = text.encode().split()
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in docs
        ),
    }
    return {name for name, fails in conditions.items() if fails}


def brute_force_audit(docs: list[tuple], good_ids: set, toxic_ids: set) -> list[tuple]:
    evaluated = [
        (source or "", doc_id, get_failed_filters(doc_id, text or "", docs))
        for doc_id, text, source in docs
    ]
    rows, shapley = [], Counter()
    for group in {group for group, _, _ in evaluated}:
        group_docs = [
            (doc_id, failed)
            for doc_group, doc_id, failed in evaluated
            if doc_group == group
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = group_docs, []
            for step, name in enumerate(order, start=1):
                removed, remaining = (
                    [doc for doc in remaining if (name in doc[1]) == fails]
                    for fails in (True, False)
                )
                redundant = sum(name in failed for _, failed in already_removed)
                exclusive = sum(failed == {name} for _, failed in group_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *removed_by_label,
                        name,
                    )
                )
                already_removed = already_removed + removed
                shapley[group, name] += len(removed)
    return [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows]


def distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize(
    "large", [False, True], ids=["few copies", "too many to broadcast"]
)
def test_audit_counts_match_brute_force(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("large_lookups")
    boundary_texts = [
        distinct_words(199),
        distinct_words(200),
        f"{distinct_words(100)}\n" * 2,
        "AB" + "😀" * 98,
    ]
    boundary_texts += [
        f"{distinct_words(100)}\v" * 2 + "w0",
        "AB" + "é" * 97,
        distinct_words(100) + " W0" + " w0" * 101,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(0, 200_000),
        distinct_words(50_000) + " #",
        "SALE! 50% " * 150,
    ]
    texts += [
        f"{distinct_words(150 + 9 * n, 'wW'[n % 2])}{' x' * 90 * (n % 5)}{'|' * (n % 3)}"
        for n in range(20)
    ]
    docs = [
        (n, text, ["web", "books", None, ""][n % 4])
        for n, text in enumerate(texts + texts[::3])
    ]
    docs += [
        (None, texts[9], "web"),
        (-1, texts[9], "alone"),
        docs[10],
        *((100 + n, "hot", "web") for n in range(40)),
    ]
    labels = [(n, n % 2, [1, 0, None][n % 3]) for n in range(0, 130, 1)] + [
        (0, 1, 0),
        (None, 1, 1),
    ]
    documents(spark, docs, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    assert_same_rows(
        reports.filter_interactions(spark, str(tmp_path)),
        brute_force_audit(docs, good_ids, toxic_ids),
    )


def test_removal_step_is_first_failed_filter_in_each_order():
    orders = np.array(list(permutations(range(4))))
    fails = np.arange(16)[:, None] >> np.arange(4) & 1 == 1
    expected = [
        [[*pattern[order], True].index(True) for order in orders] for pattern in fails
    ]
    assert find_removal_steps(fails, orders).tolist() == expected


def test_accepts_custom_filters_and_orders_and_treats_null_condition_as_pass(spark):
    docs = documents(
        spark, [(1, "a", "x"), (2, "a", "y"), (3, "bb", "x"), (4, None, "z")], COLUMNS
    )
    filters = {
        "short": length("text") < 2,
        "copy": DuplicateFilter(),
        "same site": DuplicateFilter("source"),
    }
    audit_df = audit_filters(
        docs, filters, orders=[("copy", "short", "same site")], part="part"
    )
    assert_same_rows(
        audit_df.drop("part", "filter_order"),
        [
            (1, 3, 1, 0, 0, 1, "copy"),
            (2, 2, 1, 1, 1, 1, "short"),
            (3, 1, 1, 0, 1, 1, "same site"),
        ],
    )
    assert audit_df.first().filter_order == "copy,short,same site"


def test_rejects_incomplete_or_too_many_orders(spark):
    docs = documents(spark, [], COLUMNS)
    filters = {f"longer{n}": length("text") > n for n in range(12)}
    with pytest.raises(ValueError, match="too many"):
        audit_filters(docs, filters)
    with pytest.raises(ValueError, match="every filter once"):
        audit_filters(docs, filters, orders=[["longer0"]])


def test_empty_input_returns_empty_result(spark):
    labels_df = make_df(spark, "doc_id long, good boolean", [])
    assert audit_filters(
        documents(spark, [], COLUMNS), {"copy": DuplicateFilter()}, labels_df
    ).isEmpty()


def test_report_matches_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.filter_interactions(spark, sample),
        sample,
        reports_sql.FILTER_INTERACTIONS,
    )
