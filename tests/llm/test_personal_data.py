"""Test PII detection against reference regexes, and weak supervision against known ground truth.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np

from reviewmill.llm import reports
from reviewmill.llm.corpus import read_table
from reviewmill.llm.logistic import fit_logistic
from reviewmill.llm.personal_data import (
    find_candidate_spans,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from reviewmill.llm.weak_supervision import (
    estimate_labeler_accuracies,
    predict_positive_proba,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, documents
from tests.support import assert_same_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "x.y",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+1 (555) 010-2030",
        "00000000",
        "@mail.example.org",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=12)) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (1, "1.1.1.1"), (1, "1.1.1.1")]
    results = find_personal_data(documents(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, [span[:3] for span in spans if span.certain])
            for doc_id, spans in results
        ],
        [(doc_id, find_reference_spans(text)) for doc_id, text in rows],
    )


def test_long_runs_and_many_spans_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 500_000 + " z@y.x",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cc " * 20_000,
    ]
    spans_by_id = dict(find_personal_data(documents(spark, enumerate(texts))).collect())
    assert [len(spans_by_id[n]) for n in range(5)] == [1, 0, 0, 1, 20_000]
    assert (
        spans_by_id[0][0][:3] == ("email", 500_001, 500_006)
        and spans_by_id[4][-1].end == len(texts[4]) - 1
    )


REDACTION_CASES = {
    "Please ask Maria Lopez about it.": "Please ask [name] about it.",
    "Dear Zorvan Quillet, thank you.": "Dear [name], thank you.",
    "Yesterday John Miller left.": "Yesterday [name] left.",
    "Call (415) 555-0134 or +1 (415) 555-0135 today.": "Call [phone] or [phone] today.",
    "Write to jo.doe [at] example [dot] com now": "Write to [email] now",
    "Their SSN is 123-45-6789.": "Their SSN is [national_id].",
    "😀 The family lives at 12 Maple Street, I think.": "😀 The family lives at [address], I think.",
    'password=9f8e7d6c5b4a and token = "a1b2c3d4e5f6"': 'password=[credential] and token = "[credential]"',
    "a@b.c, 10.0.0.1": "[email], [ip]",
}
NON_PII_TEXTS = [
    "Licensed under Creative Commons terms.",
    "Welcome to George Washington University.",
    "Your order 415-555-0134 has shipped.",
    "Buy Buy Buy now, see 3 Easy Steps.",
    'password=changeme, and she said "wonderful"',
    "The code 000-12-3456 and version 1.2.3.400 are fine.",
    "",
    None,
]


def test_classifier_adds_only_spans_supported_by_gazetteers_and_context(spark):
    docs = documents(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))
    candidates_df = docs.select(
        "text", find_candidate_spans("text").alias("candidates")
    )
    assert_no_python_udfs(candidates_df)
    spans_df = candidates_df.select(
        "text",
        fit_span_classifier(candidates_df, "candidates")
        .spans("candidates")
        .alias("spans"),
    )
    redacted_df = spans_df.select("text", redact("text", "spans"))
    assert dict(redacted_df.collect()) == REDACTION_CASES | {
        text: text for text in NON_PII_TEXTS
    }


def test_weak_supervision_recovers_labeler_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.6, 0.6, 0.65, 0.85])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < true_accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies = estimate_labeler_accuracies(patterns, counts)
    assert np.abs(estimated_accuracies - true_accuracies).max() < 0.03

    weights = fit_logistic(
        patterns,
        predict_positive_proba(patterns, estimated_accuracies),
        counts,
        np.zeros(5),
    )
    model_accuracy, majority_accuracy = (
        (np.sign(votes @ w) == y_true[:, 0]).mean() for w in (weights, np.ones(5))
    )
    assert model_accuracy > 0.9 and model_accuracy > majority_accuracy + 0.05


def test_empty_input_returns_empty_result(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_matches_reference_regexes(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in reports.personal_data(spark, sample).collect()
    }
    for doc in read_table(spark, sample, "documents").collect():
        row, spans = rows_by_id.pop(doc.doc_id), find_reference_spans(doc.text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == expected_spans
        assert ("credential" in row.spans) == bool(
            re.search("password=|token = |AKIA", doc.text)
        )
    assert not rows_by_id
