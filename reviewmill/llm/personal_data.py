"""Detection and redaction of personal data (PII) using weak supervision.

Detectors propose candidate spans, and regex, gazetteer and context labelers vote on each. Expectation-maximisation
estimates each labeler's accuracy from vote agreement across the corpus. The resulting probabilities train a logistic
span classifier, which decides every span that format validation alone does not mark as certain.

Texts are processed only by DataFrame operations and are never shuffled. Votes and features have a fixed number of
combinations, and only their counts are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    col,
    concat,
    exp,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reviewmill.llm import personal_data_rules as rules
from reviewmill.llm.expressions import let, prefix_scan, text_or_empty
from reviewmill.llm.logistic import fit_logistic
from reviewmill.llm.weak_supervision import (
    estimate_labeler_accuracies,
    predict_positive_proba,
)
from reviewmill.session import checkpoint

_CONTEXT_CHARS = 40


def _find_detector_matches(detector_index: int, text: Column) -> Column:
    """Return one detector's matches. Offsets are prefix sums of the lengths of matches and the gaps between them."""
    detector = rules.DETECTORS[detector_index]

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = matches[i]
            after = F.left(gaps[i + 1], lit(_CONTEXT_CHARS))
            return let(
                F.right(gaps[i], lit(_CONTEXT_CHARS)),
                lambda before: struct(
                    (end - length(value)).alias("start"),
                    end.alias("end"),
                    lit(detector_index).alias("finder"),
                    (detector.check(value) if detector.certain else lit(False)).alias(
                        "certain"
                    ),
                    rules.apply_labelers(detector, before, value, after).alias("votes"),
                    rules.extract_span_features(before, value).alias("traits"),
                ),
            )

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda left, right: left + right), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), build_spans_or_empty)


def find_candidate_spans(text: Column | str) -> Column:
    """Return all detector matches in the full text as an array of (start, end, finder, certain, votes, traits)."""
    return concat(
        *(
            _find_detector_matches(i, text_or_empty(text))
            for i in range(len(rules.DETECTORS))
        )
    )


def _with_max_previous_end(spans: Column) -> Column:
    """Sort `spans` by start, longest first, and add `reach`: the maximum end offset of all preceding spans."""

    def with_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["certain"], span.alias("span"))

    def annotate(sorted_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        return let(
            max_ends,
            lambda ends: transform(
                sorted_spans, lambda span, i: span.withField("reach", ends[i])
            ),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], annotate)


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted logistic classifier: estimated labeler accuracies, and weights for detectors, votes and features."""

    reliabilities: Mapping[str, float]
    finder_weights: tuple[float, ...]
    signal_weights: tuple[float, ...]

    def _probability(self, candidate: Column) -> Column:
        features = concat(candidate["votes"], candidate["traits"])
        terms = zip_with(
            features,
            lit(list(self.signal_weights)),
            lambda feature, weight: feature * weight,
        )
        bias = lit(list(self.finder_weights))[candidate["finder"]]
        return 1 / (1 + exp(-aggregate(terms, bias, lambda acc, term: acc + term)))

    def spans(self, candidates: Column | str, threshold: float = 0.5) -> Column:
        """Return the candidates classified as personal data: an array of (kind, start, end, certain, probability).

        `candidates` is the output of `find_candidate_spans`. Spans marked `certain` are always kept. Others are kept if
        their probability exceeds `threshold` and they are not nested in a kept span. Offsets are zero-based code points
        with exclusive ends. Results are sorted by start, then in `KINDS` order.
        """
        scored = transform(
            candidates,
            lambda span: span.withField("probability", self._probability(span)),
        )
        accepted = F.filter(
            scored, lambda span: span["certain"] | (span["probability"] > threshold)
        )
        selected = F.filter(
            _with_max_previous_end(accepted),
            lambda span: span["certain"] | (span["end"] > span["reach"]),
        )
        kind_indices = lit(
            [rules.KINDS.index(detector.kind) for detector in rules.DETECTORS]
        )

        def with_sort_key(span: Column) -> Column:
            kind_index = kind_indices[span["finder"]]
            fields = (
                span[name].alias(name)
                for name in ("start", "end", "certain", "probability")
            )
            output_span = struct(
                lit(list(rules.KINDS))[kind_index].alias("kind"), *fields
            )
            return struct(
                span["start"], kind_index.alias("kind"), output_span.alias("span")
            )

        return sort_array(transform(selected, with_sort_key))["span"]


def fit_span_classifier(docs: DataFrame, candidates: Column | str) -> SpanClassifier:
    """Fit a classifier on the `find_candidate_spans` output for `docs`.

    If there are no candidates, each labeler keeps its prior accuracy.
    """
    patterns = (
        docs.select(inline_outer(candidates))
        .groupBy("finder", "votes", "traits")
        .count()
        .dropna()
    )
    table = [
        [detector, *votes, *flags, count]
        for detector, votes, flags, count in sorted(patterns.collect())
    ]
    table = np.array(table, np.int64).reshape(
        -1, len(rules.LABELERS) + len(rules.SPAN_FEATURES) + 2
    )
    detectors = np.eye(len(rules.DETECTORS))[table[:, 0]]
    features = table[:, 1:-1]
    counts = table[:, -1]
    votes = features[:, : len(rules.LABELERS)]

    accuracies = estimate_labeler_accuracies(
        votes, counts, np.array(list(rules.LABELERS.values()))
    )
    # Train on hard labels weighted by confidence, so the classifier also resolves tied votes by kind and features.
    proba = predict_positive_proba(votes, accuracies)
    log_odds = np.log(accuracies / (1 - accuracies))
    prior = np.concatenate(
        [np.zeros(len(rules.DETECTORS)), log_odds, np.zeros(len(rules.SPAN_FEATURES))]
    )
    weights = fit_logistic(
        np.hstack([detectors, features]),
        proba > 0.5,
        counts * np.abs(2 * proba - 1),
        prior,
    ).tolist()
    by_labeler = dict(zip(rules.LABELERS, accuracies.tolist()))
    return SpanClassifier(
        by_labeler,
        tuple(weights[: len(rules.DETECTORS)]),
        tuple(weights[len(rules.DETECTORS) :]),
    )


def find_personal_data(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (doc_id, spans) for each input row, using a classifier fitted on the same texts.

    Null or empty texts have no spans, and texts are never truncated. Rows are never grouped by id, so null and
    duplicate ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    candidates = checkpoint(
        docs.select(
            col(id).alias("doc_id"), find_candidate_spans(text).alias("candidates")
        )
    )
    return candidates.select(
        "doc_id",
        fit_span_classifier(candidates, "candidates")
        .spans("candidates")
        .alias("spans"),
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with `[kind]`. Nested spans get no placeholder, and null text stays null."""
    text, spans = (col(arg) if isinstance(arg, str) else arg for arg in (text, spans))

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(start < end, array_join(segment, "")).otherwise("")

        def render_gap_and_placeholder(span: Column) -> Column:
            return concat(
                slice_text(span["reach"], span["start"]),
                lit("["),
                span["kind"],
                lit("]"),
            )

        outermost = F.filter(
            _with_max_previous_end(spans), lambda span: span["end"] > span["reach"]
        )
        suffix = slice_text(array_max(spans["end"]), size(characters))
        return concat(
            array_join(transform(outermost, render_gap_and_placeholder), ""), suffix
        )

    # Each substring call would rescan the text from its start. Splitting it into a character array scans it once.
    return when(
        size(spans) > 0, let(regexp_extract_all(text, lit("(?s)."), 0), replace_spans)
    ).otherwise(text)
