"""Test the kernel classifier against closed-form solutions, and quality prediction accuracy on held-out data."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmill.llm import reports
from reviewmill.llm.corpus import read_table
from reviewmill.llm.quality import (
    STATISTICS,
    FourierFeatures,
    compute_text_statistics,
    fit_quality,
    fit_isotonic_curve,
    text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_held_out_labels_flipped,
)
from tests.support import assert_same_rows


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(b"Go go go.\n#1 offer\n\n#1 offer\nno no"),
        )
    )
    assert math.exp(stats["log_words"]) == pytest.approx(9)
    assert math.exp(stats["log_words_per_line"]) == pytest.approx(9 / 4)
    expected = {
        "distinct_word": 6 / 9,
        "echoed_word": 1 / 9,
        "repeated_line": 1 / 4,
        "symbol": 2 / 25,
        "capital": 1 / 25,
    }
    assert {name: stats[f"{name}_share"] ** 2 for name in expected} == pytest.approx(
        expected
    )


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 10.0, 0.1])
    points = np.random.default_rng(1).normal(size=(30, 3))
    features = FourierFeatures.draw(scales, 20_000, 2.0, seed=0).of(points * scales)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.04


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(sum),
        min_size=1,
        max_size=8,
    )
)
def test_calibration_matches_isotonic_regression(bin_counts):
    def mean(first: int, last: int) -> float:
        return sum(positives for positives, _ in bin_counts[first : last + 1]) / sum(
            map(sum, bin_counts[first : last + 1])
        )

    indices = range(len(bin_counts))
    expected = [
        max(
            min(mean(first, last) for last in indices[i:]) for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert np.allclose(
        fit_isotonic_curve(
            [(i, counts[0], sum(counts)) for i, counts in enumerate(bin_counts)]
        )[1],
        expected,
    )


def test_distributed_fit_matches_ridge_solution_and_learns_circular_boundary(spark):
    points = np.zeros((1500, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(0).normal(size=(1500, 2))
    y = (np.hypot(points[:, 0], points[:, 1]) < 1.2).astype(int)
    rows = list(zip(range(1500), points.tolist(), y.tolist()))
    df = documents(
        spark,
        [*rows, (-1, rows[0][1], None)],
        "n int, statistics array<double>, quality int",
    )
    model = fit_quality(
        df.where("n < 1000"), "statistics", feature_count=64, bandwidth=1.5, ridge=0.1
    )

    features = model.features.of(points[:1000])
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(64),
        features.T @ (y[:1000] - y[:1000].mean()),
    )
    assert np.allclose(model.weights, expected_weights, atol=1e-6)
    predictions = (
        df.where("n >= 1000")
        .select("quality", model.score_statistics("statistics"))
        .collect()
    )
    assert np.mean([label == (score >= 0.5) for label, score in predictions]) > 0.95


def test_calibration_matches_leave_one_out_refit(spark):
    points = np.zeros((60, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(0).normal(size=(60, 2))
    y = (points[:, 0] + np.random.default_rng(1).normal(size=60) > 0).astype(int)
    df = documents(
        spark, zip(points.tolist(), y.tolist()), "statistics array<double>, quality int"
    )
    model = fit_quality(df, "statistics", feature_count=16, ridge=0.1)

    features = model.features.of(points)
    labels_by_bin = {}
    for i in range(60):
        x_train = np.delete(features, i, axis=0)
        residuals = np.delete(y, i) - y.mean()
        weights = (
            np.linalg.pinv(x_train.T @ x_train + 0.1 * np.eye(16))
            @ x_train.T
            @ residuals
        )
        labels_by_bin.setdefault(
            round((y.mean() + features[i] @ weights) / 0.005) * 0.005, []
        ).append(y[i])
    curve = fit_isotonic_curve(
        [
            (score, sum(labels), len(labels))
            for score, labels in sorted(labels_by_bin.items())
        ]
    )
    assert np.allclose((model.scores, model.chances), curve)


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped = with_held_out_labels_flipped(spark, sample, tmp_path)
    assert_same_rows(
        reports.quality_scores(spark, flipped), reports.quality_scores(spark, sample)
    )


def scores(spark, train_rows: list[tuple], texts: list[str | None]) -> list[float]:
    model = fit_quality(
        documents(spark, train_rows, "text string, quality int"),
        text_statistics("text"),
    )
    scored = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored.collect())]


def test_edge_case_texts_get_valid_probabilities(spark):
    def make_noisy_text(seed: int) -> str:
        return random_text(seed, 40 + seed % 30).replace(" ", "### ")

    train_rows = (
        [(random_text(n, 40 + n % 30), 1) for n in range(60)]
        + [(make_noisy_text(n), 0) for n in range(30)] * 2
        + [(None, 0)]
    )
    good, bad, null, empty, *others = scores(
        spark,
        train_rows,
        [
            random_text(99, 50),
            make_noisy_text(99),
            *EDGE_CASE_TEXTS,
            random_text(0, 200_000),
        ],
    )
    assert (
        good > 0.9
        and bad < 0.1
        and null == empty
        and all(0 <= score <= 1 for score in [null, *others])
    )


def test_too_few_labels_produce_constant_score(spark):
    assert scores(spark, [], ["text", None]) == [0.5, 0.5]
    assert scores(spark, [("good", 1)], ["text", None]) == [1.0, 1.0]
    assert scores(spark, [("bad", 0)], []) == []


def test_predicts_held_out_labels(spark, sample):
    scored = reports.quality_scores(spark, sample).toPandas()
    assert len(scored) == read_table(spark, sample, "documents").count()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(
        read_table(spark, sample, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
