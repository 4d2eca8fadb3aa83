"""Test targets against hand-computed shares, sampling rates against optimality conditions, and copy counts against targets."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length, lit

from reviewmill.llm import reports
from reviewmill.llm.corpus import DEFAULT_MIX_CONFIG, read_table
from reviewmill.llm.mixing import Mix, MixConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, documents
from tests.support import assert_same_rows, make_df

COLUMNS = "doc_id long, text string, source string"


def make_corpus(
    spark, sizes: dict[str | None, list[int]], extra_rows: list[tuple] = ()
):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    return documents(
        spark,
        [
            *((n, "w\t" * size, source) for n, (source, size) in enumerate(rows)),
            *extra_rows,
        ],
        COLUMNS,
    )


def assert_mixing_invariants(shares: pd.DataFrame, max_copies: int = 2) -> None:
    assert (
        shares.copies.between(0, max_copies).all()
        and ((shares.copies - shares.rate).abs() < 1).all()
    )
    assert (shares.taken == shares.copies * shares["size"]).all()
    for _, source in shares.groupby("source", dropna=False):
        target = source.target.iloc[0]
        assert (source.source_size == source["size"].sum()).all()
        assert (source.rate * source["size"]).sum() == pytest.approx(
            target, rel=1e-5, abs=0.02
        )
        assert abs(source.taken.sum() - target) <= source["size"].max()


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources B, a, b, null have weights 3, 1, 2, 3. B is capped at 100 of the 1,500 words;
    # redistributing its excess pushes b over its own cap of 440.
    docs = make_corpus(
        spark, {"a": [10] * 30, None: [5, 15] * 20 + [30], "b": [11] * 20, "B": [1, 49]}
    )
    mix = Mix(docs, DEFAULT_MIX_CONFIG)
    assert_same_rows(
        mix.sources().drop("tilt"),
        [("B", 50, 100), ("b", 220, 440), ("a", 300, 240), (None, 430, 720)],
    )
    assert_mixing_invariants(mix.shares().toPandas())
    assert_no_python_udfs(mix.documents())


@pytest.mark.parametrize(
    "large", [False, True], ids=["few sources", "too many to broadcast"]
)
def test_rates_are_exponential_in_size_and_meet_extreme_targets(spark, request, large):
    if large:
        request.getfixturevalue("large_lookups")
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3, 1.2)) + 1 for _ in range(400)]
    ratios = (
        {"up": 1.1, "down": 0.9, "same": 1.0}
        if large
        else {"scarce": 0.02, "same": 1.0, "nearly all": 2.98}
    )
    config = MixConfig(
        make_df(spark, "source string, weight double", ratios.items()),
        sum(ratios.values()) / 4,
        3,
    )
    mix = Mix(make_corpus(spark, dict.fromkeys([*ratios, "unlisted"], sizes)), config)
    shares = (
        mix.shares().toPandas().merge(mix.sources().select("source", "tilt").toPandas())
    )
    assert_mixing_invariants(shares, max_copies=3)
    assert np.allclose(shares.target, shares.source.map(ratios).fillna(0) * sum(sizes))
    listed = shares[shares.source != "unlisted"]
    assert np.allclose(
        listed.rate, np.exp(np.minimum(listed.tilt * listed["size"], np.log(3)))
    )


def rates_by_bisection(sizes: list[int], target: float, max_copies: int) -> np.ndarray:
    low, high = -50.0, 50.0
    for _ in range(200):
        rates = np.exp(
            np.minimum((low + high) / 2 * np.array(sizes), np.log(max_copies))
        )
        low, high = (
            ((low + high) / 2, high)
            if rates @ sizes < target
            else (low, (low + high) / 2)
        )
    return rates


def test_targets_match_water_filling_and_rates_match_bisection(spark):
    rng = random.Random(1)
    sizes = {
        f"s{n}": [rng.randint(1, 60) for _ in range(rng.randint(3, 90))]
        for n in range(8)
    }
    caps = np.array([2 * sum(doc_sizes) for doc_sizes in sizes.values()])
    weights = np.resize([3, 1, 2], len(sizes))
    targets = np.zeros(len(sizes))
    for _ in sizes:
        active_weights = weights * (targets < caps)
        increments = (
            (0.75 * caps.sum() - targets.sum()) * active_weights / active_weights.sum()
        )
        targets = np.minimum(targets + increments, caps)

    shares = (
        Mix(make_corpus(spark, sizes), DEFAULT_MIX_CONFIG)
        .shares()
        .toPandas()
        .sort_values("doc_id")
    )
    assert (
        np.allclose(shares.groupby("source").target.first(), targets)
        and (targets == caps).any()
    )
    expected = np.concatenate(
        [
            rates_by_bisection(doc_sizes, target, 2)
            for doc_sizes, target in zip(sizes.values(), targets)
        ]
    )
    assert np.allclose(shares.rate, expected, atol=1e-3)


def test_handles_edge_case_rows_deterministically(spark):
    edge_rows = [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "wordless")
    ]
    docs = make_corpus(
        spark,
        {"ties": [7] * 300, "long": [200_000, 3]},
        [*edge_rows, *[(None, "same row", "ties")] * 2],
    )
    mix = Mix(docs, DEFAULT_MIX_CONFIG)
    repartitioned_mix = Mix(docs.repartition(5), DEFAULT_MIX_CONFIG)
    shares = mix.shares().toPandas()
    assert_mixing_invariants(shares)
    assert_same_rows(repartitioned_mix.shares(), mix.shares())
    assert list(shares[shares.source == "odd"].sort_values("doc_id")["size"]) == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        3,
    ]

    mixed_df = mix.documents()
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected = [
        (row.doc_id, copy + 1)
        for row in mix.shares().collect()
        for copy in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "copy"), expected)


def test_volume_above_all_caps_gives_every_document_max_copies(spark):
    docs = make_corpus(spark, {"a": [1, 2], "b": [3]}).withColumn(
        "copy", lit("replaced")
    )
    mixed_df = Mix(docs, MixConfig(volume=9), size=length("text")).documents()
    assert_same_rows(
        mixed_df.select("doc_id", "copy"),
        [(doc_id, copy) for doc_id in range(3) for copy in (1, 2)],
    )


def test_empty_input_returns_empty_result(spark):
    mix = Mix(documents(spark, [], COLUMNS), DEFAULT_MIX_CONFIG)
    assert mix.shares().isEmpty() and mix.documents().isEmpty()


def test_report_allocates_150_percent_of_corpus_size_by_weight(spark, sample):
    shares = reports.source_mix(spark, sample).toPandas()
    docs = read_table(spark, sample, "documents").collect()
    assert_mixing_invariants(shares)
    assert dict(zip(shares.doc_id, shares["size"])) == {
        doc.doc_id: len(doc.text.encode().split()) for doc in docs
    }
    sources = shares.groupby("source").first()
    per_weight = sources.target / np.resize([3, 1, 2], len(sources))
    is_capped = sources.target == 2 * sources.source_size
    assert sources.target.sum() == pytest.approx(1.5 * sources.source_size.sum())
    assert is_capped.any() and np.allclose(per_weight[~is_capped], per_weight.max())
