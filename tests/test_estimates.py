"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import pytest

from reviewmill.plans import quality
from reviewmill.plans.brand_sql import RECORDS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_reviewers_is_within_three_percent(spark, folder):
    query = f"""
    SELECT source, year, count(*), count(DISTINCT user_id) FROM ({RECORDS})
    WHERE user_id IS NOT NULL AND year IS NOT NULL GROUP BY source, ROLLUP (year)"""
    exact_counts = {tuple(row[:3]): row[3] for row in run_sql(folder, query)[1]}
    estimates = quality.approx_distinct_reviewers(spark, folder).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(exact_counts)
    assert all(
        row[3] == pytest.approx(exact_counts[row[:3]], rel=0.03) for row in estimates
    )


def test_approx_length_quantiles_are_within_rank_error_bound(spark, folder):
    query = f"SELECT source, stars, list_sort(list(length(text))) FROM ({RECORDS}) WHERE text IS NOT NULL GROUP BY ALL"
    lengths_by_group = {
        (source, str(stars)): lengths
        for source, stars, lengths in run_sql(folder, query)[1]
    }
    estimates = quality.approx_review_length_quantiles(spark, folder).collect()
    assert len(estimates) == 3 * len(lengths_by_group)
    for row in estimates:
        lengths = lengths_by_group[row.source, str(row.stars)]
        ranks = [
            rank
            for rank, length in enumerate(lengths, start=1)
            if length == row.text_length
        ]
        assert row.reviews == len(lengths)
        assert (
            min(abs(rank - len(lengths) * row.percentile / 100) for rank in ranks)
            <= 0.002 * len(lengths) + 1
        )
