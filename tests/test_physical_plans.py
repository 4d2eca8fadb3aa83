"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from reviewmill.plans import market, ratings, scraping, sentiment, stores, text
from reviewmill.plans.brand import BrandTables
from reviewmill.sources.inputs import Inputs, Location
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def find_scan(plan: str, dataset: str) -> str:
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{dataset}.parquet" in line
    ]
    return scan


def test_parquet_scans_push_down_year_filters_and_prune_columns(spark, sample):
    plan = physical_plan(BrandTables(spark, sample).all_reviews())
    assert (
        "GreaterThanOrEqual(time,1546300800000), LessThan(time,1640995200000)"
        in find_scan(plan, "g_reviews")
    )
    assert "GreaterThanOrEqual(date,2019-01-01 00:00:00)" in find_scan(
        plan, "y_reviews"
    )
    assert "pics" not in plan and "useful" not in plan


@pytest.mark.parametrize("layout", ["state-folders", "json-lines"])
def test_json_scans_push_down_year_filters_and_prune_columns(
    spark, sample, tmp_path, layout
):
    data = Inputs(sample).using(g_reviews=Location(str(tmp_path), layout))
    plan = physical_plan(BrandTables(spark, data).g_reviews())
    [scan] = [line for line in plan.splitlines() if "FileScan json" in line]
    assert (
        "GreaterThanOrEqual(time,1546300800000), LessThan(time,1640995200000)" in scan
        and "IsNotNull(text)" in scan
    )
    assert scan.endswith(
        "struct<gmap_id:string,user_id:variant,time:bigint,rating:int,text:string>"
    )
    assert "from_json" not in plan and "text:string" not in physical_plan(
        ratings.mean_stars_by_year(spark, data)
    )


def test_rating_reports_prune_text_column(spark, sample):
    for report in (ratings.mean_stars_by_year, market.competitor_ratings):
        assert "text:string" not in physical_plan(report(spark, sample))


def test_conforming_and_scoring_stay_in_the_jvm_and_shuffle_reviews_once(spark, sample):
    plan = physical_plan(BrandTables(spark, sample).enriched())
    assert "Python" not in plan and "SortMergeJoin" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(.*text", plan)) == 1


def test_label_filter_does_not_reevaluate_model(spark, sample):
    filtered, unfiltered = (
        sentiment.filter_facets(spark, sample, {"sentiment_label": s})
        for s in (["negative"], [])
    )
    assert (
        physical_plan(filtered).count("crc32")
        == physical_plan(unfiltered).count("crc32")
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [scraping.extract_page_reviews, scraping.extract_html_table, text.stemmed_tokens],
)
def test_python_udfs_are_evaluated_once_in_arrow_batches(spark, sample, report):
    plan = physical_plan(report(spark, sample))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    ("report", "inputs"),
    [(text.content_tokens, 1), (text.bag_of_words, 1), (text.build_vocabulary, 2)],
)
def test_texts_are_tokenised_once(spark, sample, report, inputs):
    assert physical_plan(report(spark, sample)).count("regexp_extract_all") == inputs


def test_top_terms_are_limited_before_the_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        physical_plan(sentiment.top_terms_by_sentiment(spark, sample)),
    )


@pytest.mark.parametrize(
    "report", [stores.match_by_name, stores.shared_names, market.competitor_ratings]
)
def test_reports_avoid_cartesian_and_nested_loop_joins(spark, sample, report):
    assert not re.search("Cartesian|NestedLoop", physical_plan(report(spark, sample)))
