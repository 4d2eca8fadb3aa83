"""Tests for the loading and scoring jobs: idempotency, resumption and failure handling."""

import json
import logging
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reviewmill.jobs import conform, layers, layers_sql, loading, scoring
from reviewmill.jobs.run import RunFailed
from reviewmill.operators.reviews import union_providers
from reviewmill.plans import brand_sql, reconciliation, sentiment, sentiment_sql
from reviewmill.plans.brand import BrandTables, load_default_model
from reviewmill.settings import Study
from reviewmill.sources.inputs import (
    ConflictingInputError,
    Inputs,
    Location,
    MissingInputError,
    read,
)
from reviewmill.sources.warehouse import (
    AUDIT_LOG,
    G_REVIEWS,
    SCORED_REVIEWS,
    Y_REVIEWS,
    feed_days_table,
    raw_table,
)
from reviewmill.sources.writers import write_csv
from tests.support import (
    BrokenModel,
    assert_matches_sql,
    assert_same_rows,
    corrupt_files,
    data_files,
    make_df,
    make_inputs,
    write_datasets,
)

TODAY = date(2024, 1, 5)


def get_audit_descriptions(run) -> dict[str, str]:
    return {row.dataset: row.description for row in run.log().collect()}


def y_item(item_id: int, fetch_date: str, *review_dates: str) -> dict:
    entries = [
        {"user_ids": f"u{item_id}", "fechas": day, "stars": "5", "reviews": "Good"}
        for day in review_dates
    ]
    return {
        "item_id": item_id,
        "business_id": "y",
        "fetched_at": f"{fetch_date}T08:00:00",
        "reviews": entries,
    }


@pytest.fixture
def land(awkward, tmp_path):
    """Return a function that writes Y feed items to daily directories and returns inputs that read from them."""

    def write_feed_items(*items: dict) -> Inputs:
        (tmp_path / "g_feed").mkdir(exist_ok=True)
        for item in items:
            day_dir = tmp_path / "y_feed" / item["fetched_at"][:10]
            day_dir.mkdir(parents=True, exist_ok=True)
            (day_dir / f"{item['item_id']}.json").write_text(json.dumps([item]))
        return Inputs(
            awkward,
            {
                feed: Location(str(tmp_path / feed), "day-folders")
                for feed in ("g_feed", "y_feed")
            },
        )

    return write_feed_items


@pytest.fixture
def model(spark, awkward):
    return load_default_model(spark, awkward)


@pytest.fixture
def with_dumps(spark, awkward, warehouse):
    """Return a warehouse with the conformed dumps loaded into its review tables."""
    brand_tables = BrandTables(spark, awkward)
    warehouse.append(G_REVIEWS, brand_tables.g_reviews())
    warehouse.append(Y_REVIEWS, brand_tables.y_reviews())
    return warehouse


def test_brand_years_states_and_stores_are_configurable(spark):
    review = {"user_id": "1", "time": 0, "rating": 5, "text": "Fine"}
    data = make_inputs(
        spark,
        g_businesses=[
            {"gmap_id": "a", "name": "Rival", "address": "Rival, 1 St, Kent, WA 98032"}
        ],
        g_reviews=[review | {"gmap_id": "a"}, review | {"gmap_id": "b"}],
    )
    study = Study("Rival", 1970, 1970, g_states={"WA": "washington"})
    assert (
        conform.conform_g_businesses(spark, data, study=study).first().state
        == "washington"
    )
    assert_same_rows(
        conform.conform_g_reviews(spark, data, study=study),
        [("1", "a", 5.0, "fine", 1, 1970, 0, "G")],
    )
    assert (
        conform.conform_g_reviews(spark, data, study=study, stores=["b"])
        .first()
        .business_id
        == "b"
    )


def test_conform_logs_invalid_and_duplicate_row_counts(spark, caplog):
    review = {"business_id": "y", "user_id": "u", "date": "2020-01-01 10:00:00"}
    data = make_inputs(
        spark,
        y_businesses=[
            {
                "business_id": "y",
                "name": "Acme Beauty",
                "state": "AB",
                "latitude": 1.0,
                "longitude": 1.0,
            }
        ],
        y_reviews=[
            review,
            review,
            review | {"date": "soon"},
            review | {"business_id": "other", "date": None},
        ],
        y_feed=[{"reviews": [{"fechas": "2024-01-05"}, {"stars": "n/a"}]}],
    )
    with caplog.at_level(logging.INFO, "reviewmill"):
        conform.conform_y_businesses(spark, data)
        conform.conform_y_reviews(spark, data)
        conform.conform_y_reviews_deduped(spark, data)
        conform.conform_y_feed(spark, data)
    assert set(caplog.messages) >= {
        "1 coordinate pairs with state AB found no state",
        "1 of the brand's Y reviews had no valid date",
        "1 duplicate rows were removed",
        "1 entries of Y's feed had no valid date and 2 no valid rating",
    }


def test_load_history_skips_unreadable_dataset_and_loads_it_on_rerun(
    spark, awkward, warehouse, tmp_path
):
    first = loading.load_history(
        spark,
        Inputs(awkward).using(y_reviews=Location(f"{tmp_path}/absent")),
        warehouse.root,
    )
    readable = ("g_businesses", "g_reviews", "y_businesses")
    assert get_audit_descriptions(first) == {
        "y_reviews": "error",
        **dict.fromkeys(readable, "full load"),
    }
    assert "absent" in first.log().filter("description = 'error'").first().message
    assert warehouse.read(Y_REVIEWS).isEmpty()

    rerun = loading.load_history(spark, awkward, warehouse.root)
    assert get_audit_descriptions(rerun) == {
        "y_reviews": "full load",
        **dict.fromkeys(readable, "already registered"),
    }
    assert warehouse.read(AUDIT_LOG).count() == 8
    assert_matches_sql(warehouse.read(Y_REVIEWS), awkward, brand_sql.Y_REVIEWS)
    assert_matches_sql(warehouse.read(G_REVIEWS), awkward, brand_sql.G_REVIEWS)
    summary = loading.table_summary(spark, warehouse.root)
    assert_same_rows(
        summary.select("dataset", "table_rows"),
        rerun.log().select("dataset", "table_rows"),
    )


def test_load_feeds_is_idempotent_and_passes_reconciliation(
    spark, awkward, with_dumps, tmp_path
):
    def get_load_statuses() -> set[str]:
        return {
            row.status
            for row in reconciliation.verify_feed_load(
                spark, awkward, with_dumps.root
            ).collect()
        }

    assert "pending" in get_load_statuses()
    conform.build_crosswalk(spark, awkward, out=f"{tmp_path}/places")
    crosswalk = Location(f"{tmp_path}/places/crosswalk", "csv")
    missing_location = Location(f"{tmp_path}/absent")
    data = Inputs(awkward).using(crosswalk=crosswalk, place_directory=missing_location)
    run = loading.load_feeds(spark, data, with_dumps.root).raise_on_failure()
    assert (
        run.log().filter("description = 'complete' AND missing_rows = 0").count() == 2
    )
    assert get_load_statuses() == {"complete"}

    files_before = data_files(with_dumps)
    loading.load_feeds(spark, awkward, with_dumps.root).raise_on_failure()
    assert data_files(with_dumps) == files_before
    loading.compact_table(spark, with_dumps.root, "y_reviews")
    assert len(with_dumps.loads(Y_REVIEWS)) == 1
    merged = union_providers(with_dumps.read(G_REVIEWS), with_dumps.read(Y_REVIEWS))
    assert_matches_sql(merged, awkward, brand_sql.MERGED_REVIEWS)


def test_daily_refresh_resumes_after_failure_between_loading_and_scoring(
    spark, warehouse
):
    late = {
        "user_ids": "u",
        "fechas": "2015-06-01",
        "stars": "5 star rating",
        "reviews": "Good!",
    }
    yesterday = {
        "business_id": "y",
        "fetched_at": datetime(2024, 1, 4, 23),
        "reviews": [late | {"user_ids": "old"}],
    }
    today = {
        "business_id": "y",
        "fetched_at": datetime(2024, 1, 5),
        "reviews": [late, late, late | {"reviews": None}],
    }
    data = make_inputs(
        spark, y_feed=[yesterday, today], lexicon=[{"term": "good", "weight": 1}]
    )

    failed = loading.daily_refresh(
        spark, data, warehouse.root, TODAY, model=BrokenModel()
    )
    with pytest.raises(RunFailed, match="model is down"):
        failed.raise_on_failure()
    assert get_audit_descriptions(failed)["g_feed"] == "empty"
    assert (
        warehouse.read(Y_REVIEWS).count(),
        warehouse.read(SCORED_REVIEWS).count(),
    ) == (3, 0)

    resumed = loading.daily_refresh(
        spark, data, warehouse.root, TODAY
    ).raise_on_failure()
    assert_same_rows(
        resumed.added_to(SCORED_REVIEWS),
        [("u", "y", 5.0, "good", 6, 2015, 0, "Y", 1, "positive")] * 2,
    )
    files_before = data_files(warehouse)
    loading.daily_refresh(
        spark, data, warehouse.root, TODAY, model=BrokenModel()
    ).raise_on_failure()
    assert data_files(warehouse) == files_before


def test_weekly_job_reads_and_scores_only_recent_months(
    spark, awkward, warehouse, model
):
    warehouse.append(Y_REVIEWS, BrandTables(spark, awkward).y_feed())
    corrupt_files([path for path in data_files(warehouse) if "year=2021" in path.parts])

    scoring.score_recent_reviews(spark, warehouse.root, model, TODAY, source="G")
    assert warehouse.read(SCORED_REVIEWS).isEmpty()
    run = scoring.score_recent_reviews(
        spark, warehouse.root, model, TODAY
    ).raise_on_failure()
    recent_sql = f"SELECT * REPLACE (0 AS hour) FROM ({brand_sql.Y_FEED}) WHERE year IN (2023, 2024)"
    assert_matches_sql(
        run.added_to(SCORED_REVIEWS), awkward, brand_sql.scored(recent_sql)
    )
    assert run.outcomes[-1].description == "complete"
    rerun = scoring.score_recent_reviews(spark, warehouse.root, BrokenModel(), TODAY)
    assert rerun.outcomes[-1].description == "nothing to update"


def test_scheduled_jobs_prune_other_months_and_earlier_feed_days(
    spark, warehouse, model, land, tmp_path
):
    data = land(y_item(1, "2024-01-03", "2019-09-01", "2023-12-30", "2024-01-02"))
    loading.daily_refresh(
        spark, data, warehouse.root, date(2024, 1, 3)
    ).raise_on_failure()
    loading.load_feeds(
        spark, land(y_item(2, "2024-01-04", "2023-12-31")), warehouse.root
    ).raise_on_failure()
    for table in (Y_REVIEWS, SCORED_REVIEWS):
        corrupt_files(
            [
                path
                for path in data_files(warehouse)
                if {table.name, "year=2019"} < set(path.parts)
            ]
        )
    corrupt_files(list(tmp_path.glob("y_feed/*/*.json")))

    daily_run = loading.daily_refresh(
        spark, land(y_item(3, "2024-01-05", "2024-01-04")), warehouse.root, TODAY
    )
    weekly_run = scoring.score_recent_reviews(spark, warehouse.root, model, TODAY)
    for run, user_id, table_rows in ((daily_run, "u3", 4), (weekly_run, "u2", 5)):
        assert_same_rows(
            run.raise_on_failure().added_to(SCORED_REVIEWS).select("user_id"),
            [(user_id,)],
        )
        assert (
            run.log()
            .filter("dataset = 'scored_reviews' AND rows_loaded = 1")
            .first()
            .table_rows
            == table_rows
        )


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, warehouse, land, tmp_path
):
    data = land(*(y_item(day, f"2024-01-0{day}", "2024-01-01") for day in (1, 2, 3, 5)))
    first = loading.backfill_feed_days(
        spark, data, warehouse.root, last_day=date(2024, 1, 3)
    ).raise_on_failure()
    untouched_files = {
        path for path in data_files(warehouse) if "fetch_date=2024-01-01" in path.parts
    }
    corrupt_files(
        [tmp_path / "y_feed/2024-01-01/1.json", tmp_path / "y_feed/2024-01-05/5.json"]
    )
    (tmp_path / "y_feed/2024-01-03/3.json").unlink()
    land(y_item(6, "2024-01-02") | {"business_id": None, "reviews": None})

    second = loading.backfill_feed_days(
        spark, data, warehouse.root, date(2024, 1, 2), date(2024, 1, 4)
    )
    with pytest.raises(RunFailed, match="y_feed_days"):
        loading.backfill_feed_days(spark, data, warehouse.root).raise_on_failure()
    assert_same_rows(
        loading.feed_days_summary(spark, warehouse.root),
        [
            ("Y", date(2024, 1, 1), 1, 1, 1, first.run_id),
            ("Y", date(2024, 1, 2), 2, 1, 1, second.run_id),
        ],
    )
    assert_same_rows(
        warehouse.read(feed_days_table("y_feed")).select("item_id"), [(1,), (2,), (6,)]
    )
    assert second.raise_on_failure() and untouched_files < data_files(warehouse)


def test_chunked_scoring_splits_skewed_month_and_scores_new_rows_on_restart(
    spark, warehouse, model
):
    def make_reviews(indices: range, month: int | None):
        rows = [
            (f"u{n // 2}", "g", 5.0, "good", month, month and 2020, 0, "G")
            for n in indices
        ]
        return make_df(spark, G_REVIEWS.schema.toDDL(), rows)

    warehouse.append(G_REVIEWS, make_reviews(range(800), 6))
    partial_run = scoring.score_in_chunks(
        spark, warehouse.root, model, chunks=4, stop_after=3
    )
    assert partial_run.outcomes[-1].description == "pending rows loaded"
    chunk_sizes = [
        warehouse.count(SCORED_REVIEWS, [chunk])
        for chunk in warehouse.loads(SCORED_REVIEWS)
    ]
    assert chunk_sizes == pytest.approx([200] * 3, abs=50)

    warehouse.append(
        G_REVIEWS, make_reviews(range(800, 900), 6).union(make_reviews(range(10), None))
    )
    [outcome] = scoring.score_in_chunks(spark, warehouse.root, model, chunks=4).outcomes
    assert (outcome.description, outcome.missing_rows) == ("complete", 0)
    assert_same_rows(
        warehouse.read(SCORED_REVIEWS).select(G_REVIEWS.schema.names),
        warehouse.read(G_REVIEWS),
    )


def test_chunked_scoring_resumes_without_losing_or_duplicating_rows(
    spark, awkward, with_dumps, model
):
    scoring.score_in_chunks(spark, with_dumps.root, model, chunks=5, stop_after=3)
    *committed_loads, interrupted_load = with_dumps.loads(SCORED_REVIEWS)
    assert len(committed_loads) == 2
    Path(with_dumps.path(SCORED_REVIEWS, interrupted_load), "_SUCCESS").unlink()
    committed_files = set(with_dumps.read(SCORED_REVIEWS).inputFiles())

    scoring.score_in_chunks(spark, with_dumps.root, model, chunks=5)
    assert committed_files < set(with_dumps.read(SCORED_REVIEWS).inputFiles())
    scoring.score_in_chunks(spark, with_dumps.root, BrokenModel(), chunks=2)
    scoring.score_stored_reviews(spark, with_dumps.root, BrokenModel())
    assert_matches_sql(
        with_dumps.read(SCORED_REVIEWS), awkward, brand_sql.SCORED_REVIEWS
    )


def test_scoring_csv_exports_is_lossless(spark, awkward, model, tmp_path):
    brand_tables = BrandTables(spark, awkward)
    write_csv(brand_tables.g_reviews(), f"{tmp_path}/g")
    write_csv(brand_tables.y_reviews(), f"{tmp_path}/y")
    scored = scoring.score_csv_exports(
        spark, f"{tmp_path}/g", f"{tmp_path}/y", f"{tmp_path}/scored", model
    )
    assert_matches_sql(scored, awkward, brand_sql.SCORED_REVIEWS)


def test_reload_overwrites_table_unless_export_is_missing(
    spark, awkward, warehouse, tmp_path
):
    reviews = read(spark, awkward, "y_reviews")
    table = raw_table("y_reviews")
    warehouse.append(table, reviews.union(reviews))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.reload_table_from_csv(
            spark, f"{tmp_path}/export", warehouse.root, table.name
        )
    assert warehouse.read(table).count() == 2 * reviews.count()
    write_csv(reviews, f"{tmp_path}/export")
    loading.reload_table_from_csv(
        spark, f"{tmp_path}/export", warehouse.root, table.name
    )
    assert_same_rows(warehouse.read(table), reviews)


def test_layer_build_resumes_after_failure_and_is_idempotent(spark, awkward, warehouse):
    with pytest.raises(RunFailed, match="topic_input"):
        layers.build_review_layers(spark, awkward, warehouse.root, model=BrokenModel())
    layers.build_review_layers(spark, awkward, warehouse.root)
    files_before = data_files(warehouse)
    assert_matches_sql(
        layers.build_review_layers(spark, awkward, warehouse.root),
        awkward,
        layers_sql.GOLD_SUMMARY,
    )
    assert data_files(warehouse) == files_before
    for dataset in layers.BRONZE_KEYS:
        assert_same_rows(
            warehouse.read(raw_table(dataset)), read(spark, awkward, dataset)
        )


def test_layer_build_reads_only_new_raw_files_on_rerun(spark, warehouse, tmp_path):
    def write_shard(name: str, mtime: int, *user_ids: str) -> Path:
        path = tmp_path / "dump" / "review-Utah" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join(
                json.dumps({"gmap_id": "g", "user_id": user_id}) for user_id in user_ids
            )
        )
        os.utime(path, (mtime, mtime))
        return path

    data = Inputs(write_datasets(tmp_path, {})).using(
        g_reviews=Location(f"{tmp_path}/dump", "state-folders")
    )
    for name, mtime, user_ids in (
        ("1.json", 1_700_000_000, "ab"),
        ("2.json", 1_700_000_005, "bc"),
    ):
        shard_path = write_shard(name, mtime, *user_ids)
        layers.build_review_layers(spark, data, warehouse.root)
        corrupt_files([shard_path])
    layers.build_review_layers(spark, data, warehouse.root)
    assert_same_rows(
        warehouse.read(raw_table("g_reviews")).select("user_id"),
        [("a",), ("b",), ("c",)],
    )


def test_reports_run_from_warehouse_table_without_raw_inputs(spark, awkward, warehouse):
    stored_inputs = Inputs().using(topic_input=Location(warehouse.root, "warehouse"))
    with pytest.raises(MissingInputError, match="topic_input"):
        sentiment.store_scorecard(spark, stored_inputs)
    scoring.enrich_scored_reviews(spark, awkward, warehouse.root)
    assert_matches_sql(
        sentiment.store_scorecard(spark, stored_inputs),
        awkward,
        sentiment_sql.STORE_SCORECARD,
    )
    assert_matches_sql(
        sentiment.dashboard_kpis(spark, stored_inputs),
        awkward,
        sentiment_sql.YEARLY_KPIS,
    )

    trend = sentiment.monthly_sentiment_trend
    assert_same_rows(
        trend(spark, stored_inputs, with_feeds=False),
        trend(spark, awkward, with_feeds=False),
    )
    with pytest.raises(ConflictingInputError, match="with_feeds"):
        trend(spark, stored_inputs)
    with pytest.raises(ConflictingInputError, match="a model and a study"):
        sentiment.store_scorecard(spark, stored_inputs, Study("Rival"), BrokenModel())
