"""Tests that incremental file loads neither lose nor duplicate reviews, with processed files made unreadable."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from reviewmill.jobs import loading
from reviewmill.jobs.run import Run
from reviewmill.settings import Study
from reviewmill.sources.changes import FileChanges
from reviewmill.sources.inputs import Inputs, Location
from reviewmill.sources.warehouse import G_REVIEWS, Y_REVIEWS
from tests.support import assert_same_rows, list_table_files, make_inputs, unreadable

FORMATS = {
    "g_reviews": "state-folders",
    "y_reviews": "json-lines",
    "g_feed": "day-folders",
    "y_feed": "json-documents",
}


def record(dataset: str, user_id: str, store_id: str, year: int) -> dict:
    """Build a raw record containing one review."""
    epoch_millis = int(datetime(year, 6, 1, tzinfo=UTC).timestamp() * 1000)
    g_entry = {
        "reviewer_id": user_id,
        "stars": 1.0,
        "text": "Bad",
        "published_at_date": f"{year}-01-01T10:00:00",
    }
    return {
        "g_reviews": {
            "gmap_id": store_id,
            "user_id": user_id,
            "text": "Good",
            "time": epoch_millis,
        },
        "y_reviews": {
            "business_id": store_id,
            "user_id": user_id,
            "text": "Good",
            "date": f"{year}-06-01 10:00:00",
        },
        "g_feed": {"place_id": store_id, "reviews": [g_entry]},
        "y_feed": {
            "business_id": store_id,
            "reviews": [
                {"user_ids": user_id, "fechas": f"{year}-01-01", "reviews": "Bad"}
            ],
        },
    }[dataset]


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a user's reviews to one January-dated file per dataset and returns the paths."""

    def write_files(
        user_id: str,
        store_ids: str,
        day: int,
        year: int = 2020,
        datasets=tuple(FORMATS),
    ) -> list[Path]:
        files = [
            tmp_path / dataset / f"2024-01-{day:02}" / f"{user_id}.json"
            for dataset in datasets
        ]
        for dataset, file in zip(datasets, files):
            records = [
                record(dataset, user_id, store_id, year) for store_id in store_ids
            ]
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(
                json.dumps(records)
                if "feed" in dataset
                else "\n".join(map(json.dumps, records))
            )
            os.utime(file, (datetime(2024, 1, day, tzinfo=UTC).timestamp(),) * 2)
        return files

    return write_files


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a factory for inputs that combine the landed files with brand listings for the given stores."""

    def build_inputs(store_ids: str) -> Inputs:
        base_listing = {
            "name": "Acme Beauty",
            "state": "NV",
            "address": "Acme Beauty, 1 Main St, Kent, CA 90000",
        }
        listings = [
            base_listing | {"gmap_id": store_id, "business_id": store_id}
            for store_id in store_ids
        ]
        locations = {
            dataset: Location(f"{tmp_path}/{dataset}", format)
            for dataset, format in FORMATS.items()
        }
        return make_inputs(spark, g_businesses=listings, y_businesses=listings).using(
            **locations
        )

    return build_inputs


@pytest.fixture
def take(spark, tmp_path):
    """Return a function that reads and checkpoints pending Y reviews, returning their user IDs or None."""

    def consume_changes(data: Inputs) -> str | None:
        changes = FileChanges(spark, data, "y_reviews", f"{tmp_path}/progress")
        user_ids = (
            "".join(sorted(row.user_id for row in changes.new_rows().collect()))
            if changes.pending
            else None
        )
        changes.mark_done()
        return user_ids

    return consume_changes


def loads(run: Run) -> list[tuple[str, int]]:
    """Return (status, rows loaded) for the G and Y review loads."""
    outcomes = sorted(
        run.raise_on_failure().outcomes, key=lambda outcome: outcome.dataset
    )
    review_outcomes = (
        outcome
        for outcome in outcomes
        if outcome.dataset in FORMATS and outcome.missing_rows is None
    )
    return [(outcome.description, outcome.rows_loaded) for outcome in review_outcomes]


def test_detects_new_modified_and_recreated_files(land, inputs, take):
    data, _ = inputs("s"), land("b", "s", day=5)
    assert (take(data), take(data)) == ("b", None)
    land("a", "s", day=1)
    assert take(data) == "a"
    land("c", "s", day=9)
    assert take(data) == "c"
    [modified_file] = land("b", "st", day=5, datasets=["y_reviews"])
    assert take(data) == "bb"
    modified_file.unlink()
    assert take(data) is None
    land("b", "st", day=5)
    assert take(data) == "bb"


def test_files_stay_pending_if_modified_after_listing_or_source_changes(
    spark, land, inputs, take, tmp_path
):
    data, _ = inputs("s"), land("a", "s", day=1)
    stale_changes = FileChanges(spark, data, "y_reviews", f"{tmp_path}/progress")
    land("a", "st", day=1)
    land("b", "s", day=3)
    stale_changes.mark_done()
    assert take(data) == "aab"
    assert (
        take(data.using(y_reviews=Location(f"{tmp_path}/y_reviews", "json-documents")))
        == "ab"
    )
    assert take(data) == "aab"

    in_memory = make_inputs(spark, y_reviews=[{"user_id": "m"}])
    assert (take(in_memory), take(in_memory), take(data)) == ("m", "m", "aab")


@pytest.mark.parametrize("job", [loading.load_history, loading.load_feeds])
def test_rerun_reads_only_new_files(spark, warehouse, land, inputs, job):
    data = inputs("s")
    processed_files = land("b", "ss", day=5)
    assert [status for status, _ in loads(job(spark, data, warehouse.root))] == [
        "full load"
    ] * 2
    with unreadable(
        [*processed_files, *list_table_files(warehouse, G_REVIEWS, Y_REVIEWS)]
    ):
        assert (
            loads(job(spark, data, warehouse.root)) == [("already registered", 0)] * 2
        )
        land("a", "s", day=1, year=2021)
        assert loads(job(spark, data, warehouse.root)) == [("full load", 1)] * 2
    assert_same_rows(
        warehouse.read(Y_REVIEWS).select("user_id", "year"),
        [("a", 2021), ("b", 2020), ("b", 2020)],
    )


def test_late_store_and_extended_year_range_backfill_reviews(
    spark, warehouse, land, inputs
):
    land("a", "st", day=1)
    land("o", "s", day=2, year=2018)
    assert (
        loads(loading.load_history(spark, inputs("s"), warehouse.root))
        == [("full load", 1)] * 2
    )
    land("b", "st", day=3)
    assert (
        loads(loading.load_history(spark, inputs("st"), warehouse.root))
        == [("pending rows loaded", 3)] * 2
    )
    loading.load_history(
        spark, inputs("st"), warehouse.root, Study(first_year=2018)
    ).raise_on_failure()
    for table in (G_REVIEWS, Y_REVIEWS):
        assert_same_rows(
            warehouse.read(table).select("user_id", "business_id"),
            ["as", "at", "bs", "bt", "os"],
        )


def test_late_store_backfills_feed_items(spark, warehouse, land, inputs):
    land("a", "st", day=1)
    loading.load_feeds(spark, inputs("s"), warehouse.root).raise_on_failure()
    second_run = loading.load_feeds(spark, inputs("st"), warehouse.root)
    assert [row_count for _, row_count in loads(second_run)] == [1, 0]
    assert_same_rows(
        warehouse.read(G_REVIEWS).select("user_id", "business_id"), ["as", "at"]
    )


def test_failed_or_uncheckpointed_files_are_reprocessed(
    spark, warehouse, land, inputs, monkeypatch
):
    data = inputs("s")
    with unreadable(land("a", "s", day=1)):
        failed_run = loading.load_history(spark, data, warehouse.root)
    assert sorted(load.dataset for load in failed_run.outcomes if load.is_failure) == [
        "g_reviews",
        "y_reviews",
    ]
    with monkeypatch.context() as patch:
        patch.setattr(FileChanges, "mark_done", lambda changes: None)
        assert (
            loads(loading.load_history(spark, data, warehouse.root))
            == [("full load", 1)] * 2
        )
    assert (
        loads(loading.load_history(spark, data, warehouse.root))
        == [("already registered", 0)] * 2
    )


def test_dump_without_brand_reviews_reports_empty_on_every_run(
    spark, warehouse, land, inputs
):
    land("a", "t", day=1)
    for _ in range(2):
        assert (
            loads(loading.load_history(spark, inputs("s"), warehouse.root))
            == [("empty", 0)] * 2
        )
