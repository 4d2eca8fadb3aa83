"""Tests that incremental reruns match a full run, with processed files made unreadable to prove they are skipped."""

import uuid
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reviewmill import schemas
from reviewmill.jobs import layers, layers_sql, loading, scoring
from reviewmill.jobs.run import Run
from reviewmill.operators.incremental import Batch
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.plans.brand import load_default_model
from reviewmill.session import run_concurrently
from reviewmill.settings import Study
from reviewmill.sources.changes import Changes, JoinChanges
from reviewmill.sources.inputs import Inputs, Location
from reviewmill.sources.side_tables import stored_fingerprints, read_distinct_ids
from reviewmill.sources.warehouse import (
    AUDIT_LOG,
    G_REVIEWS,
    SCORED_REVIEWS,
    TOPIC_INPUT,
    Y_REVIEWS,
    raw_table,
)
from tests.support import (
    BrokenModel,
    assert_matches_sql,
    assert_same_rows,
    list_table_files,
    make_df,
    right_join_subplan,
    unreadable,
    write_datasets,
)

REVIEW_TEXT_TABLES = [
    *map(raw_table, ("g_reviews", "y_reviews", "g_feed", "y_feed")),
    G_REVIEWS,
    Y_REVIEWS,
]


@pytest.fixture
def reviews(spark):
    """Return a factory that builds a DataFrame of G reviews from (user_id, store_id, year) tuples."""

    def make_reviews(*keys: tuple):
        rows = [
            (user_id, store_id, 5.0, "good", year and 6, year, 0, "G")
            for user_id, store_id, year in keys
        ]
        return make_df(spark, G_REVIEWS.schema.toDDL(), rows)

    return make_reviews


def test_load_is_pending_until_marked_done_and_again_after_compaction(
    spark, warehouse, reviews, tmp_path
):
    def get_changes() -> Changes:
        return Changes.of(warehouse, G_REVIEWS, f"{tmp_path}/progress")

    warehouse.append(G_REVIEWS, reviews(("a", "s", 2019)))
    initial_changes = get_changes()
    warehouse.append(G_REVIEWS, reviews(("b", "s", 2019)))
    initial_changes.mark_done()
    assert_same_rows(get_changes().new_rows(), reviews(("b", "s", 2019)))
    for _ in range(2):
        get_changes().mark_done()
        loading.compact_table(spark, warehouse.root, "g_reviews")
        assert get_changes().new_rows().count() == 2


@pytest.mark.parametrize("named", [0, 1000])
def test_new_or_restored_join_key_is_backfilled(
    spark, warehouse, reviews, tmp_path, monkeypatch, named
):
    monkeypatch.setattr("reviewmill.sources.changes._MAX_KEYS_IN_FILTER", named)

    def consume_changes(store_ids: str, *new_reviews: tuple) -> list[str] | None:
        if new_reviews:
            warehouse.append(G_REVIEWS, reviews(*new_reviews))
        keys = Lookup.saved(make_df(spark, "business_id string", store_ids))
        checkpoint = f"{tmp_path}/progress"
        changes = JoinChanges(
            Changes.of(warehouse, G_REVIEWS, checkpoint), keys, checkpoint
        )
        new_df = changes.new_rows(
            lambda df, lookup: join_lookup(df, lookup, "business_id")
        )
        changes.mark_done()
        return new_df and sorted(row.user_id for row in new_df.collect())

    assert consume_changes("s", ("a", "s", 2019), ("b", "t", 2019)) == ["a"]
    assert consume_changes("s") is None
    assert consume_changes("t", ("c", "s", 2019), ("d", "t", 2019)) == ["b", "d"]
    assert consume_changes("st", ("e", "t", 2019)) == ["a", "c", "e"]


def test_load_status_covers_all_months_without_scanning_other_partitions(
    warehouse, reviews
):
    def load_status(*keys: tuple) -> str:
        return Run(warehouse).load(G_REVIEWS, reviews(*keys)).description

    warehouse.append(G_REVIEWS, reviews(("by hand", "r", 2019)))
    assert (
        load_status(("a", "s", 2019), ("b", "t", 2019), (None, "u", 2019))
        == "full load"
    )
    with unreadable(list_table_files(warehouse, G_REVIEWS)):
        assert (
            load_status(("a", "s", 2024))
            == load_status(("by hand", "r", 2024))
            == "pending rows loaded"
        )
        assert (
            load_status(("b", "new", 2023), ("new", "t", 2023)) == "pending rows loaded"
        )
        assert load_status(("a", "t", 2022), (None, "u", 2022)) == "full load"


def test_large_batches_join_incrementally_updated_bucketed_fingerprints(
    spark, warehouse, reviews, large_lookups
):
    def make_reviews(start: int, stop: int):
        return reviews(
            *((f"u{n}", "s", [2019, 2020, None][n % 3]) for n in range(start, stop))
        )

    run = Run(warehouse)
    initial_tables = spark.catalog.listTables()
    run.load(G_REVIEWS, make_reviews(0, 30))
    initial_files = list_table_files(warehouse, G_REVIEWS)
    with stored_fingerprints(warehouse, G_REVIEWS) as stored_df:
        new_df = Batch.of(
            make_reviews(20, 50).where("year = 2020"), G_REVIEWS.partition_by
        ).new_fingerprints(stored_df)
        assert "Bucketed: true" in right_join_subplan(
            new_df
        ) and "Exchange" not in right_join_subplan(new_df)
        assert (
            "PartitionFilters: [(array(" in right_join_subplan(new_df)
            and new_df.count() == 7
        )
    with unreadable(initial_files):
        second_load = run.load(
            G_REVIEWS, make_reviews(20, 50).union(make_reviews(49, 50))
        )
        assert (
            second_load.rows_loaded,
            run.verify(G_REVIEWS, Batch.of(make_reviews(0, 55))).missing_rows,
        ) == (21, 5)

    Path(warehouse.path(G_REVIEWS, second_load.load_id), "_SUCCESS").unlink()
    assert run.load(G_REVIEWS, make_reviews(0, 60)).rows_loaded == 30
    assert_same_rows(warehouse.read(G_REVIEWS), make_reviews(0, 60))
    assert spark.catalog.listTables() == initial_tables


def test_concurrent_steps_update_side_tables_once(
    spark, warehouse, reviews, large_lookups
):
    def count_side_table_rows(table) -> tuple[int, int]:
        with stored_fingerprints(warehouse, table) as fingerprints_df:
            return fingerprints_df.count(), read_distinct_ids(warehouse, table).count()

    warehouse.append(G_REVIEWS, reviews(*((f"u{n}", "s", 2019) for n in range(10))))
    assert (
        run_concurrently(spark, *[partial(count_side_table_rows, G_REVIEWS)] * 4)
        == [(10, 10)] * 4
    )


def test_resumed_scoring_skips_completed_partitions_and_loads(
    spark, awkward, warehouse, reviews
):
    def score(model=None, **options) -> tuple:
        run = scoring.score_in_chunks(
            spark,
            warehouse.root,
            model or load_default_model(spark, awkward),
            4,
            **options,
        )
        return run.outcomes[-1].description, run.outcomes[-1].rows_loaded

    warehouse.append(
        G_REVIEWS, reviews(*((f"u{n}", "s", 2018 + n % 4) for n in range(40)))
    )
    assert score(stop_after=2) == ("pending rows loaded", 20)
    tables = G_REVIEWS, SCORED_REVIEWS
    with unreadable(
        list_table_files(warehouse, *tables, folder="year=2018")
        + list_table_files(warehouse, *tables, folder="year=2019")
    ):
        assert score(stop_after=1) == ("pending rows loaded", 10)
        assert score() == ("complete", 10)
    with unreadable(list_table_files(warehouse, *tables)):
        assert score(BrokenModel()) == ("complete", 0)
        assert (
            scoring.score_stored_reviews(spark, warehouse.root, BrokenModel())
            .outcomes[0]
            .rows_loaded
            == 0
        )
        warehouse.append(G_REVIEWS, reviews(("late", "s", 2024), ("late", "s", 2024)))
        assert score() == ("complete", 2)
    assert_same_rows(
        warehouse.read(SCORED_REVIEWS).select(G_REVIEWS.schema.names),
        warehouse.read(G_REVIEWS),
    )

    warehouse.replace(
        SCORED_REVIEWS, warehouse.read(SCORED_REVIEWS).where("year > 2018")
    )
    assert score() == ("complete", 10)


def g_listing(store_id: str) -> dict:
    return {
        "gmap_id": store_id,
        "name": "Acme Beauty",
        "address": f"Acme Beauty, {store_id} St, Kent, CA 90000",
    }


def y_listing(store_id: str) -> dict:
    return {
        "business_id": store_id,
        "name": "Acme Beauty",
        "city": "Reno",
        "state": "NV",
    }


def make_user_reviews(
    user_id: str, store_ids: str, year: int = 2020
) -> dict[str, list[dict]]:
    """Build one review per store for every dump and feed."""
    g_entry = {
        "reviewer_id": user_id,
        "stars": 1.0,
        "text": "Bad",
        "published_at_date": "2024-01-01T10:00:00",
    }
    y_entry = {
        "user_ids": user_id,
        "fechas": "2024-01-01",
        "stars": "2",
        "reviews": "Bad",
    }
    review = {
        "user_id": user_id,
        "text": "Good",
        "time": int(datetime(year, 6, 1).timestamp() * 1000),
        "rating": 5,
    }
    return {
        "g_reviews": [review | {"gmap_id": store_id} for store_id in store_ids],
        "y_reviews": [
            review | {"business_id": store_id, "date": f"{year}-06-01 10:00:00"}
            for store_id in store_ids
        ],
        "g_feed": [
            {"place_id": store_id, "reviews": [g_entry]} for store_id in store_ids
        ],
        "y_feed": [
            {"business_id": store_id, "reviews": [y_entry]} for store_id in store_ids
        ],
    }


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds raw dataset files and keeps one cumulative file per dataset in `tmp_path`."""
    all_records: dict[str, list[dict]] = {
        "lexicon": [{"term": "good", "weight": 1, "is_stop": False}]
    }

    def add_files(**datasets: list[dict]) -> Inputs:
        for name, records in datasets.items():
            (tmp_path / name).mkdir(exist_ok=True)
            table = pa.Table.from_pylist(records, to_arrow_schema(schemas.RAW[name]))
            pq.write_table(table, tmp_path / name / f"{uuid.uuid4().hex}.parquet")
            all_records.setdefault(name, []).extend(records)
        locations = {
            name: Location(f"{tmp_path}/{name}") for name in layers.BRONZE_KEYS
        }
        return Inputs(write_datasets(tmp_path, all_records), locations)

    return add_files


def test_layers_read_only_new_reviews(spark, warehouse, deliver, tmp_path):
    data = deliver(
        g_businesses=[g_listing("s")],
        y_businesses=[y_listing("s")],
        **make_user_reviews("a", "st"),
    )
    layers.build_review_layers(spark, data, warehouse.root)
    with unreadable(list_table_files(warehouse, *REVIEW_TEXT_TABLES, TOPIC_INPUT)):
        layers.build_review_layers(
            spark, data, warehouse.root, model=BrokenModel(), now=datetime(2030, 1, 1)
        )
    audit_df = warehouse.read(AUDIT_LOG).where("log_date = '2030-01-01'")
    assert_same_rows(
        audit_df.groupBy("description").count(), [("already registered", 13)]
    )

    new_dumps = {
        name: rows
        for name, rows in make_user_reviews("b", "st", 2021).items()
        if name.endswith("reviews")
    }
    with unreadable(
        list_table_files(
            warehouse, G_REVIEWS, Y_REVIEWS, TOPIC_INPUT, raw_table("g_feed")
        )
    ):
        summary_df = layers.build_review_layers(
            spark, deliver(**new_dumps), warehouse.root
        )
    assert_matches_sql(summary_df, str(tmp_path), layers_sql.GOLD_SUMMARY)


def test_late_listing_or_extended_year_range_backfills_reviews(
    spark, warehouse, deliver, tmp_path
):
    deliver(
        g_businesses=[g_listing("s")],
        y_businesses=[y_listing("s")],
        **make_user_reviews("old", "s", 2018),
    )
    layers.build_review_layers(
        spark, deliver(**make_user_reviews("a", "st")), warehouse.root
    )
    assert not warehouse.read(TOPIC_INPUT).where("state IS NULL").isEmpty()

    data = deliver(
        g_businesses=[g_listing("t")],
        y_businesses=[y_listing("t")],
        **make_user_reviews("b", "st"),
    )
    assert_matches_sql(
        layers.build_review_layers(spark, data, warehouse.root),
        str(tmp_path),
        layers_sql.GOLD_SUMMARY,
    )
    assert (
        warehouse.read(TOPIC_INPUT)
        .where("business_id = 't' AND state IS NOT NULL")
        .count()
        == 8
    )
    backfilled_df = layers.build_review_layers(
        spark, data, warehouse.root, Study(first_year=2018)
    )
    assert_same_rows(
        backfilled_df.where("year = 2018").select("source", "reviews"),
        [("G", 1), ("Y", 1)],
    )


def test_late_store_backfill_prunes_bronze_parquet_pages(
    spark, warehouse, deliver, tmp_path, configure
):
    def consume_changes(*store_ids: str):
        keys = Lookup.saved(make_df(spark, "gmap_id string", zip(store_ids)))
        checkpoint = f"{tmp_path}/progress"
        changes = JoinChanges(
            Changes.of(warehouse, raw_table("g_reviews"), checkpoint), keys, checkpoint
        )
        new_df = changes.new_rows(lambda df, _: df)
        changes.mark_done()
        return new_df

    configure("parquet.page.row.count.limit", 100)
    dump = [
        {"gmap_id": f"store {n % 200}", "user_id": f"{n}", "text": "Good"}
        for n in range(10_000)
    ]
    data = deliver(
        g_businesses=[],
        y_businesses=[],
        **make_user_reviews("a", "") | {"g_reviews": dump},
    )
    layers.build_review_layers(spark, data, warehouse.root)
    consume_changes("store 0")
    backfill_df = consume_changes("store 0", *(f"store {n}" for n in range(100, 112)))
    assert sorted(int(row.user_id) for row in backfill_df.collect()) == [
        n for n in range(10_000) if 100 <= n % 200 < 112
    ]
    scan = backfill_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1000
