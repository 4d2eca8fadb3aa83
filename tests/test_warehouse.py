"""Tests for warehouse writes, incremental loads and the audit log, including failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, StringType, StructType

from reviewmill.jobs.run import Run, RunFailed
from reviewmill.operators.incremental import Batch, get_lookback_months
from reviewmill.sources import warehouse as warehouse_module
from reviewmill.sources.readers import SchemaError
from reviewmill.sources.warehouse import AUDIT_LOG, KeyedTable, Table
from tests.support import assert_same_rows, make_df

SCHEMA = (
    StructType()
    .add("business_id", StringType())
    .add("user_id", StringType())
    .add("year", IntegerType())
)
VISITS = Table("visits", SCHEMA, ("year",))
LATEST = KeyedTable("latest", SCHEMA, key=("business_id",))


@pytest.fixture
def visits(spark):
    return lambda *rows: make_df(spark, SCHEMA.toDDL(), rows)


def with_injected_failure(df):
    return df.repartition(2).filter(
        expr("if(year = 2, raise_error('unreadable'), true)")
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(VISITS).schema == SCHEMA
    assert warehouse.read(VISITS).isEmpty()


def test_read_is_isolated_from_later_loads(warehouse, visits):
    assert warehouse.append(VISITS, visits(("a", "u", None))) == 1
    snapshot_df = warehouse.read(VISITS)
    warehouse.append(VISITS, snapshot_df)
    assert (snapshot_df.count(), warehouse.read(VISITS).count()) == (1, 2)


def test_read_prunes_partitions_and_skips_uncommitted_loads(warehouse, visits):
    for load_id in ("first", "second", "unfinished"):
        warehouse.append(
            VISITS,
            visits(
                (load_id, "u", None), (load_id, "u", -1), (load_id, "u", len(load_id))
            ),
            load_id,
        )
    Path(warehouse.path(VISITS, "unfinished"), "_SUCCESS").unlink()

    partitions = [(None,), (5,), (5,), (10,)]
    expected = [("first", "u", None), ("second", "u", None), ("first", "u", 5)]
    assert (
        len(warehouse.read_to_compare(VISITS, partitions=partitions).inputFiles()) == 3
    )
    assert_same_rows(warehouse.read(VISITS, partitions=partitions), expected)
    assert_same_rows(
        warehouse.read(VISITS, partitions=[*partitions, *zip(range(100, 200))]),
        expected,
    )
    assert_same_rows(warehouse.read(VISITS, ["second"], [(-1,)]), [("second", "u", -1)])
    assert (
        warehouse.read(VISITS, partitions=[]).isEmpty()
        and warehouse.read(VISITS, partitions=[(7,)]).isEmpty()
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(SchemaError, match="user_id"):
        warehouse.append(VISITS, spark.sql("SELECT 'a' AS business_id, 1 AS year"))


def test_uncommitted_load_is_ignored_and_overwritten_on_retry(warehouse, visits):
    warehouse.append(VISITS, visits(("a", "u", 1), ("b", "u", 2)), "chunk")
    Path(warehouse.path(VISITS, "chunk"), "_SUCCESS").unlink()
    assert warehouse.read(VISITS).isEmpty()
    warehouse.append(VISITS, visits(("a", "u", 1)), "chunk")
    assert_same_rows(warehouse.read(VISITS), [("a", "u", 1)])


def test_replace_is_atomic_and_allows_later_appends(warehouse, visits):
    warehouse.append(VISITS, visits(("old", "u", 1)))
    with pytest.raises(Exception, match="unreadable"):
        warehouse.replace(
            VISITS, with_injected_failure(visits(("new", "u", 1), ("new", "u", 2)))
        )
    assert_same_rows(warehouse.read(VISITS), [("old", "u", 1)])
    warehouse.replace(VISITS, visits(("new", "u", 3)))
    warehouse.append(VISITS, visits(("next", "u", 3)))
    assert_same_rows(warehouse.read(VISITS), [("new", "u", 3), ("next", "u", 3)])


def test_replace_is_visible_only_after_commit_and_preserves_previous_snapshot(
    warehouse, visits
):
    snapshot_df = warehouse.replace(VISITS, visits(("old", "u", 1)))
    assert_same_rows(
        warehouse.replace(VISITS, snapshot_df.withColumn("year", lit(2))),
        [("old", "u", 2)],
    )
    assert_same_rows(snapshot_df, [("old", "u", 1)])
    [success_marker] = Path(warehouse.path(VISITS)).glob("*/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(warehouse.read(VISITS), [("old", "u", 1)])


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, warehouse, visits):
    existing_rows = [(f"b{i}", "u", 1) for i in range(20)]
    warehouse.upsert(LATEST, visits(*existing_rows, (None, "u", 1)), "z")
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    for _ in range(2):
        warehouse.upsert(LATEST, visits((None, "v", 2)), "a")
    assert_same_rows(warehouse.read(LATEST), [*existing_rows, (None, "v", 2)])
    [added_file] = set(Path(warehouse.root).rglob("*.parquet")) ^ files_before
    assert spark.read.parquet(str(added_file)).count() == 1


def test_upserts_are_compacted_periodically_and_remain_idempotent(
    warehouse, visits, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_UPSERTS_BETWEEN_COMPACTIONS", 2)
    for year in (1, 2, 3, 3, 4):
        warehouse.upsert(
            LATEST, visits(("busy", "u", year), (f"b{year}", "u", year)), f"batch{year}"
        )
        assert len(warehouse.loads(LATEST)) <= 2
    assert_same_rows(
        warehouse.read(LATEST),
        [("busy", "u", 4), *((f"b{year}", "u", year) for year in range(1, 5))],
    )


def test_count_does_not_scan_loads_with_recorded_row_counts(warehouse, visits):
    warehouse.append(VISITS, visits(("a", "u", 1), ("b", "u", 1)), "noted")
    warehouse.append(VISITS, visits(("c", "u", 1)), "unnoted")
    next(Path(warehouse.path(VISITS, "unnoted")).glob("_ROWS*")).unlink()
    next(Path(warehouse.path(VISITS, "noted")).rglob("*.parquet")).write_text(
        "made-up damage"
    )
    assert warehouse.count(VISITS) == 3


def test_load_rejects_table_without_fingerprints_until_compacted(warehouse, visits):
    visits(("a", "u", 1)).write.partitionBy("year").parquet(
        warehouse.path(VISITS, "old")
    )
    with pytest.raises(Exception, match="compact the table"):
        Run(warehouse).load(VISITS, visits(("a", "u", 1)))
    warehouse.replace(VISITS, warehouse.read(VISITS))
    assert (
        Run(warehouse).load(VISITS, visits(("a", "u", 1))).description
        == "already registered"
    )


def test_run_writes_all_audit_entries_to_one_directory(warehouse, visits):
    run = Run(warehouse)
    for _ in range(3):
        run.load(VISITS, visits())
    assert (len(warehouse.loads(AUDIT_LOG)), run.log().count()) == (1, 3)


@pytest.mark.parametrize("large", [False, True], ids=["small batch", "large batch"])
def test_deduplicates_against_stored_rows_but_not_within_batch(request, visits, large):
    if large:
        request.getfixturevalue("large_lookups")
    null_row = (None, None, None)
    existing_row = ("a", "x", 1)
    new_row = ("b", "y", 1)
    batch = Batch.of(
        visits(null_row, existing_row, existing_row, new_row, new_row), ["year"]
    )
    stored_df = visits(null_row, existing_row, ("b", "y", 2))
    assert_same_rows(batch.unseen_in(stored_df), [new_row, new_row])
    assert_same_rows(batch.stored_in(stored_df), [null_row, existing_row])
    assert_same_rows(
        batch.reconcile(stored_df, ["year"]),
        [(None, 1, 0, "complete"), (1, 4, 2, "pending")],
    )


def test_overlap_matches_business_and_user_ids_independently(visits):
    batch = Batch.of(visits(("b1", "u1", 1), ("b2", "u2", 1), (None, None, 1)))
    stored_df = visits(("b1", "u2", 5), ("b1", "u3", 5), (None, None, 1))
    assert_same_rows(batch.overlap_with(stored_df), [("b1", "u2", 5)])


def test_audit_log_records_every_load_outcome(warehouse, visits):
    first = ("a", "u", 1)
    overlapping = ("a", "u", 2)
    disjoint = ("b", None, None)
    for hour, rows in enumerate(
        [[first, first], [first], [first, overlapping], [disjoint], [disjoint], []]
    ):
        Run(warehouse, datetime(2024, 1, 5, hour)).load(VISITS, visits(*rows))
    audit_df = warehouse.read(AUDIT_LOG).filter(
        "log_date = '2024-01-05' AND dataset = 'visits'"
    )
    assert_same_rows(
        audit_df.select("log_time", "description", "rows_loaded", "table_rows"),
        [
            ("00:00:00", "full load", 2, 2),
            ("01:00:00", "already registered", 0, 2),
            ("02:00:00", "pending rows loaded", 1, 3),
            ("03:00:00", "full load", 1, 4),
            ("04:00:00", "already registered", 0, 4),
            ("05:00:00", "empty", 0, 4),
        ],
    )
    assert_same_rows(warehouse.read(VISITS), [first, first, overlapping, disjoint])


def test_missing_rows_fail_verification(warehouse, visits):
    run = Run(warehouse)
    assert run.verify(VISITS, Batch.of(visits(("a", "u", 1)))).missing_rows == 1
    with pytest.raises(RunFailed, match="visits"):
        run.raise_on_failure()


def test_stored_tables_can_be_queried_by_name(spark, warehouse, visits):
    Run(warehouse).load(VISITS, visits(("a", "u", 1)))
    assert warehouse.create_views() == ["audit_log"]
    assert spark.sql("SELECT rows_loaded FROM audit_log").first()[0] == 1


@pytest.mark.parametrize(
    ("as_of", "months"),
    [
        (date(2024, 1, 5), [(2023, 12), (2024, 1)]),
        (date(2024, 3, 8), [(2024, 2), (2024, 3)]),
        (date(2024, 3, 9), [(2024, 3)]),
    ],
)
def test_lookback_window_covers_whole_months(as_of, months):
    assert get_lookback_months(as_of, 8) == months
