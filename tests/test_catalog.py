"""Tests for named tables in the session catalog and the job that publishes to them."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, raise_error

from reviewmill import cli, schemas
from reviewmill.functions.rows import row_fingerprint
from reviewmill.jobs.publishing import (
    PUBLISHED_TABLE_NAMES,
    named_table_sizes,
    publish_named_tables,
    reload_named_table,
)
from reviewmill.operators.incremental import Batch
from reviewmill.plans import brand_sql
from reviewmill.plans.brand import BrandTables
from reviewmill.sources import writers
from reviewmill.sources.catalog import NamedTable, choose_bucket_count
from reviewmill.sources.inputs import ConflictingInputError
from reviewmill.sources.readers import SchemaError
from reviewmill.sources.writers import write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    corrupt_files,
    make_df,
    right_join_subplan,
)


@pytest.fixture(autouse=True)
def database(spark, tmp_path):
    """Create an empty database and make it the current database for the duration of the test."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


def make_review(
    user_id: str | None, store_id: str, year: int | None, text: str | None = "é😀"
) -> tuple:
    return user_id, store_id, 5.0, text, year and 3, year, 7, "G"


@pytest.fixture
def reviews(spark):
    return lambda *rows: make_df(spark, schemas.REVIEW.toDDL(), rows)


@pytest.fixture
def publish(spark, reviews, warehouse, tmp_path):
    """Return a function that publishes G reviews from a new file and returns the logged status and row counts."""

    def publish_rows(*rows: tuple, **options) -> tuple:
        path = f"{tmp_path}/{uuid.uuid4().hex}"
        reviews(*rows).write.parquet(path)
        run = publish_named_tables(
            spark, warehouse.root, {"g_reviews": path}, **options
        )
        outcome, _ = run.raise_on_failure().outcomes
        return outcome.description, outcome.rows_loaded, outcome.table_rows

    return publish_rows


def test_named_table_supports_append_partition_pruning_and_overwrite(
    spark, reviews, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "DYNAMIC")
    table = NamedTable.open(
        spark, "stored", schemas.REVIEW, f"{tmp_path}/it's here", ["year", "month"]
    )
    rows = [
        make_review("a", "s", 2019),
        make_review("b", "s", 2020),
        make_review(None, "s", None, None),
    ]
    assert (
        table.append(reviews(*rows[:1])),
        table.append(reviews(*rows[1:])),
        table.append(reviews()),
    ) == (1, 2, 0)
    assert_same_rows(spark.table("stored").select(*schemas.REVIEW.names), rows)

    corrupt_files(list(tmp_path.glob("it's here/*/year=2019/*/*.parquet")))
    assert_same_rows(
        spark.sql("SELECT user_id FROM stored WHERE year = 2020 AND month = 3"),
        [("b",)],
    )
    assert (
        table.overwrite(
            spark.table("stored").filter("year = 2020").withColumn("year", lit(2021))
        )
        == 1
    )
    assert_same_rows(
        spark.table("stored").select(*schemas.REVIEW.names),
        [make_review("b", "s", 2021)],
    )


def test_only_large_loads_use_more_tasks_and_files_than_buckets(
    spark, reviews, configure, monkeypatch, tmp_path
):
    def list_files(year: int) -> list:
        return list(tmp_path.glob(f"t/*/year={year}/*/*.parquet"))

    table = NamedTable.open(
        spark, "stored", schemas.REVIEW, f"{tmp_path}/t", ["year", "month"], buckets=2
    )
    small, large = (
        [make_review(f"u{n}", "s", year) for n in range(size)]
        for year, size in ((2019, 50), (2020, 4000))
    )
    table.append(reviews(*small).repartition(8))
    monkeypatch.setattr(writers, "_FILE_BYTES", 0)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    assert table.append(reviews(*large).repartition(8)) == 4000
    assert (
        len(list_files(2019))
        == 2
        < len({file.name.split("-")[1] for file in list_files(2020)})
    )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    fingerprints_df = reviews(*small, *large).select(
        row_fingerprint(schemas.REVIEW).alias("fingerprint")
    )
    unmatched_df = fingerprints_df.join(table.read(), "fingerprint", "left_anti")
    assert (
        "Bucketed: true" in right_join_subplan(unmatched_df) and unmatched_df.isEmpty()
    )


def test_failed_write_or_schema_mismatch_leaves_table_unchanged(
    spark, reviews, tmp_path
):
    table = NamedTable.open(spark, "stored", schemas.REVIEW, f"{tmp_path}/t")
    df = reviews(make_review("a", "s", 2019))
    table.append(df)
    with pytest.raises(Exception, match="unreadable"):
        table.overwrite(
            df.repartition(2).withColumn(
                "text", raise_error("unreadable").cast("string")
            )
        )
    for invalid_df in (
        df.drop("hour"),
        df.withColumn("hour", lit("7")),
        df.withColumn("hours", lit(7)),
    ):
        with pytest.raises(SchemaError, match="hour"):
            table.append(invalid_df)
    assert_same_rows(spark.table("stored"), df)


@pytest.mark.parametrize("buckets", [None, 0], ids=["bucketed", "plain"])
def test_publish_appends_new_rows_and_reports_status_across_partitions(
    spark, publish, buckets
):
    first = make_review("a", "s", 2019)
    related = make_review("a", "s", 2024)
    unrelated = make_review(None, "s", None, None)
    assert publish(first, first, buckets=buckets) == ("full load", 2, 2)
    assert publish(related, related) == ("pending rows loaded", 2, 4)
    assert publish(unrelated) == ("full load", 1, 5)
    assert publish(first, unrelated) == ("already registered", 0, 5)
    assert publish() == ("empty", 0, 5)
    assert set(spark.table("review_g").columns) == {
        *schemas.REVIEW.names,
        *["fingerprint"] * (buckets != 0),
    }
    assert_same_rows(
        spark.table("monthly_reviews"),
        [("G", 2019, 3, 2), ("G", 2024, 3, 2), ("G", None, None, 1)],
    )
    assert_same_rows(named_table_sizes(spark, ["review_g"]), [("review_g", 5, 8)])


def test_large_batch_join_does_not_shuffle_published_table(
    spark, publish, reviews, large_lookups
):
    rows = [make_review(f"u{n}", "s", 2019 + n % 2) for n in range(60)]
    publish(*rows[:40], buckets=3)
    new_df = Batch.of(reviews(*rows[20:]), ["year", "month"]).new_fingerprints(
        spark.table("review_g")
    )
    assert "Bucketed: true" in right_join_subplan(
        new_df
    ) and "Exchange" not in right_join_subplan(new_df)
    assert publish(*rows[20:]) == ("pending rows loaded", 20, 60)


def test_new_session_registers_published_files_with_existing_layout(
    spark, publish, warehouse
):
    names = {"g_reviews": "map_reviews"}
    rows = [make_review("a", "s", 2019), make_review("b", "t", None)]
    publish(*rows, names=names, buckets=3)
    for table_name in ("map_reviews", "monthly_reviews"):
        spark.sql(f"DROP TABLE {table_name}")
    publish_named_tables(spark, warehouse.root, names=names).raise_on_failure()
    assert spark.table("map_reviews").count() == 2 and not spark.catalog.tableExists(
        "review_y"
    )
    assert publish(*rows, make_review("c", "u", 2019), names=names, buckets=5) == (
        "pending rows loaded",
        1,
        3,
    )
    assert_same_rows(
        spark.table("monthly_reviews"), [("G", 2019, 3, 2), ("G", None, None, 1)]
    )


def test_table_reloaded_from_export_accepts_appends(spark, publish, reviews, tmp_path):
    old = make_review("a", "s", 2019)
    exported = [
        make_review("b", "s", 2020, 'two\n"lines"'),
        make_review(None, "s", None, ""),
    ]
    publish(old)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reload_named_table(spark, f"{tmp_path}/export", "review_g")
    write_csv(reviews(*exported), f"{tmp_path}/export")
    assert_same_rows(
        reload_named_table(spark, f"{tmp_path}/export", "review_g").select(
            schemas.REVIEW.names
        ),
        exported,
    )
    assert publish(old, *exported) == ("pending rows loaded", 1, 3)


def test_publish_command_preserves_values_and_continues_after_failure(
    spark, awkward, warehouse, database, tmp_path
):
    brand = BrandTables(spark, awkward)
    brand.y_reviews().write.parquet(f"{tmp_path}/y")
    brand.y_businesses().write.parquet(f"{tmp_path}/stores")
    conformed = f'{{"y_reviews": "{tmp_path}/y", "g_reviews": "{tmp_path}/y", "y_businesses": "{tmp_path}/stores"}}'
    options = [
        "--warehouse",
        warehouse.root,
        "--conformed",
        conformed,
        "--database",
        f"{database}_new",
    ]
    options += ["--now", str(datetime(2024, 1, 5))]
    assert (
        cli.run_command(
            spark, cli.build_parser().parse_args(["publish-named-tables", *options])
        )
        == 1
    )

    published = {
        name: spark.table(f"{database}_new.{name}")
        for name in ("review_y", "business_y")
    }
    assert_matches_sql(
        published["review_y"].select(*schemas.REVIEW.names),
        awkward,
        brand_sql.Y_REVIEWS,
    )
    assert_matches_sql(
        published["business_y"].drop("fingerprint"), awkward, brand_sql.Y_BUSINESSES
    )
    warehouse.create_views()
    assert_same_rows(
        spark.sql(
            "SELECT dataset, description FROM audit_log WHERE log_date = '2024-01-05'"
        ),
        [
            ("review_y", "full load"),
            ("business_y", "full load"),
            ("review_g", "error"),
            (PUBLISHED_TABLE_NAMES["summary"], "replaced"),
        ],
    )


def test_rejects_unknown_datasets_and_duplicate_table_names(spark, warehouse):
    with pytest.raises(ConflictingInputError, match="y_users"):
        publish_named_tables(spark, warehouse.root, {"y_users": "somewhere"})
    with pytest.raises(ConflictingInputError, match="of its own"):
        publish_named_tables(spark, warehouse.root, names={"summary": "review_g"})


def test_bucket_count_scales_with_row_count():
    assert [
        choose_bucket_count(row_count) for row_count in (0, 10**8, 10**10, 10**13)
    ] == [8, 32, 8192, 32768]
