"""Jobs that publish conformed listings and reviews as catalog tables for analysts and the dashboard to query."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull

from reviewmill import schemas
from reviewmill.jobs.run import (
    ERROR,
    REPLACED,
    AuditEntry,
    Run,
    classify_load,
    stage_new_rows,
)
from reviewmill.operators.columns import union_by_name, union_with_label
from reviewmill.operators.incremental import Batch
from reviewmill.session import run_concurrently, create_small_dataframe
from reviewmill.sources import paths, readers
from reviewmill.sources.catalog import NamedTable, choose_bucket_count
from reviewmill.sources.inputs import ConflictingInputError
from reviewmill.sources.warehouse import G_REVIEWS, TABLES, Y_REVIEWS, Table, Warehouse

__all__ = ["publish_named_tables", "reload_named_table", "named_table_sizes"]

_SUMMARY_TABLE = Table("summary", schemas.MONTHLY_REVIEWS)

# Default catalog table names for the conformed datasets and the summary.
PUBLISHED_TABLE_NAMES = {
    "g_businesses": "business_g",
    "y_businesses": "business_y",
    "g_reviews": "review_g",
    "y_reviews": "review_y",
    _SUMMARY_TABLE.name: "monthly_reviews",
}


def _qualify_table_name(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


class _Publisher:
    """Publishes catalog tables to one database, storing their files under the warehouse root."""

    def __init__(
        self, warehouse: Warehouse, names: Mapping[str, str], database: str | None
    ):
        self._spark = warehouse.spark
        self._names = names
        self._database = database
        self._folder = f"{warehouse.root}/named/{database or self._spark.catalog.currentDatabase()}"
        if database:
            sql_params = {
                "name": database,
                "location": paths.qualify_path(self._spark, self._folder),
            }
            self._spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                sql_params,
            )

    def _open(self, kind: Table, buckets: int = 0) -> NamedTable:
        name = self._names[kind.name]
        qualified_name = _qualify_table_name(self._database, name)
        table_path = f"{self._folder}/{name}"
        return NamedTable.open(
            self._spark,
            qualified_name,
            kind.schema,
            table_path,
            kind.partition_by,
            buckets,
        )

    def published(self, kind: Table) -> NamedTable | None:
        """Return the catalog table for `kind` if it is registered or has files from an earlier session, else None."""
        name = self._names[kind.name]
        is_registered = self._spark.catalog.tableExists(
            _qualify_table_name(self._database, name)
        )
        return (
            self._open(kind)
            if is_registered or paths.exists(self._spark, f"{self._folder}/{name}")
            else None
        )

    def load(self, kind: Table, path: str, buckets: int | None) -> AuditEntry:
        """Append the rows of a Parquet dataset that are not yet in the catalog table for `kind`."""
        readers.check_parquet_schema(self._spark, path, kind.schema, path)
        batch = Batch.of(
            readers.read_parquet(self._spark, path, kind.schema), kind.partition_by
        )
        table = self._open(
            kind, choose_bucket_count(batch.size) if buckets is None else buckets
        )
        existing_df = table.read()
        rows_loaded = 0
        is_related = False
        readers.check_schema(existing_df.schema, kind.schema, table.name)

        existing_count = existing_df.count()
        new_df = (
            (stage_new_rows(batch, existing_df) if existing_count else batch.rows)
            if batch.size
            else None
        )
        if new_df is not None:
            is_related = (
                bool(existing_count) and not batch.overlap_with(existing_df).isEmpty()
            )
            rows_loaded = table.append(new_df)
        return AuditEntry(
            self._names[kind.name],
            classify_load(batch.size, rows_loaded, is_related),
            rows_loaded,
            existing_count + rows_loaded,
        )

    def summarise(self) -> AuditEntry:
        """Overwrite the summary table with review counts per source and month."""
        review_dfs = (
            table.read()
            for table in map(self.published, (G_REVIEWS, Y_REVIEWS))
            if table
        )
        monthly_counts = (
            df.groupBy("source", "year", "month").agg(count("*").alias("reviews"))
            for df in review_dfs
        )
        row_count = self._open(_SUMMARY_TABLE).overwrite(
            union_by_name(
                [
                    create_small_dataframe(self._spark, [], _SUMMARY_TABLE.schema),
                    *monthly_counts,
                ]
            )
        )
        return AuditEntry(
            self._names[_SUMMARY_TABLE.name], REPLACED, row_count, row_count
        )


def publish_named_tables(
    spark: SparkSession,
    warehouse: str,
    conformed: Mapping[str, str] | None = None,
    names: Mapping[str, str] | None = None,
    database: str | None = None,
    buckets: int | None = None,
    now: datetime | None = None,
) -> Run:
    """Append new rows from conformed Parquet datasets to catalog tables, and rebuild the monthly summary.

    `conformed` and `names` map the keys of `PUBLISHED_TABLE_NAMES` to input paths and table names. Missing tables are
    created under `warehouse/named`, with reviews partitioned by month. New tables are bucketed by an extra
    `fingerprint` column, with a bucket count based on the size of the first load. `buckets` overrides the count, and 0
    omits the column. Existing tables keep their layout.

    A failed load is logged and does not block the others. Without `conformed`, the job registers previously published
    tables in the current session, which is required when the catalog has no metastore.
    """
    conformed, names = conformed or {}, PUBLISHED_TABLE_NAMES | dict(names or {})
    if unknown_keys := (set(names) - set(PUBLISHED_TABLE_NAMES)) | (
        set(conformed) - (set(PUBLISHED_TABLE_NAMES) & set(TABLES))
    ):
        raise ConflictingInputError(
            f"{', '.join(sorted(unknown_keys))} cannot be published"
        )
    if len(set(names.values())) < len(names):
        raise ConflictingInputError("each table needs a name of its own")
    run = Run(Warehouse(spark, warehouse), now)
    publisher = _Publisher(run.warehouse, names, database)

    def publish(kind: Table) -> None:
        try:
            if kind.name in conformed:
                run.record(publisher.load(kind, conformed[kind.name], buckets))
            else:
                publisher.published(kind)
        except Exception as error:
            run.record(AuditEntry(names[kind.name], ERROR, message=str(error)))

    run_concurrently(
        spark,
        *(
            partial(publish, TABLES[kind])
            for kind in PUBLISHED_TABLE_NAMES
            if kind in TABLES
        ),
    )
    run.record(publisher.summarise())
    return run


def reload_named_table(spark: SparkSession, csv: str, table: str) -> DataFrame:
    """Overwrite a catalog table with a CSV export. A missing or invalid export leaves the table unchanged.

    The table keeps its layout. The monthly summary is not refreshed until the next `publish_named_tables` run.
    """
    target = NamedTable(spark, table)
    target.overwrite(
        readers.read_csv(spark, csv, target.read().drop("fingerprint").schema)
    )
    return target.read()


def named_table_sizes(
    spark: SparkSession,
    tables: Sequence[str] = tuple(PUBLISHED_TABLE_NAMES.values()),
    database: str | None = None,
) -> DataFrame:
    """Return the row count and total text length of each catalog table in `tables`."""

    def compute_stats(name: str) -> DataFrame:
        df = spark.table(_qualify_table_name(database, name))
        text_chars = F.sum(length("text")) if "text" in df.columns else lit(0)
        return df.agg(
            count("*").alias("table_rows"),
            zeroifnull(text_chars).cast("long").alias("text_chars"),
        )

    return union_with_label(
        {name: compute_stats(name) for name in tables}, "table_name"
    )
