"""A warehouse of named Parquet tables under one root directory.

Each write goes to its own directory, `<table>/version=<n>/load=<id>/`, and is committed once Spark writes the
`_SUCCESS` marker. A partial write therefore has no effect, a restarted job can tell which writes completed, and no
metastore is required. Replacing a table creates its next version. Only one job should write to a table at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    raise_error,
    row_number,
)
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from reviewmill import schemas
from reviewmill.functions.rows import row_fingerprint
from reviewmill.operators.incremental import Partition, filter_partitions
from reviewmill.session import create_small_dataframe
from reviewmill.sources import paths
from reviewmill.sources.readers import select_declared_columns
from reviewmill.sources.writers import rebalance_for_write, overwrite_writer

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# ID prefix of the initial load in every version after the first.
_BASE_LOAD = "base"
# Prefix of the marker file whose name records a load's row count.
_ROWS_MARKER = "_ROWS-"
_UPSERTS_BETWEEN_COMPACTIONS = 50
# Above this many partitions, looking up each one in a load is slower than listing the whole load.
_MAX_EXPLICIT_PARTITIONS = 12
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FINGERPRINT = StructField("fingerprint", BinaryType())
_REVISION = StructField("revision", IntegerType())

# A subset of a table's loads or partitions; None selects all.
Loads = Sequence[str] | None
Partitions = Sequence[Partition] | None


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and partition columns.

    A row is identified by all columns except the `derived` ones, and is stored with a fingerprint of that identity.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()

    @property
    def identity(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.derived]
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per `key`. Updates are appended as revisions, and reads return the latest for each key."""

    key: tuple[str, ...]


_MONTH_PARTITION_COLUMNS = ("year", "month")
_SENTIMENT_COLUMNS = ("sentiment", "sentiment_label")

G_BUSINESSES = Table("g_businesses", schemas.BUSINESS)
Y_BUSINESSES = Table("y_businesses", schemas.BUSINESS)
G_REVIEWS = Table("g_reviews", schemas.REVIEW, _MONTH_PARTITION_COLUMNS)
Y_REVIEWS = Table("y_reviews", schemas.Y_REVIEW, _MONTH_PARTITION_COLUMNS)
# The same table, plus the source file of each row written by a stream.
STREAMED_Y_REVIEWS = Table(
    Y_REVIEWS.name,
    schemas.STREAMED_Y_REVIEW,
    _MONTH_PARTITION_COLUMNS,
    ("landed_file",),
)
FEED_REVIEWS = Table("feed_reviews", schemas.REVIEW, _MONTH_PARTITION_COLUMNS)
SCORED_REVIEWS = Table(
    "scored_reviews",
    schemas.SCORED_REVIEW,
    _MONTH_PARTITION_COLUMNS,
    _SENTIMENT_COLUMNS,
)
TOPIC_INPUT = Table(
    "topic_input",
    schemas.ENRICHED_REVIEW,
    _MONTH_PARTITION_COLUMNS,
    (*_SENTIMENT_COLUMNS, "city", "state"),
)
SCORED_G_DUMP = Table(
    "scored_g_dump", schemas.SCORED_G_DUMP, _MONTH_PARTITION_COLUMNS, _SENTIMENT_COLUMNS
)
STORE_TOTALS = KeyedTable("store_totals", schemas.STORE_TOTALS, key=("gmap_id",))
FEED_DELAYS = KeyedTable(
    "feed_delays", schemas.FEED_DELAYS, key=("source", "review_date")
)
INGESTED_FILES = Table("ingested_files", schemas.INGESTED_FILES)
AUDIT_LOG = Table("audit_log", schemas.AUDIT_LOG)


def raw_table(dataset: str) -> Table:
    """Return the table definition for an unmodified raw dataset."""
    return Table(f"raw_{dataset}", schemas.RAW[dataset])


def feed_days_table(feed: str) -> Table:
    """Return the table definition for a feed's raw items and their run metadata, partitioned by fetch date."""
    schema = StructType([*schemas.RAW[feed], *schemas.LANDING_METADATA])
    return Table(
        f"{feed}_days", schema, ("fetch_date",), tuple(schemas.LANDING_METADATA.names)
    )


TABLES = {
    table.name: table
    for table in (
        G_BUSINESSES,
        Y_BUSINESSES,
        G_REVIEWS,
        Y_REVIEWS,
        FEED_REVIEWS,
        SCORED_REVIEWS,
        TOPIC_INPUT,
        SCORED_G_DUMP,
        STORE_TOTALS,
        FEED_DELAYS,
        INGESTED_FILES,
        AUDIT_LOG,
        *map(raw_table, schemas.RAW),
        *map(feed_days_table, schemas.FEEDS),
    )
}


def new_load_id() -> str:
    """Generate a unique load ID."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under `root`."""

    spark: SparkSession
    root: str

    def _folder(self, table: Table, version: int | str, load_id: str | None) -> str:
        return f"{self.root}/{table.name}/version={version}" + (
            f"/load={load_id}" if load_id else ""
        )

    def _version(self, table: Table) -> int:
        markers = paths.glob_paths(
            self.spark, f"{self._folder(table, '*', _BASE_LOAD)}*/_SUCCESS"
        )
        return max(
            (int(marker.split("/")[-3].removeprefix("version=")) for marker in markers),
            default=0,
        )

    def path(self, table: Table, load_id: str | None = None) -> str:
        """Return the directory of a table's current version, or of one of its loads."""
        return self._folder(table, self._version(table), load_id)

    def loads(self, table: Table) -> list[str]:
        """Return the IDs of the table's committed loads."""
        markers = paths.glob_paths(self.spark, f"{self.path(table, '*')}/_SUCCESS")
        return [marker.split("/")[-2].removeprefix("load=") for marker in markers]

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return paths.exists(self.spark, f"{self.path(table, load_id)}/_SUCCESS")

    def _scan(
        self,
        table: Table,
        loads: Loads,
        partitions: Partitions,
        *extra_fields: StructField,
    ) -> DataFrame:
        schema = StructType([*table.schema, *extra_fields])
        base_path = self.path(table)
        subdirs = [
            f"load={load_id}"
            for load_id in (self.loads(table) if loads is None else loads)
        ]
        if (
            table.partition_by
            and partitions is not None
            and len(partitions) <= _MAX_EXPLICIT_PARTITIONS
        ):
            names = {_partition_folder(table, partition) for partition in partitions}
            matches = (
                path
                for name in names
                for path in paths.glob_paths(self.spark, f"{base_path}/load=*/{name}")
            )
            existing_dirs = {path[path.rindex("/load=") + 1 :] for path in matches}
            subdirs = sorted(
                existing_dirs.intersection(
                    f"{load_dir}/{name}" for load_dir in subdirs for name in names
                )
            )
        if not subdirs:
            return create_small_dataframe(self.spark, [], schema)
        read_schema = StructType([*schema, StructField("load", StringType())])
        reader = self.spark.read.schema(read_schema).option("basePath", base_path)
        df = reader.parquet(
            *(f"{base_path}/{subdir}" for subdir in subdirs)
        ).selectExpr(*schema.names)
        return (
            df
            if partitions is None
            else filter_partitions(df, table.partition_by, partitions)
        )

    def read(
        self, table: Table, loads: Loads = None, partitions: Partitions = None
    ) -> DataFrame:
        """Read a snapshot of a table, optionally limited to some loads and partitions. An unwritten table is empty.

        If only a few partitions are requested, files in the others are not listed. Later appends do not affect the
        snapshot, so a job can safely read the table that it appends to.
        """
        if not isinstance(table, KeyedTable):
            return self._scan(table, loads, partitions)
        revision_rank = row_number().over(
            Window.partitionBy(*table.key).orderBy(desc("revision"))
        )
        revisions_df = self._scan(table, loads, partitions, _REVISION)
        return (
            revisions_df.withColumn("age", revision_rank)
            .filter("age = 1")
            .drop("revision", "age")
        )

    def read_to_compare(
        self, table: Table, loads: Loads = None, partitions: Partitions = None
    ) -> DataFrame:
        """Read a table with its stored `fingerprint` column, so a batch can be compared without reading any text."""
        missing_error = raise_error(
            f"{table.name} has rows without a fingerprint; compact the table to add them"
        )
        df = self._scan(table, loads, partitions, _FINGERPRINT)
        return df.withColumn("fingerprint", coalesce("fingerprint", missing_error))

    def count(self, table: Table, loads: Loads = None) -> int:
        """Count the rows in an append-only table or the given loads, scanning only loads without a row count marker."""
        markers = (
            path.split("/")
            for path in paths.glob_paths(
                self.spark, f"{self.path(table, '*')}/{_ROWS_MARKER}*"
            )
        )
        counts = {
            load.removeprefix("load="): int(name.removeprefix(_ROWS_MARKER))
            for *_, load, name in markers
        }
        loads = self.loads(table) if loads is None else loads
        to_scan = [load_id for load_id in loads if load_id not in counts]
        return sum(counts.get(load_id, 0) for load_id in loads) + (
            self.read(table, to_scan).count() if to_scan else 0
        )

    def create_views(self) -> list[str]:
        """Register each existing table as a temporary view of the same name, and return the names."""
        existing_tables = [table for table in TABLES.values() if self.loads(table)]
        for table in existing_tables:
            self.read(table).createOrReplaceTempView(table.name)
        return [table.name for table in existing_tables]

    def append(self, table: Table, rows: DataFrame, load_id: str | None = None) -> int:
        """Append `rows` as one load, creating the table if needed, and return the row count.

        Reusing a load ID overwrites any output left by an interrupted attempt.
        """
        return self._write_load(
            table, _as_stored(table, rows), self.path(table, load_id or new_load_id())
        )

    def add_line(self, table: Table, line: DataFrame, load_id: str) -> None:
        """Append one row to a new or existing load. The row is written as a single file, so the write is atomic."""
        _as_stored(table, line).write.mode("append").options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(self.path(table, load_id))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Atomically replace the table's contents with `rows` and return the updated table.

        The previous version's directory is kept for active readers and can be deleted once they finish.
        """
        load_path = self._folder(
            table, self._version(table) + 1, f"{_BASE_LOAD}-{new_load_id()}"
        )
        self._write_load(table, _as_stored(table, rows), load_path)
        return self.read(table)

    def replace_partitions(
        self, table: Table, rows: DataFrame, should_replace: Callable[[str], bool]
    ) -> int:
        """Overwrite the partitions whose string value satisfies `should_replace` with `rows`; return the row count.

        The table must have one partition column and be written only by this method. Other partitions are not opened.
        A failed write has no effect unless it fails while swapping directories, in which case a retry completes it.
        """
        load_path, [column], observation = (
            self.path(table, _BASE_LOAD),
            table.partition_by,
            Observation(),
        )
        existing_values = {
            path.rpartition("=")[2]
            for path in paths.glob_paths(self.spark, f"{load_path}/{column}=*")
        }
        output_df = _as_stored(table, rows)
        values = collect_set(col(column).cast("string")).alias("values")
        writer = output_df.observe(
            observation, F.count("*").alias("rows"), values
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "DYNAMIC").partitionBy(column).parquet(
            load_path
        )
        for stale_value in filter(
            should_replace, existing_values.difference(observation.get["values"])
        ):
            overwrite_writer(output_df.drop(column).limit(0)).parquet(
                f"{load_path}/{column}={stale_value}"
            )
        paths.touch(self.spark, f"{load_path}/_SUCCESS")
        return observation.get["rows"]

    def upsert(self, table: KeyedTable, changes_df: DataFrame, change_id: str) -> None:
        """Upsert `changes_df`, which must have one row per key.

        Only the changes are written, and the write is idempotent per `change_id`. Revisions are compacted periodically.
        """
        load_ids = self.loads(table)
        if change_id in load_ids:
            # Consume the batch anyway: a streaming query commits its state only when the batch is read.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        self._write_load(
            table,
            _as_stored(table, changes_df, revision=len(load_ids)),
            self.path(table, change_id),
        )
        if len(load_ids) >= _UPSERTS_BETWEEN_COMPACTIONS:
            self.replace(table, self.read(table))

    def _write_load(self, table: Table, stored: DataFrame, folder: str) -> int:
        observation = Observation()
        observed_df = stored.observe(observation, F.count("*").alias("rows"))
        overwrite_writer(observed_df, table.partition_by).options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(folder)
        paths.touch(self.spark, f"{folder}/{_ROWS_MARKER}{observation.get['rows']}")
        return observation.get["rows"]


def _partition_folder(table: Table, partition: Partition) -> str:
    values = (_NULL_PARTITION if value is None else value for value in partition)
    return "/".join(
        f"{column}={value}"
        for column, value in zip(table.partition_by, values, strict=True)
    )


def _as_stored(table: Table, rows: DataFrame, revision: int = 0) -> DataFrame:
    """Prepare `rows` for writing: select declared columns, rebalance if needed, and add `revision` or `fingerprint`."""
    rows = select_declared_columns(rows, table.schema, table.name)
    if isinstance(table, KeyedTable):
        return rebalance_for_write(rows.withColumn("revision", lit(revision)))
    rows = rebalance_for_write(rows, table.partition_by) if table.partition_by else rows
    return rows.withColumn("fingerprint", row_fingerprint(table.identity))
