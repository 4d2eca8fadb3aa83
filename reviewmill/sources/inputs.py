"""Locations and formats of the input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewmill import schemas
from reviewmill.session import repartition_if_small
from reviewmill.sources import paths, readers
from reviewmill.sources.warehouse import TABLES, Warehouse, raw_table

_READERS = {
    "parquet": readers.read_parquet,
    "json-lines": readers.read_json_lines,
    "json-documents": readers.read_json_documents,
    "day-folders": readers.read_day_folders,
    "state-folders": readers.read_state_folders,
    "csv": readers.read_csv,
    "table": readers.read_table,
}
FORMATS = (*_READERS, "warehouse")


class MissingInputError(ValueError):
    """Raised when a required dataset has no configured location or is not found there."""


class ConflictingInputError(ValueError):
    """Raised when an argument would have no effect on the given inputs."""


@dataclass(frozen=True)
class Location:
    """A dataset's location (file, directory, catalog table or warehouse root) and format (one of `FORMATS`).

    `modified_since` and `modified_until` filter files by modification time, in epoch milliseconds. Files modified more
    than one second outside that range are excluded.
    """

    path: str
    format: str = "parquet"
    modified_since: int | None = None
    modified_until: int | None = None

    @property
    def is_files(self) -> bool:
        return self.format not in ("table", "warehouse")

    @property
    def options(self) -> dict[str, str]:
        """Spark file reader options that apply `modified_since` and `modified_until`."""
        epoch_bounds = {}
        if self.modified_since is not None:
            epoch_bounds["modifiedAfter"] = (self.modified_since - 1) // 1000
        if self.modified_until is not None:
            epoch_bounds["modifiedBefore"] = self.modified_until // 1000 + 1
        bounds = {
            name: f"{datetime.fromtimestamp(ts, UTC):%Y-%m-%dT%H:%M:%S}"
            for name, ts in epoch_bounds.items()
        }
        return bounds | {"timeZone": "UTC"} if bounds else {}

    def files(self, spark: SparkSession) -> DataFrame:
        """List the current `path`, `size_bytes` and `modified_millis` of each file without opening it."""
        files_df = (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, **self.options)
            .load(self.path)
        )
        modified_expr = (
            "unix_millis(_metadata.file_modification_time) AS modified_millis"
        )
        return files_df.selectExpr(
            "path", "_metadata.file_size AS size_bytes", modified_expr
        )


@dataclass(frozen=True)
class Inputs:
    """Input dataset configuration.

    A raw dataset defaults to `<folder>/<name>.parquet` unless `datasets` overrides it with a `Location` or DataFrame.
    Datasets in `schemas.PREPARED` are taken from `datasets` if present, and otherwise derived from the raw ones. If
    `checked` is set, Parquet footers are validated against the declared schema, so a missing column raises an error
    instead of being read as nulls.
    """

    folder: str | None = None
    datasets: Mapping[str, Location | DataFrame] = field(default_factory=dict)
    checked: bool = False

    def using(self, **datasets: Location | DataFrame) -> "Inputs":
        """Return a copy with the given dataset sources overridden."""
        return replace(self, datasets={**self.datasets, **datasets})

    def source(self, name: str) -> Location | DataFrame:
        """Resolve a dataset name to its location or DataFrame."""
        if name in self.datasets:
            return self.datasets[name]
        if self.folder is None:
            raise MissingInputError(f"no location is given for {name}")
        return Location(f"{self.folder}/{name}.parquet")

    def parquet_path(self, name: str) -> str:
        """Return a dataset's path, for jobs that operate directly on its Parquet files."""
        source = self.source(name)
        if not isinstance(source, Location) or source.format != "parquet":
            raise MissingInputError(f"{name} must be given as Parquet files")
        return source.path


# Type of the `data` argument of every report and job: a directory of Parquet datasets, or `Inputs`.
InputsLike = str | Inputs


def as_inputs(data: InputsLike) -> Inputs:
    """Convert `data` to `Inputs`."""
    return data if isinstance(data, Inputs) else Inputs(str(data))


def checked(data: InputsLike) -> Inputs:
    """Return `data` with schema validation enabled, as required by every job that writes rows."""
    return replace(as_inputs(data), checked=True)


def validate_target_path(
    spark: SparkSession, data: InputsLike, name: str, target: str
) -> str:
    """Return `target` after checking that overwriting it would not destroy the input dataset `name`."""
    source = as_inputs(data).source(name)
    if isinstance(source, Location) and paths.is_within(spark, source.path, target):
        raise ValueError(f"writing {target} would overwrite its own input, {name}")
    return target


def _read_from_warehouse(warehouse: Warehouse, name: str) -> DataFrame:
    table = raw_table(name) if name in schemas.RAW else TABLES.get(name)
    load_ids = warehouse.loads(table) if table else []
    if not load_ids:
        raise MissingInputError(
            f"the warehouse at {warehouse.root} does not hold {name}"
        )
    return warehouse.read(table, load_ids)


def read_location(spark: SparkSession, source: Location, name: str) -> DataFrame:
    """Read a dataset, keeping reader-added columns: `repaired` for G's JSON dump, `fetch_date` for `day-folders`."""
    is_dump = name == "g_reviews" and source.format == "json-lines"
    reader = readers.read_dump_lines if is_dump else _READERS[source.format]
    return reader(spark, source.path, schemas.INPUTS[name], **source.options)


def read(spark: SparkSession, data: InputsLike, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    inputs = as_inputs(data)
    schema = schemas.INPUTS[name]
    source = inputs.source(name)
    if isinstance(source, DataFrame):
        return readers.select_declared_columns(source, schema, name)
    if source.format == "warehouse":
        return _read_from_warehouse(Warehouse(spark, source.path), name)
    if inputs.checked and source.format == "parquet":
        readers.check_parquet_schema(spark, source.path, schema, name)
    return read_location(spark, source, name).drop("repaired", "fetch_date")


def scan(spark: SparkSession, data: InputsLike, name: str) -> DataFrame:
    """Read a dataset for queries that need only some rows or columns and do not copy it.

    Differs from `read` only for G's JSON dump, where it enables predicate pushdown and column pruning.
    """
    source = as_inputs(data).source(name)
    if (
        name == "g_reviews"
        and isinstance(source, Location)
        and source.format in ("json-lines", "state-folders")
    ):
        reader = spark.read.options(**source.options)
        return readers.scan_dump(
            reader,
            source.path,
            schemas.RAW[name],
            by_state=source.format == "state-folders",
        )
    return read(spark, data, name)


def read_feed_date_range(
    spark: SparkSession,
    data: InputsLike,
    feed: str,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Read the feed items fetched from `first` to `last` inclusive, adding a `fetch_date` column.

    For `day-folders` feeds, only files in the date range are opened. Other formats are filtered on read.
    """
    source = as_inputs(data).source(feed)
    if isinstance(source, Location) and source.format == "day-folders":
        return readers.read_day_folders(
            spark, source.path, schemas.RAW[feed], first, last
        )
    start, end = (
        lit(bound).cast("timestamp_ntz")
        for bound in (f"{first}", f"{last} 23:59:59.999999")
    )
    items_df = read(spark, data, feed).filter(col("fetched_at").between(start, end))
    return items_df.withColumn("fetch_date", col("fetched_at").cast("date"))


def read_repartitioned(spark: SparkSession, data: InputsLike, name: str) -> DataFrame:
    """Read a dataset with enough partitions to use all cores for expensive per-row processing."""
    return repartition_if_small(scan(spark, data, name))
