"""Helpers for reading landing directories as streams and starting streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reviewmill import schemas
from reviewmill.session import configured
from reviewmill.sources.inputs import InputsLike, as_inputs
from reviewmill.sources.readers import (
    JSON_DOCUMENT_OPTIONS,
    JSON_LINES_OPTIONS,
    select_declared_columns,
    scan_dump,
)
from reviewmill.sources.warehouse import Warehouse

# Spark's format and options for each input format that can be streamed.
_STREAMING_FORMATS = {
    "parquet": ("parquet", {"recursiveFileLookup": "true"}),
    "json-lines": ("json", JSON_LINES_OPTIONS),
    "json-documents": ("json", JSON_DOCUMENT_OPTIONS),
}
# By default, Spark ignores files whose timestamp is more than a week older than that of the newest file.
_MAX_FILE_AGE = "36500d"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval` such as '5 minutes', the stream processes all available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_landing(
    spark: SparkSession, data: InputsLike, dataset_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream a raw dataset with its declared schema, from its landing directory or a caller-supplied DataFrame."""
    source = as_inputs(data).source(dataset_name)
    schema = schemas.RAW[dataset_name]
    if isinstance(source, DataFrame):
        return select_declared_columns(source, schema, dataset_name)
    if source.format not in _STREAMING_FORMATS:
        raise ValueError(
            f"{dataset_name}: only {', '.join(_STREAMING_FORMATS)} can be streamed"
        )
    file_format, options = _STREAMING_FORMATS[source.format]
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=_MAX_FILE_AGE, **options
    )
    if (dataset_name, source.format) == ("g_reviews", "json-lines"):
        return scan_dump(reader, source.path, schema, by_state=False)
    return reader.load(source.path, file_format, schema)


def read_landed_files(
    spark: SparkSession, data: InputsLike, dataset_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Like `read_landing`, but add the source file path as `landed_file` (null for a caller-supplied DataFrame)."""
    is_dataframe = isinstance(as_inputs(data).source(dataset_name), DataFrame)
    file_path = lit(None).cast("string") if is_dataframe else col("_metadata.file_path")
    return read_landing(spark, data, dataset_name, trigger).withColumn(
        "landed_file", file_path
    )


def checkpoint_folder(warehouse: Warehouse, stream_name: str) -> str:
    """Return the checkpoint location that holds the stream's offsets and state."""
    return f"{warehouse.root}/_checkpoints/{stream_name}"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    commit: Callable[[DataFrame, str], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `commit`, resuming from its checkpoint.

    `commit` also receives a load ID that is stable across replays. It includes the query ID stored in the checkpoint,
    so a stream that restarts without its checkpoint does not mistake new batches for committed ones.

    Spark disables adaptive query execution (AQE) for stateful streams and then ignores rebalance hints, so every state
    partition would write a file to every table partition. Stateful operators are planned before `foreachBatch` is
    called, so `commit` runs with the session's original AQE setting.
    """
    aqe_conf = {_AQE_ENABLED_KEY: warehouse.spark.conf.get(_AQE_ENABLED_KEY)}

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with configured(batch_df.sparkSession, aqe_conf):
            commit(batch_df, f"{stream_name}-{query_id}-{batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger_options)
        .foreachBatch(commit_batch)
    )
    return writer.option(
        "checkpointLocation", checkpoint_folder(warehouse, stream_name)
    ).start()
