"""Export writers. Each writes a directory of part files and overwrites any existing export at the same path."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import struct, to_json

from reviewmill.functions.rows import LOSSLESS_JSON_OPTIONS
from reviewmill.session import checkpoint, estimate_size_bytes
from reviewmill.sources.readers import CSV_DIALECT

_FILE_BYTES = 16 * 1024 * 1024
_SMALL_WRITE_TASKS = 32


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows to write a few full-sized files per partition, splitting large partitions across tasks."""
    if partition_by and estimate_size_bytes(rows) <= _FILE_BYTES:
        # Rebalancing would coalesce an input this small into one task, which would write all the files sequentially.
        return rows.repartition(
            min(rows.sparkSession.sparkContext.defaultParallelism, _SMALL_WRITE_TASKS),
            *partition_by
        )
    return rows.hint("rebalance", *partition_by)


def overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the entire target, even if the session uses dynamic partition overwrite."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "STATIC")
        .partitionBy(*partition_by)
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as a Parquet dataset and return a DataFrame that reads it back."""
    output_df = rebalance_for_write(rows, partition_by) if partition_by else rows
    overwrite_writer(output_df, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header. Values round-trip through `read_csv`, including surrounding whitespace and empty strings."""
    options = {
        **CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    overwrite_writer(rows, partition_by).options(**options).csv(path)


def publish_csv(
    report_df: DataFrame,
    path: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint a report, export it to as few sorted CSV files as its size allows, and return it."""
    report_df = checkpoint(report_df)
    write_csv(
        rebalance_for_write(report_df, partition_by).sortWithinPartitions(
            *partition_by, *order_by
        ),
        path,
        partition_by,
    )
    return report_df


def write_lines(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the single non-partition string column as text, with one value per line and no header."""
    overwrite_writer(rebalance_for_write(rows, partition_by), partition_by).text(path)


def write_json_documents(rows: DataFrame, path: str) -> None:
    """Write JSON files that each contain an array of rows, the format that `read_json_documents` expects.

    Each file contains one Arrow batch, which bounds its size without a shuffle.
    """

    def to_json_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"document": ["[" + ",\n".join(batch.column(0).to_pylist()) + "]"]}
            )

    records_df = rows.select(
        to_json(struct("*"), LOSSLESS_JSON_OPTIONS).alias("record")
    )
    documents_df = records_df.mapInArrow(to_json_documents, "document string")
    overwrite_writer(documents_df).option("maxRecordsPerFile", 1).text(path)
