"""Utilities for rewriting Parquet data into size-limited files."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    concat_ws,
    expr,
    least,
    lit,
    pmod,
    regexp_replace,
    split,
    when,
)

from reviewmill.functions.fields import unescape_path
from reviewmill.functions.rows import row_bytes
from reviewmill.operators.ranking import with_running_total
from reviewmill.session import clone_session
from reviewmill.sources import paths
from reviewmill.sources.writers import overwrite_writer


def _relative_source_path(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to `root`, since file names may repeat across directories."""
    fs, hadoop_path = paths.resolve(spark, root)
    segments = split(
        regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    start_index = least(
        lit(fs.makeQualified(hadoop_path).depth() + 1), F.size(segments)
    )
    return unescape_path(
        array_join(F.slice(segments, start_index, F.size(segments)), "/")
    ).alias("source_file")


def _create_whole_file_session(
    spark: SparkSession, max_file_bytes: float
) -> SparkSession:
    """Clone `spark`, configured so that scans do not split files of up to `max_file_bytes`."""
    size = str(math.ceil(max_file_bytes) + 1)
    return clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": size,
        },
    )


def _write_chunks(df: DataFrame, path: str, group_col: str) -> DataFrame:
    """Write one file per (`group_col`, `piece`) and return the written rows. The caller must limit the chunk size."""
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Assign chunks to tasks round-robin. Hash partitioning would give some tasks several chunks and others none.
    repartitioned_df = df.repartitionById(
        num_tasks, pmod(F.hash(group_col) + col("piece"), num_tasks).cast("int")
    )
    overwrite_writer(repartitioned_df, [group_col, "piece"]).option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_files(
    spark: SparkSession, source: str, target: str, max_bytes: float, extra_chunks: int
) -> DataFrame:
    """Copy the Parquet files at `source` to `target/source_file=<relative path>/piece=<n>/`, splitting large ones.

    A file over `max_bytes` is split into `ceil(size / max_bytes) + extra_chunks` chunks. Rows are assigned round-robin
    by row index, so chunks differ by at most one row and task retries are deterministic. Other files are rewritten
    whole by the task that reads them, without a shuffle. Returns one row per source file: source_file, size_bytes,
    pieces, and the row_count, min_rows and max_rows of the written chunks.
    """

    def num_chunks(size: Column) -> Column:
        return (
            when(size > max_bytes, ceil(size / max_bytes) + extra_chunks)
            .otherwise(1)
            .cast("int")
        )

    size = col("_metadata.file_size")
    cols = (
        "*",
        _relative_source_path(spark, source),
        (col("_metadata.row_index") % num_chunks(size)).alias("piece"),
    )
    df = spark.read.option("mergeSchema", True).parquet(source)
    large_df = df.filter(size > max_bytes).select(*cols)
    small_df = (
        _create_whole_file_session(spark, max_bytes)
        .read.schema(df.schema)
        .parquet(source)
        .filter(size <= max_bytes)
    )
    _write_chunks(large_df, target, "source_file")
    small_df.select(*cols).write.option("maxRecordsPerFile", 0).parquet(
        target, "append", ["source_file", "piece"]
    )

    chunk_counts_df = (
        spark.read.schema(large_df.schema)
        .parquet(target)
        .groupBy("source_file", "piece")
        .count()
    )
    file_stats_df = chunk_counts_df.groupBy("source_file").agg(
        expr("count(*) AS filled"),
        expr("sum(count) AS row_count"),
        expr("min(count) AS min_rows"),
        expr("max(count) AS max_rows"),
    )
    files_df = get_file_sizes(spark, source).withColumn(
        "pieces", num_chunks(col("size_bytes"))
    )
    return files_df.join(file_stats_df, "source_file", "left").selectExpr(
        *files_df.columns,
        "coalesce(row_count, 0) AS row_count",
        # A file with fewer rows than chunks has empty chunks, which are not written.
        "if(filled = pieces, min_rows, 0) AS min_rows",
        "coalesce(max_rows, 0) AS max_rows",
    )


def get_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the source_file and size_bytes of each data file at `path` without opening it."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        _relative_source_path(spark, path), col("length").alias("size_bytes")
    )


def write_size_capped(df: DataFrame, target: str, max_bytes: int) -> DataFrame:
    """Write `df` as files of at most `max_bytes` in-memory size, and return the written rows with their `piece`.

    A row larger than a third of the limit gets its own file. The rest are chunked by cumulative size, with a stride
    that leaves headroom for the largest of them, so files are nearly full even when row sizes are skewed.
    """
    row_size = row_bytes(df.schema)
    is_narrow = row_size * 3 <= max_bytes
    stride = max_bytes - (df.filter(is_narrow).agg(F.max(row_size)).first()[0] or 0)

    weight = when(is_narrow, row_size).otherwise(stride)
    classified_df = df.withColumn("width", when(is_narrow, "narrow").otherwise("wide"))
    offsets_df = with_running_total(classified_df, weight, "end", by=["width"])
    chunks_df = offsets_df.withColumn(
        "piece", call_function("div", col("end") - weight, lit(stride))
    ).drop("end")
    return (
        _write_chunks(chunks_df, target, "width")
        .withColumn("piece", concat_ws("-", "width", "piece"))
        .drop("width")
    )
