"""Digests of sorted lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

_ROWS_PER_BATCH = 8192


def _iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, str]]:
    chunks = (
        chunk for batch in batches for chunk in zip(batch[0].to_pylist(), batch[1])
    )
    for key, group in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256(next(group)[1].as_buffer())
        for _, chunk in group:
            digest.update(b"," + chunk.as_py())
        yield key, digest.hexdigest()


def hash_sorted_values(
    df: DataFrame, key: str, value: str, piece_size: int = 4096
) -> DataFrame:
    """Return one row per `key` with the hex `sha256` of its values, sorted ascending, cast to string and comma-joined.

    Sorting and concatenating values into bounded chunks is distributed across tasks. SHA-256 cannot be parallelized,
    so each key's chunks are then hashed sequentially. Null values are skipped.
    """
    partitioned = (
        df.select(key, value).dropna(subset=value).repartitionByRange(key, value)
    )
    indexed = partitioned.sortWithinPartitions(key, value).withColumn(
        "_place", monotonically_increasing_id()
    )
    concatenated = array_join(
        sort_array(collect_list(value)).cast("array<string>"), ","
    ).cast("binary")
    chunks = indexed.groupBy(key, expr(f"_place DIV {piece_size:d} AS _piece")).agg(
        concatenated.alias("_joined")
    )
    schema = StructType([df.schema[key]]).add("sha256", StringType())
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _iter_digests(batches)
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], arrow_schema
            )

    sorted_chunks = chunks.repartition(key).sortWithinPartitions(key, "_piece")
    return sorted_chunks.select(key, "_joined").mapInArrow(hash_partition, schema)
