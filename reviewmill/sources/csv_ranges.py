"""Split multiline CSV files into records, processing each file with multiple parallel tasks.

A line break ends a record if an even number of quotes precedes it in the file. The first pass counts the quotes in each
byte range, and a prefix sum identifies the ranges that start inside a quoted field. The second pass splits each range
into records locally. Only records that cross a range boundary are shuffled and reassembled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    isnull,
    lag,
    lead,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewmill.session import (
    checkpoint_with_metrics,
    clone_session,
    create_small_dataframe,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _LINE_BREAK = b'"\n'
_QUOTE_ADJACENT_BYTES = list(b'",\n')
# Spark's single-record parser treats this Unicode noncharacter as end of input.
_END_OF_INPUT = "\uffff".encode()
# File extensions that Spark treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# `ends` holds a range's head and tail fragments for both initial states: outside quotes (0) and inside quotes (1).
_BOUNDARY_FRAGMENTS_TYPE = pa.list_(
    pa.struct({"head": pa.binary(), "tail": pa.binary()})
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "quotes": pa.int64(),
        "ends": _BOUNDARY_FRAGMENTS_TYPE,
    }
)


def file_key() -> Column:
    """Return a hash of the file path that identifies a row's source file."""
    return xxhash64("_metadata.file_path")


def is_compressed() -> Column:
    """Return a predicate for rows from compressed files, which cannot be split by byte range."""
    return col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)


def _read_lines(
    spark: SparkSession, path: str, range_bytes: int, options: dict[str, str]
) -> DataFrame:
    """Read uncompressed files as rows of `file` key, range `start` offset and newline-terminated `line`.

    The scan uses a dedicated session so both passes see the same ranges even if the number of executors changes.
    """
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.minPartitionNum": "1",
    }
    raw_df = (
        clone_session(spark, scan_conf).read.options(**options).text(path, lineSep="\n")
    )
    lines_df = raw_df.where(~is_compressed()).select(
        file_key().alias("file"),
        col("_metadata.file_block_start").alias("start"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    return create_small_dataframe(spark, [], lines_df.schema).union(lines_df)


def _group_lines_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], bytes]]:
    """Group consecutive rows by all columns except `line`, yielding each key with its concatenated lines."""

    def group_batch_lines(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, ...], bytes]]:
        keys = np.column_stack(
            [column.to_numpy() for column in batch.drop_columns("line").columns]
        )
        group_starts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
        for start, lines in zip(
            group_starts,
            np.split(batch["line"].to_numpy(zero_copy_only=False), group_starts[1:]),
        ):
            yield tuple(keys[start].tolist()), b"".join(lines)

    for key, chunks in groupby(
        (
            group
            for batch in batches
            if len(batch)
            for group in group_batch_lines(batch)
        ),
        itemgetter(0),
    ):
        yield key, b"".join(chunk for _, chunk in chunks)


def find_record_ends(content: bytes, in_quotes: int) -> np.ndarray:
    """Return record end offsets in a block of complete lines. `in_quotes` is 1 if it starts in a quoted field, else 0.

    The result is empty if a stray quote makes quote counting unreliable or the block contains the end-of-input marker.
    """
    byte_values = np.frombuffer(content, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == _QUOTE)
    line_ends = np.flatnonzero(byte_values == _LINE_BREAK) + 1
    adjacent_bytes = np.concatenate(
        [
            byte_values[quote_offsets[in_quotes::2] - 1],
            byte_values[quote_offsets[1 - in_quotes :: 2] + 1],
        ]
    )
    if (
        not np.isin(adjacent_bytes, _QUOTE_ADJACENT_BYTES).all()
        or _END_OF_INPUT in content
    ):
        return line_ends[:0]
    return line_ends[np.searchsorted(quote_offsets, line_ends) % 2 == in_quotes]


def _summarize_ranges(
    batches: Iterator[pa.RecordBatch], header: bytes
) -> Iterator[pa.RecordBatch]:
    for (file_id, start), raw_content in _group_lines_by_range(batches):
        content, passes_header_check = _normalize_line_endings(
            raw_content, header
        ), start or raw_content.startswith(header)
        boundary_fragments = [
            (
                {"head": content[: record_ends[0]], "tail": content[record_ends[-1] :]}
                if len(record_ends) and passes_header_check
                else None
            )
            for record_ends in (
                find_record_ends(content, 0),
                find_record_ends(content, 1),
            )
        ]
        summary = {
            "file": file_id,
            "start": start,
            "quotes": content.count(_QUOTE),
            "ends": boundary_fragments,
        }
        yield pa.RecordBatch.from_pylist([summary], _RANGE_SUMMARY_SCHEMA)


def _extract_inner_records(
    batches: Iterator[pa.RecordBatch], header: bytes
) -> Iterator[pa.RecordBatch]:
    for (file_id, _, in_quotes), raw_content in _group_lines_by_range(batches):
        content = _normalize_line_endings(raw_content, header)
        record_ends = find_record_ends(content, in_quotes).astype(np.int32)
        records = pa.Array.from_buffers(
            pa.binary(),
            len(record_ends) - 1,
            [None, pa.py_buffer(record_ends), pa.py_buffer(content)],
        )
        yield pa.record_batch(
            {"file": np.full(len(records), file_id, np.int64), "record": records}
        )


def _normalize_line_endings(content: bytes, header: bytes) -> bytes:
    """Convert CRLF to LF, including inside fields, if the header ends in CRLF. Matches Spark's multiline reader."""
    return content.replace(b"\r\n", b"\n") if header.endswith(b"\r\n") else content


def split_records(
    spark: SparkSession, path: str, header: bytes, range_bytes: int, **options: str
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of `file` keys and `record` text, and a scan predicate that matches the skipped files.

    Blank lines are dropped. A file is skipped, without affecting the others, if it is compressed, does not start with
    the `header` line, has a stray or unmatched quote, or has a multiline field that spans an entire range.
    """
    lines_df = _read_lines(spark, path, range_bytes, options)
    summaries_df = lines_df.mapInArrow(
        partial(_summarize_ranges, header=header),
        from_arrow_schema(_RANGE_SUMMARY_SCHEMA),
    )

    file_window = Window.partitionBy("file").orderBy("start")
    in_quotes = ((F.sum("quotes").over(file_window) - col("quotes")) % 2).cast("int")
    fragments_df = summaries_df.withColumn("inside", in_quotes).withColumn(
        "ends", col("ends")[col("inside")]
    )
    is_unterminated = isnull(lead("start").over(file_window)) & (
        length("ends.tail") > 0
    )
    # A file's first range has no preceding tail, so its head (the CSV header) becomes null.
    boundary_record = concat(lag("ends.tail").over(file_window), "ends.head")
    boundaries_df = fragments_df.withColumns(
        {"record": boundary_record, "fault": isnull("ends") | is_unterminated}
    ).drop("ends")
    ranges_df, metrics = checkpoint_with_metrics(
        boundaries_df, uncut=collect_set(when(col("fault"), col("file")))
    )
    lines_df, ranges_df = (
        df.where(~col("file").isin(metrics["uncut"])) for df in (lines_df, ranges_df)
    )

    # Safe to broadcast: at most three numbers per range, which is less than Spark itself holds to plan the scan.
    annotated_lines_df = lines_df.join(
        broadcast(ranges_df.select("file", "start", "inside")), ["file", "start"]
    )
    inner_records_df = annotated_lines_df.mapInArrow(
        partial(_extract_inner_records, header=header), "file long, record binary"
    )
    records_df = inner_records_df.union(ranges_df.select("file", "record")).where(
        "length(record) > 1"
    )
    trimmed_df = records_df.selectExpr(
        "file", "string(substring(record, 1, length(record) - 1)) AS record"
    )
    return trimmed_df, is_compressed() | file_key().isin(metrics["uncut"])
