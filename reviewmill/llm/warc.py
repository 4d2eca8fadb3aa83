"""Write web pages to WARC archives, deduplicating payloads with revisit records, and read archives as a DataFrame."""

import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, length, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from reviewmill.llm.expressions import text_digest, text_or_empty
from reviewmill.llm.warc_format import (
    Record,
    encode_record,
    encode_header_block,
    labelled_digest,
    parse_digest,
    read_records,
)
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.session import checkpoint_with_metrics, resolve_output_dir
from reviewmill.sources import paths

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Punctuation allowed in a URI. Other special characters, most importantly line breaks, are percent-encoded.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_BATCH_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 512
_ROWS_PER_BATCH = 256

# Encodes each page in the input batches as one gzip member.
Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    """Derive a deterministic id from the page, so that task retries and revisit records compute the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest.hex()} {_target_uri(url)}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def _encode_page(page: dict[str, Any], date: str, level: int) -> bytes:
    payload = page["payload"]
    response = page["response"]
    is_revisit = response is not None and response["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                response["page_id"], response["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    http_header = encode_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return encode_record(
        headers, http_header if is_revisit else http_header + payload, level
    )


def _write_from_tasks(
    pages: DataFrame, members_of: Encoder, folder: str, records_per_archive: int
) -> list[str]:
    """Write uniquely named files from each task attempt, and return the paths from the attempts Spark accepted."""
    paths.touch(pages.sparkSession, f"{folder}/_CREATED")
    uri = _qualify_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, path), members = _file_system(uri), members_of(batches)
        for first_member in members:
            name = uuid.uuid4().hex
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=_BATCH_BYTES
            ) as file:
                file.writelines(
                    chain([first_member], islice(members, records_per_archive - 1))
                )
            yield pa.record_batch({"name": [name]})

    return [
        f"{folder}/{name}"
        for (name,) in pages.mapInArrow(write_partition, "name string").collect()
    ]


def _write_through_spark(
    pages: DataFrame, members_of: Encoder, folder: str, records_per_archive: int
) -> list[str]:
    """Write the gzip members with Spark's text writer, which supports any storage, and return the file paths.

    The writer appends a separator to each line, so a member's last byte must act as that separator. It is the most
    significant byte of the record size: zero below 16 MiB, and ASCII below 2 GiB. Each distinct value takes one write.
    """

    def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = members_of(batches)
        while chunk := list(islice(members, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                {
                    "line": [member[:-1] for member in chunk],
                    "ending": [member[-1] for member in chunk],
                }
            )

    encoded = pages.mapInArrow(encode_lines, "line binary, ending long")
    lines, metrics = checkpoint_with_metrics(encoded, endings=collect_set("ending"))
    for ending in metrics["endings"]:
        writer = (
            lines.where(col("ending") == ending)
            .select(col("line").cast("string"))
            .write.mode("append")
        )
        writer.option("maxRecordsPerFile", records_per_archive).text(
            folder, compression="none", lineSep=chr(ending)
        )
    if not metrics["endings"]:
        return []
    return [
        path
        for (path,) in pages.sparkSession.read.format("binaryFile")
        .load(folder)
        .select("path")
        .collect()
    ]


def _publish(spark: SparkSession, files: list[str], folder: str) -> None:
    """Rename the staged files to their final archive names in `folder`, and write the `_SUCCESS` marker."""
    for index, file in enumerate(files):
        file_system, staged_path = paths.resolve(spark, file)
        if not file_system.rename(
            staged_path, paths.resolve(spark, f"{folder}/part-{index:05}.warc.gz")[1]
        ):
            raise OSError(
                f"{file} cannot be found; all executors must share its folder"
            )
    paths.touch(spark, f"{folder}/_SUCCESS")


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_archive: int = 20_000,
    level: int = 4,
    stream: bool | None = None,
) -> str:
    """Write one record per row of `pages` (page_id, url, html) to archives in a new `folder`, and return the folder.

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least `min_revisit_bytes` are
    deduplicated: the largest page_id gets the response record, and the others get revisit records that refer to it.
    Rows that tie for the largest id are all responses, and a null id ranks lowest. A missing url is written as
    `about:blank`. Other columns are ignored, and empty input writes no records. Ids must be integers.

    Each page is one record in one gzip member, whatever its size. Tasks `stream` these into `part-*.warc.gz` files if
    Arrow can open the folder; other storage falls back to Spark's writer. Output from failed or superseded task
    attempts stays in a hidden subfolder that readers ignore.
    """
    spark = pages.sparkSession
    folder = resolve_output_dir(pages.sparkSession, folder, "warc")
    if not isinstance(pages.schema["page_id"].dataType, IntegralType):
        raise TypeError("page_id must be a whole number, or it could not be read back")
    if paths.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), text_digest("html").alias("digest")
    )

    duplicates = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("response"), count("*").alias("pages")
        )
        .where("pages > 1")
    )
    joined_pages = join_lookup(
        pages, Lookup.saved(duplicates.drop("pages")), "digest", "left", stored=True
    )

    def encode_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from (
                    _encode_page(page, date, level)
                    for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                )

    stream = _can_stream(_qualify_uri(spark, folder)) if stream is None else stream
    write = _write_from_tasks if stream else _write_through_spark
    _publish(
        spark,
        write(joined_pages, encode_members, f"{folder}/_attempts", records_per_archive),
        folder,
    )
    return folder


def _record_to_row(record: Record, archive: str, with_payload: bool) -> dict[str, Any]:
    def parse_int(value: str | None) -> int | None:
        return int(value) if value and value.removeprefix("-").isdecimal() else None

    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    declared_digest = get_header("warc-payload-digest")
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_int(get_header("page-id")),
        "refers_to": parse_int(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": (
            parse_int(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": (
            parse_digest(declared_digest)[1].hex()
            if declared_digest
            else hashlib.sha1(record.payload).hexdigest()
        ),
        "payload": record.payload if with_payload and not is_revisit else None,
    }


def _batch_rows(rows: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_BYTES + len(row["payload"] or b"")
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


def _qualify_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = paths.resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _can_stream(uri: str) -> bool:
    try:
        _file_system(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _open(file: dict[str, Any]) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, path = _file_system(file["uri"])
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    stream: bool | None = None,
) -> DataFrame:
    """Read the compressed archives at `path` into a DataFrame with `RECORD_SCHEMA`. A corrupt archive fails the job.

    Each archive is read sequentially by one task, and every block and payload is verified against its digest. For a
    revisit record, `payload_bytes` and `payload_digest` describe the referenced payload, and `payload` is null. The
    digest is hex-encoded, and is the one declared in the record or, if there is none, the payload's SHA-1.

    Tasks `stream` the files, keeping one record in memory at a time, if Arrow can open them. On storage that only Spark
    supports, they load one whole compressed archive at a time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = files.select(col("_metadata.file_path").alias("uri"), "content")
    if stream is None:
        stream = all(_can_stream(file.uri) for file in files.select("uri").take(1))

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            with _open(file) as archive:
                yield from (
                    _record_to_row(record, file["uri"], with_payload)
                    for record in read_records(archive, file["uri"])
                )

    input_files = files.drop("content") if stream else files
    return input_files.mapInArrow(
        lambda batches: _batch_rows(read_rows(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )
