"""Tests for WARC archives: lossless round trips, compatibility with standard gzip, and corruption detection."""

import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import reports, reports_sql
from reviewmill.llm.warc import read_archives, write_archives
from reviewmill.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    labelled_digest,
    read_records,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_corpus_sql, documents
from tests.support import assert_same_rows

COLUMNS = "page_id long, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
# Synthetic page content that mimics the boundary between two WARC records.
FAKE_RECORD_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def sha1(html: str | None) -> str:
    return hashlib.sha1((html or "").encode()).hexdigest()


@pytest.mark.parametrize(
    "stream", [True, False], ids=["streamed", "handed over by Spark"]
)
def test_payloads_round_trip(spark, tmp_path, stream):
    pages = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER, "huge " * 3_400_000]
        )
    ]
    pages += [
        (None, None, "no id"),
        (-5, "http://example.com/a b\r\nWARC-Type: forged", "odd url"),
    ]
    output_path = f"{tmp_path}/with space"
    folder = write_archives(
        documents(spark, pages, COLUMNS),
        output_path,
        records_per_archive=3,
        stream=stream,
    )
    records = read_archives(spark, folder, stream=stream)
    assert_same_rows(
        records.selectExpr(
            "page_id", "record_type", "sha1(payload)", "payload_digest", "payload_bytes"
        ),
        [
            (page_id, "response", sha1(html), sha1(html), len((html or "").encode()))
            for page_id, _, html in pages
        ],
    )
    assert (
        records.filter("page_id = -5").first().url
        == "http://example.com/a%20b%0D%0AWARC-Type:%20forged"
    )


@pytest.mark.parametrize(
    "large", [False, True], ids=["few repeated payloads", "too many to broadcast"]
)
def test_duplicate_payloads_become_revisits_of_response_with_max_id(
    spark, request, tmp_path, large
):
    if large:
        request.getfixturevalue("large_lookups")
    pages = [(n, f"u{n}", AT_LIMIT) for n in (3, None, 9, 9, 1)] + [
        (n, "u", BELOW_LIMIT) for n in (20, 21)
    ]
    pages += [(n, "u", str(n // 2) * 1000) for n in range(30, 36)]
    records = read_archives(
        spark, write_archives(documents(spark, pages, COLUMNS), f"{tmp_path}/out")
    ).collect()
    revisits = {3: 9, None: 9, 1: 9, 30: 31, 32: 33, 34: 35}
    assert_same_rows(
        [
            (
                row.page_id,
                row.record_type,
                row.refers_to,
                row.payload_bytes,
                row.payload_digest,
            )
            for row in records
        ],
        [
            (
                n,
                "revisit" if n in revisits else "response",
                revisits.get(n),
                len(html.encode()),
                sha1(html),
            )
            for n, _, html in pages
        ],
    )
    record_ids = {row.page_id: row.record_id for row in records}
    assert all(
        row.refers_to_record == record_ids[row.refers_to]
        for row in records
        if row.payload is None
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    folder = write_archives(
        documents(spark, [(n, "u", f"<p>{n}") for n in range(5)], COLUMNS).coalesce(1)
    )
    [archive] = Path(folder.removeprefix("file:")).glob("part-*")
    content = archive.read_bytes()
    records = read_archives(spark, folder).orderBy("offset").collect()
    for record, end in zip(
        records, [*(row.offset for row in records[1:]), len(content)], strict=True
    ):
        decompressed = gzip.decompress(content[record.offset : end])
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            f"<p>{record.page_id}\r\n\r\n".encode()
        )


def test_large_record_is_one_gzip_member_and_uncommitted_attempts_are_ignored(
    spark, tmp_path
):
    folder = write_archives(
        documents(spark, [(1, "u", "x" * 17 * 2**20)], COLUMNS), f"{tmp_path}/out"
    )
    [archive], decompressor = Path(folder).glob("*.warc.gz"), zlib.decompressobj(
        16 + zlib.MAX_WBITS
    )
    assert (
        len(decompressor.decompress(archive.read_bytes())) > 17 * 2**20
        and decompressor.eof
        and not decompressor.unused_data
    )
    Path(folder, "_attempts", "part-lost.warc.gz").write_bytes(
        archive.read_bytes()[:100]
    )
    assert read_archives(spark, folder, with_payload=False).count() == 1


def test_non_streaming_write_produces_one_gzip_member_per_record(spark, tmp_path):
    sizes = [0, 10, 17 * 2**20, 33 * 2**20]
    pages = documents(spark, [(size,) for size in sizes], "page_id int")
    pages = pages.selectExpr("page_id", "'u' AS url", "repeat('x', page_id) AS html")
    folder = write_archives(pages, f"{tmp_path}/out", stream=False)
    members = []
    for remaining in map(Path.read_bytes, Path(folder).glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append((decompressor.decompress(remaining)[:8], decompressor.eof))
            remaining = decompressor.unused_data
    assert members == [(b"WARC/1.1", True)] * len(sizes)
    assert_same_rows(
        read_archives(spark, folder, with_payload=False).select("payload_bytes"),
        zip(sizes),
    )
    assert read_archives(
        spark, write_archives(pages.filter("page_id < 0"), stream=False)
    ).isEmpty()


def test_rejects_string_ids_and_existing_output_folder(spark, tmp_path):
    with pytest.raises(TypeError, match="page_id"):
        write_archives(
            documents(spark, [("p1", "u", "")], COLUMNS.replace("long", "string"))
        )
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, [], COLUMNS), str(tmp_path))


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=50) | st.integers(0, 40_000).map(random.Random(0).randbytes),
        max_size=5,
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 1) for block in blocks
    )
    assert [record.payload for record in read_records(io.BytesIO(archive))] == blocks


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    raw_record = f"WARC/1.0\r\nwarc-block-digest:\r\n sha256:{digest}\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n".encode()
    assert [
        record.payload
        for record in read_records(io.BytesIO(gzip.compress(raw_record * 2)))
    ] == [b"hi"] * 2


VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"payload", 6)
# Deliberately corrupted synthetic records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "ends inside": VALID_RECORD[:-3],
    "data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
    "header check": b"not gzip at all",
    "block does not have": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"payload", b"PAYLOAD")
    ),
    "payload does not have": encode_record(
        {"WARC-Payload-Digest": labelled_digest(b"other")}, b"payload", 6
    ),
    "shorter than": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"Length: 7", b"Length: 70")
    ),
    "does not end where": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"Length: 7", b"Length: 6")
    ),
    "not a WARC header": gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"),
    "header does not end": gzip.compress(b"WARC/1.1\r\n"),
}


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_corruption_error_includes_byte_offset(fault):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(VALID_RECORD)}: .*{fault}"
    ):
        list(read_records(io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[fault])))


def test_empty_input_produces_no_records(spark):
    assert read_archives(spark, write_archives(documents(spark, [], COLUMNS))).isEmpty()


def test_report_matches_sql(spark, sample):
    assert_matches_corpus_sql(
        reports.archived_pages(spark, sample), sample, reports_sql.ARCHIVED_PAGES
    )
