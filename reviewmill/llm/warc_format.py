"""WARC 1.1 (ISO 28500) serialization: encode each record as a gzip member, and read and verify records sequentially."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A verified record with the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of `content` in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a labelled base32 or hexadecimal digest into its algorithm name and raw bytes."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header block with its terminating blank line. Headers whose value is None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the length and digest of `block` to its headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_header_block("WARC/1.1", {**headers, **block_headers})
        + block
        + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


class _GzipMemberReader:
    """A sequential reader that decompresses the gzip members of a stream on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._consumed = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    def _has_input(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._consumed += len(self._pending)
        return bool(self._pending)

    def _inflate_more(self) -> bool:
        """Decompress the next chunk of the current member. Return False if the member has ended."""
        if self._inflater.eof:
            return False
        had_input = self._has_input()
        chunk = self._inflater.decompress(self._pending, _INFLATE_BYTES)
        if not (had_input or chunk or self._inflater.eof):
            raise CorruptArchiveError("the file ends inside a gzip member")
        self._pending = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._inflated += chunk
        return True

    def start_next(self) -> int | None:
        """Advance to the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._consumed - len(self._pending) if self._has_input() else None

    def holds(self, size: int) -> bool:
        """Return whether the current member has at least `size` bytes left."""
        while len(self._inflated) < size:
            if not self._inflate_more():
                return False
        return True

    def take(self, size: int) -> bytes:
        """Read the next `size` bytes of the current member."""
        if not self.holds(size):
            raise CorruptArchiveError("the record is shorter than its Content-Length")
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def take_header(self) -> bytes:
        """Read up to and including the next blank line."""
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate_more():
                raise CorruptArchiveError("the record's header does not end")
        return self.take(end + len(_BLANK_LINE))


def _parse_headers(block: bytes) -> dict[str, str]:
    unfolded = (
        block.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(
    content: bytes, declared_digest: str | None, description: str
) -> None:
    if declared_digest is not None:
        algorithm, digest = parse_digest(declared_digest)
        if hashlib.new(algorithm, content).digest() != digest:
            raise CorruptArchiveError(
                f"the {description} does not have its stated digest"
            )


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    header = reader.take_header()
    headers = _parse_headers(header)
    if (
        not header.startswith(b"WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise CorruptArchiveError("not a WARC header with a Content-Length")
    block = reader.take(int(headers["content-length"]))
    if reader.take(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    _verify_digest(block, headers.get("warc-block-digest"), "block")

    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # Revisit and truncated records do not contain the full payload, so its declared digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(payload, headers.get("warc-payload-digest"), "payload")
    return Record(offset, headers, _parse_headers(http_header), payload)


def read_records(stream: BinaryIO, name: str = "archive") -> Iterator[Record]:
    """Stream the records of a compressed archive in order, one at a time. Raise `CorruptArchiveError` on bad data."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.start_next()) is not None:
        try:
            while reader.holds(1):
                yield _read_record(reader, offset)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"{name}, member at byte {offset}: {error}"
            ) from error
