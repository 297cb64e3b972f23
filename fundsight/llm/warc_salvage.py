"""Recover valid records from a WARC archive and report the corrupt byte ranges between them."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

MAX_RECORD_BYTES = 1024 * 1024 * 1024

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_KEPT_MEMBER_BYTES = 16 * 1024 * 1024
_READ_BYTES = 16 * 1024


class Record(NamedTuple):
    """A valid WARC record. For a compressed record, the byte range covers the enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]  # keyed by lowercase header name
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the reason for its first validation failure."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def recover_records(
    data: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's valid records and corrupt ranges in file order.

    The archive may be uncompressed or consist of gzip members containing whole records. After a validation failure,
    parsing resynchronises at the next gzip header or WARC version line that starts a valid member or record.
    A member's decompressed size is unlimited, but any record in it over ``max_record_bytes`` is reported as corrupt.
    """
    position, corrupt_range = 0, None
    while position < len(data):
        try:
            if data.startswith(_GZIP_MAGIC, position):
                entries, end = _read_member(data, position, max_record_bytes)
            else:
                record = _read_record(data, position)
                entries, end = [record], record.end
        except _CorruptRecordError as error:
            candidate = _RECORD_START_PATTERN.search(data, position + 1)
            end = candidate.start() if candidate else len(data)
            corrupt_range = (
                corrupt_range or CorruptRange(position, end, str(error))
            )._replace(end=end)
        else:
            if corrupt_range:
                yield corrupt_range
            yield from entries
            corrupt_range = None
        position = end
    if corrupt_range:
        yield corrupt_range


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Compute a digest in the WARC format ``<algorithm>:<base32 value>``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def _read_member(
    data: bytes, start: int, max_record_bytes: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Return a gzip member's entries and end offset.

    The checksum is in the trailer, so a member too large to buffer is decompressed twice: to validate, then to parse.
    """
    buffered_parts, end, size = [], start, 0
    for part, bytes_read in _decompress_member(data, start):
        end, size = end + bytes_read, size + len(part)
        if size <= _KEPT_MEMBER_BYTES:
            buffered_parts.append(part)
    parts = (
        iter(buffered_parts)
        if size <= _KEPT_MEMBER_BYTES
        else (part for part, _ in _decompress_member(data, start))
    )
    return (
        entry._replace(start=start, end=end)
        for entry in _recover_from_chunks(parts, size, max_record_bytes)
    ), end


def _decompress_member(data: bytes, position: int) -> Iterator[tuple[bytes, int]]:
    """Stream a gzip member as (decompressed chunk, compressed bytes consumed) pairs."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while not decompressor.eof:
        if position >= len(data):
            raise _CorruptRecordError("truncated gzip member")
        chunk = data[position : position + _READ_BYTES]
        try:
            part = decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position += len(chunk)
        yield part, len(chunk) - len(decompressor.unused_data)


def _recover_from_chunks(
    parts: Iterator[bytes], size: int, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield records and corrupt ranges from a chunked stream of ``size`` bytes, discarding bytes once consumed."""
    buffer, position, corrupt_range = bytearray(), 0, None

    def fill_buffer(n_bytes: int) -> None:
        while len(buffer) < min(n_bytes, size - position):
            buffer.extend(next(parts))

    while position < size:
        fill_buffer(_MAX_HEADER_BYTES)
        try:
            fields, block_start, block_end = _read_header(buffer, 0)
            length = block_end + len(_BLANK_LINE)
            if length > size - position:
                raise _CorruptRecordError("wrong content length")
            if length > max_record_bytes:
                raise _CorruptRecordError("oversized record")
            fill_buffer(length)
            record = Record(
                position,
                position + length,
                fields,
                _read_payload(buffer, fields, block_start, block_end),
            )
        except _CorruptRecordError as error:
            # A nested gzip member is payload data, so resynchronise only on WARC version lines.
            if candidate := _VERSION_LINE.search(buffer, 1):
                length = candidate.start()
            elif position + len(buffer) < size:
                length = (
                    len(buffer) - _VERSION_LINE_BYTES
                )  # a version line may span the chunk boundary
            else:
                length = len(buffer)
            corrupt_range = (
                corrupt_range or CorruptRange(position, position, str(error))
            )._replace(end=position + length)
        else:
            yield from [corrupt_range, record] if corrupt_range else [record]
            corrupt_range = None
        del buffer[:length]
        position += length
    if corrupt_range:
        yield corrupt_range


def _read_record(data: bytes, start: int) -> Record:
    fields, block_start, block_end = _read_header(data, start)
    return Record(
        start,
        block_end + len(_BLANK_LINE),
        fields,
        _read_payload(data, fields, block_start, block_end),
    )


def _read_header(
    data: bytes | bytearray, start: int
) -> tuple[dict[str, str], int, int]:
    """Return a record's header fields and the declared start and end offsets of its content block."""
    if not (version := _VERSION_LINE.match(data, start)):
        raise _CorruptRecordError("no version line")
    header_end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _CorruptRecordError("unterminated header")
    fields = _parse_header_fields(
        data[version.end() : header_end].decode(errors="replace")
    )
    block_start = header_end + len(_BLANK_LINE)
    return fields, block_start, block_start + int(fields["content-length"])


def _read_payload(
    data: bytes | bytearray, fields: dict[str, str], block_start: int, block_end: int
) -> bytes:
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")

    block = bytes(memoryview(data)[block_start:block_end])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong block digest")
    is_revisit_or_segment = (
        fields["warc-type"] == "revisit" or "warc-segment-number" in fields
    )
    if not is_revisit_or_segment and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        raise _CorruptRecordError("wrong payload digest")
    return payload


def _parse_header_fields(header: str) -> dict[str, str]:
    lines = [
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header).split("\r\n")
    ]
    names = [name.strip().lower() for name, _, _ in lines]
    # A truncated header merges with the next record's header, which duplicates the mandatory fields.
    if not all(colon for _, colon, _ in lines) or any(
        names.count(name) != 1 for name in _MANDATORY_FIELDS
    ):
        raise _CorruptRecordError("malformed header")
    fields = dict(
        zip(names, (value.strip(" \t") for _, _, value in lines), strict=True)
    )
    if not re.fullmatch(r"[0-9]{1,15}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check content against a base32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
