"""Write pages as WARC 1.1 archives with revisit records, and read archives with corruption recovery.

Reads and writes use Spark's built-in file sources, so they work on any file system and task retries do not produce
duplicate output.
"""

import gzip
import logging
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsight.llm.frames import BLOCK_BYTES, split_batches, map_batches
from fundsight.llm.warc_salvage import (
    MAX_RECORD_BYTES,
    CorruptRange,
    digest,
    recover_records,
)
from fundsight.operators.dedup import deduplicate
from fundsight.operators.joins import Lookup
from fundsight.session import run_concurrently
from fundsight.sources import files

log = logging.getLogger(__name__)

FILE_BYTES = 16 * 1024 * 1024

_COMPRESSION_LEVEL = 3
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark's text writer appends a separator to each row. A gzip member ends with its uncompressed size, whose last byte
# is zero below 16 MB, so that byte is stripped and the separator restores it. Larger members get an empty member
# appended so that they also end in zero.
_LAST_BYTE = b"\0"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_ENTRY_SCHEMA = "file string, start long, end long, fields map<string, string>, payload binary, damage string"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to a new directory of ``.warc.gz`` files.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest page_id becomes a response record and the rest
    become revisit records. A null page_id sorts lowest, and rows tied for the largest are all written as responses.
    A null url is written as ``about:blank``.
    """
    spark = pages.sparkSession
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = Lookup(originals.drop("copies"), ["content"]).join_to(df, "left")
    members = map_batches(
        df,
        partial(_build_gzip_members, date=date, file_bytes=file_bytes),
        "segment int, member binary",
    )
    writer = members.selectExpr("segment", "string(member)").write.partitionBy(
        "segment"
    )
    writer.text(output_dir, compression="none", lineSep=_LAST_BYTE.decode())
    part_paths = [
        entry.path for entry in files.matching(spark, output_dir, "*/part-*.txt")
    ]
    run_concurrently(
        spark,
        lambda path: files.rename(spark, path, path.removesuffix(".txt") + ".warc.gz"),
        part_paths,
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all valid records and corrupt byte ranges from the archives under ``path``.

    Every row has a file and start/end byte offsets. Valid records have fields and payload; corrupt ranges name the
    failed check in ``damage``. Split the result with ``select_valid_records`` and ``select_corrupt_ranges``.

    Each task reads one file at a time, which must fit in memory and be under 2 GB. A file's decompressed size is
    unlimited, but a record that decompresses to more than ``max_record_bytes`` is reported as corrupt.
    """
    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA)))
    parse_entries = partial(
        _entries, row_type=row_type, max_record_bytes=max_record_bytes
    )
    return map_batches(archives.select("path", "content"), parse_entries, _ENTRY_SCHEMA)


def select_valid_records(entries: DataFrame) -> DataFrame:
    """Return valid records with their main header fields as columns.

    Revisit records report the size and digest of the original payload.
    """
    return entries.where("damage IS NULL").selectExpr(
        "try_cast(fields['page-id'] AS long) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "IF(record_type = 'revisit', try_cast(fields['payload-length'] AS long), length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "try_cast(fields['refers-to-page-id'] AS long) AS refers_to",
        "* EXCEPT (damage)",
    )


def select_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the quarantined byte ranges as (file, start, end, damage) rows."""
    return entries.where("damage IS NOT NULL").select("file", "start", "end", "damage")


def with_revisited_payloads(valid_records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload from the response it references, or with null if that response is missing.

    Expects the output of ``select_valid_records``.
    """
    revisits = valid_records.where("record_type = 'revisit'").withColumn(
        "record_id", F.col("fields")["warc-refers-to"]
    )
    non_revisits = valid_records.where("record_type != 'revisit'")
    payloads = non_revisits.select(
        F.col("fields")["warc-record-id"].alias("record_id"), "payload"
    )
    referenced = Lookup.of_keys(revisits, "record_id").join_to(payloads, "left_semi")
    deduped = deduplicate(referenced, ["record_id"], ["payload"])
    return non_revisits.unionByName(
        Lookup(deduped, ["record_id"])
        .join_to(revisits.drop("payload"), "left")
        .drop("record_id")
    )


def _build_gzip_members(
    batches: Iterable[pa.RecordBatch], date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in split_batches(batches, "payload"):
        segments, members = [], []
        for page in batch.to_pylist():
            member = gzip.compress(
                _serialise_record(date, **page), _COMPRESSION_LEVEL, mtime=0
            )
            segments.append(bytes_written // file_bytes)
            members.append(
                (member if member.endswith(_LAST_BYTE) else member + _EMPTY_MEMBER)[:-1]
            )
            bytes_written += len(member)
        yield pa.record_batch(
            {"segment": pa.array(segments, pa.int32()), "member": members}
        )


def _serialise_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id is not None and page_id != original_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, content),
            "Refers-To-Page-ID": original_id,
            "Payload-Length": len(payload),
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    """Build a deterministic record ID, so a revisit record can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_hash.hex()}').urn}>"


def _entries(
    batches: Iterable[pa.RecordBatch], row_type: pa.DataType, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, buffered_bytes = [], 0
            for entry in recover_records(content.as_py(), max_record_bytes):
                if isinstance(entry, CorruptRange):
                    log.warning(
                        "quarantined bytes %d to %d of %s: %s",
                        entry.start,
                        entry.end,
                        path,
                        entry.reason,
                    )
                    rows.append(
                        (path, entry.start, entry.end, None, None, entry.reason)
                    )
                else:
                    rows.append((path, *entry, None))
                    buffered_bytes += len(entry.payload) + sum(
                        map(len, entry.fields.values())
                    )
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
