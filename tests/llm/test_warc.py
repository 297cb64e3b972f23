import base64
import gzip
import hashlib
import tracemalloc
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsight.llm import queries, warc, warc_salvage
from fundsight.llm.warc_salvage import CorruptRange, Record, digest, recover_records
from fundsight.sources.literals import literal_table
from tests.llm.corpus import assert_rows, generate_text, read

# The archives in this file are synthetic test data and are deliberately corrupted.
PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [generate_text(seed, 40).encode() for seed in range(6)]


def record(payload: bytes) -> bytes:
    headers = f"WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024\r\nContent-Length: {len(payload)}\r\n"
    return (
        f"WARC/1.0\r\n{headers}WARC-Block-Digest:\r\n {digest(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def recover_payloads(data: bytes) -> list[bytes | str]:
    return [
        entry.payload if isinstance(entry, Record) else entry.reason
        for entry in recover_records(data)
    ]


def test_archive_round_trip_matches_brute_force(spark, any_corpus):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read(any_corpus, "pages", "page_id", "html")
    ]
    ids_by_payload = defaultdict(list)
    for page_id, payload in pages:
        ids_by_payload[payload] += [page_id] * (page_id is not None)
    expected = []
    for page_id, payload in pages:
        original_id = max(ids_by_payload[payload], default=None)
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert_rows(queries.archive_round_trip(spark, any_corpus), expected)


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), st.binary(max_size=20))
def test_recovers_intact_records_after_corruption_at_any_offset(
    is_compressed, relative_offset, n_deleted, noise
):
    serialized_records = [
        gzip.compress(record(payload)) if is_compressed else record(payload)
        for payload in PAYLOADS
    ]
    data = b"".join(serialized_records)
    start = int(relative_offset * len(data))
    corrupted = data[:start] + noise + data[start + n_deleted :]
    entries = list(recover_records(corrupted))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(corrupted),
    ]
    intact_payloads = {
        payload
        for payload, serialized in zip(PAYLOADS, serialized_records)
        if serialized in corrupted
    }
    assert intact_payloads <= {
        entry.payload for entry in entries if isinstance(entry, Record)
    }
    assert not any(
        isinstance(a, CorruptRange) and isinstance(b, CorruptRange)
        for a, b in zip(entries, entries[1:])
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 9"), "wrong content length"),
        (record(b"abc")[:50], "malformed header"),
        (b"junk", "no version line"),
        (gzip.compress(record(b"abc"))[:-6], "corrupt gzip member"),
        (gzip.compress(record(b"abc").replace(b"abc", b"abd")), "wrong block digest"),
    ],
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    assert recover_payloads(record(b"first") + damaged + record(b"last")) == [
        b"first",
        reason,
        b"last",
    ]


def test_archive_nested_in_valid_payload_is_not_parsed():
    inner = record(b"inner") + gzip.compress(record(b"inner"))
    assert recover_payloads(
        record(inner) + gzip.compress(record(inner) + record(b"second"))
    ) == [inner, inner, b"second"]


def test_reads_gzip_member_over_one_gib_with_bounded_memory():
    payload, n_records = bytes(1 << 20), 1100
    serialized = record(payload)
    compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
    member = (
        b"".join(compressor.compress(serialized) for _ in range(n_records))
        + compressor.flush()
    )
    tracemalloc.start()
    try:
        valid_flags = [
            isinstance(entry, Record) and entry.payload == payload
            for entry in recover_records(b"junk" + member)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert valid_flags == [False] + [True] * n_records
    assert peak_bytes < 128 << 20


@pytest.mark.parametrize("read_bytes", [1, 7, 100])
def test_records_and_corrupt_ranges_can_span_gzip_read_chunks(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_salvage, "_READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_salvage, "_KEPT_MEMBER_BYTES", 0)
    monkeypatch.setattr(warc_salvage, "_MAX_HEADER_BYTES", 200)
    wrong_length_record = record(b"abc").replace(b"Length: 3", b"Length: 900")
    for n_junk in range(1, 450):
        content = (
            generate_text(0, 200).encode()[:n_junk]
            + record(b"first")
            + wrong_length_record
            + b"".join(map(record, PAYLOADS))
        )
        expected = [
            "no version line",
            b"first",
            "wrong content length",
            *PAYLOADS[:-1],
            "wrong content length",
        ]
        assert recover_payloads(gzip.compress(content[:-1])) == expected


def test_oversized_record_does_not_affect_other_records_in_gzip_member(spark, tmp_path):
    large_record = record(bytes(1000))
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(record(b"first") + large_record + record(b"last"))
    )
    for size_limit, expected_row in (
        (len(large_record), (1000, None)),
        (len(large_record) - 1, (None, "oversized record")),
    ):
        entries_df = warc.read_archives(
            spark, str(tmp_path), max_record_bytes=size_limit
        )
        assert_rows(
            entries_df.selectExpr("length(payload)", "damage"),
            [(5, None), expected_row, (4, None)],
        )


def test_writes_standard_gzip_and_reports_corruption_on_read(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", generate_text(n, 300)) for n in range(20)] + [
        (20, None, "x" * (17 << 20))
    ]
    pages_df = (
        literal_table(spark, rows, PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS segment")
        .coalesce(1)
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), file_bytes=5000)
    paths = sorted((tmp_path / "out").glob("*/*.warc.gz"))
    assert len(paths) > 3
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") for path in paths
    ) == len(rows)

    (tmp_path / "copy").mkdir()
    for index, path in enumerate(paths):
        (tmp_path / "copy" / f"{index}.warc.gz").write_bytes(
            path.read_bytes()[0 if index else 100 :]
        )
    entries_df = warc.read_archives(spark, str(tmp_path / "copy"))
    assert_rows(
        warc.select_valid_records(entries_df).select("page_id", "payload_bytes"),
        ((n, len(html)) for n, _, html in rows[1:]),
    )
    assert_rows(
        warc.select_corrupt_ranges(entries_df).select("start", "damage"),
        [(0, "no version line")],
    )


def test_revisit_records_respect_min_size_and_payloads_are_restored(spark, tmp_path):
    rows = [(1, "u", "long"), (2, "u", "long"), (3, "u", "ab"), (4, "u", "ab")]
    warc.write_archives(
        literal_table(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    restored_df = warc.with_revisited_payloads(
        warc.select_valid_records(warc.read_archives(spark, str(tmp_path / "out")))
    )
    expected = [(1, 2, "long"), (2, None, "long"), (3, None, "ab"), (4, None, "ab")]
    assert_rows(
        restored_df.selectExpr("page_id", "refers_to", "string(payload)"), expected
    )
