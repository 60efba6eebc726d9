"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from contextlib import suppress
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import (
    PAGES_SCHEMA,
    to_multiset,
    write_data_dir,
    table,
    with_clashing_columns,
)
from tillproof.llm import queries, warc, warc_records
from tillproof.llm.warc_records import (
    READ_BYTES,
    build_gzip_member,
    read_records,
    format_sha1_digest,
)


def member(block: bytes, **headers: str) -> bytes:
    return build_gzip_member({"WARC-Type": "resource", **headers}, block, level=1)


def replace_in_record(record: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(record).replace(old, new))


def read(*members: bytes) -> list:
    return list(read_records(io.BytesIO(b"".join(members))))


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@given(
    st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"))
)
def test_arbitrary_blocks_round_trip_with_correct_offsets(blocks):
    members = [member(block) for block in blocks]
    records = read(*members)
    assert [(r.payload, r.error) for r in records] == [
        (block, None) for block in blocks
    ]
    assert [r.offset for r in records] == [
        sum(map(len, members[:n])) for n in range(len(blocks))
    ]


def test_reads_record_larger_than_read_buffer():
    blocks = [b"a", random.Random(0).randbytes(5 * READ_BYTES), b"z"]
    assert [record.payload for record in read(*map(member, blocks))] == blocks


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (replace_in_record(member(b"hello"), b"hello", b"jello"), "wrong block digest"),
        (
            replace_in_record(member(b"hello"), b"Length: 5", b"Length: 4"),
            "wrong content length",
        ),
        (
            replace_in_record(member(b"hello"), b"Length: 5", b"Length: x"),
            "wrong content length",
        ),
        (
            member(b"hello", **{"WARC-Payload-Digest": format_sha1_digest(b"")}),
            "wrong payload digest",
        ),
        (
            member(b"hello", **{"WARC-Payload-Digest": "crc:1"}),
            "unknown payload digest algorithm",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (member(b"hello")[:-20], "damaged gzip member"),
        (member(b"hello")[:-8] + bytes(8), "damaged gzip member"),
        (b"\x1f\x8b\x08 noise" * READ_BYTES, "damaged gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_is_reported_once_and_later_records_are_read(damaged, error):
    records = read(member(b"first"), damaged, member(b"last"))
    actual = [(r.payload_bytes, r.payload, r.error) for r in records]
    assert actual == [(5, b"first", None), (None, None, error), (4, b"last", None)]


@given(st.binary(), st.integers(1, 9), st.integers(1, 9))
def test_parsing_is_independent_of_chunk_boundaries(payload, chunk_bytes, read_bytes):
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": format_sha1_digest(payload),
    }
    response = member(b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload, **headers)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_records, "PIECE_BYTES", chunk_bytes)
        patch.setattr(warc_records, "READ_BYTES", read_bytes)
        records = read(response, response)
    expected = [(0, payload, None), (len(response), payload, None)]
    assert [(r.offset, r.payload, r.error) for r in records] == expected


@pytest.mark.parametrize(
    ("head", "with_payloads", "outcome"),
    [
        (
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (200 << 20),
            False,
            (200 << 20, None),
        ),
        (
            b"WARC/1.1\r\nContent-Length: 5\r\n\r\n",
            True,
            (None, "wrong content length"),
        ),
        (b"WARC/1.1\r\nEndless: ", True, (None, "not a WARC record")),
    ],
    ids=["huge record", "overlong member", "endless header"],
)
def test_decompression_bomb_uses_bounded_memory(head, with_payloads, outcome):
    compressor = zlib.compressobj(1, wbits=31)
    compressed = b"".join(
        map(compressor.compress, [head, *[bytes(1 << 20)] * 200, b"\r\n\r\n"])
    )
    archive = io.BytesIO(compressed + compressor.flush() + member(b"last"))
    tracemalloc.start()
    try:
        records = list(read_records(archive, with_payloads))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(r.payload_bytes, r.error) for r in records] == [outcome, (4, None)]
    assert peak_bytes < 50 << 20


def test_truncated_archive_reports_error():
    assert [r.error for r in read(member(b"a"), member(b"b")[:-1])] == [
        None,
        "damaged gzip member",
    ]


def test_accepts_header_variants_from_other_writers():
    hex_digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest:SHA-256:{hex_digest}\r\nNote: a\r\n b\r\ncontent-length: 2"
    (record,) = read(gzip.compress(header.encode() + b"\r\n\r\nhi\r\n\r\n"))
    assert (record.payload, record.error, record.headers["note"]) == (
        b"hi",
        None,
        "a b",
    )


def test_duplicate_payloads_become_revisits_of_smallest_page_id(
    spark, tmp_path, scattered
):
    long_html = "<p>é\r\n\r\n</p>" * 200_000
    rows = [
        (7, "http://a.test/7", "same"),
        (3, "http://a.test/ü b\r\nWARC-Type: revisit", "same"),
        (None, None, "same"),
        (1, None, None),
        (2, "http://a.test/2", ""),
        (4, "http://a.test/4", long_html),
        (4, "http://a.test/4", long_html),
        (5, "", long_html),
        (None, "http://a.test/", "alone"),
    ]
    data_dir = write_data_dir(
        tmp_path, pages=with_clashing_columns(table(spark, PAGES_SCHEMA, rows))
    )
    size = len(long_html.encode())
    assert to_multiset(queries.archived_pages(spark, data_dir)) == to_multiset(
        [
            (7, 4, digest("same"), "revisit", 3, None),
            (3, 4, digest("same"), "response", None, None),
            (None, 4, digest("same"), "revisit", 3, None),
            (1, 0, digest(""), "response", None, None),
            (2, 0, digest(""), "revisit", 1, None),
            (4, size, digest(long_html), "response", None, None),
            (4, size, digest(long_html), "response", None, None),
            (5, size, digest(long_html), "revisit", 4, None),
            (None, 5, digest("alone"), "response", None, None),
        ]
    )


@pytest.mark.parametrize("with_content", [False, True])
def test_sample_pages_round_trip(spark, medium_data, tmp_path, with_content):
    pages = spark.read.parquet(f"{medium_data}/pages.parquet")
    pages = pages.union(pages.selectExpr("page_id + 1000000", "url", "html"))
    archive_dir = tmp_path / "crawl #1 é"
    assert (
        sum(
            row.records
            for row in warc.write_archives(pages, str(archive_dir)).collect()
        )
        == 500
    )
    records = warc.read_archives(
        warc.list_archives(spark, str(archive_dir), with_content)
    )
    restored = warc.resolve_revisits(records).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert to_multiset(restored) == to_multiset(pages)
    for archive in archive_dir.iterdir():
        first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC-Record-ID") == 1
        )


def test_small_payloads_are_not_deduplicated(spark, output):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, None, html) for n, html in enumerate(["a", "a", "ab", "ab"])],
    )
    records = warc.read_archives(
        warc.write_archives(pages, output, min_revisit_bytes=2)
    )
    record_types = [record.record_type for record in records.sort("page_id").collect()]
    assert record_types == ["response", "response", "response", "revisit"]
    (orphan,) = warc.resolve_revisits(records.filter("page_id = 3")).collect()
    assert (orphan.error, orphan.payload, orphan.refers_to) == (
        "response not found",
        None,
        None,
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, output)


def test_failed_or_retried_task_leaves_one_complete_archive(
    spark, tmp_path, monkeypatch
):
    def generate_batches(should_fail: bool):
        yield pa.record_batch(
            {"page_id": [1], "url": ["u"], "payload": [b"a"], "original": [None]}
        )
        if should_fail:
            raise ConnectionError("lost by the test")

    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    for should_fail in (True, False, False, True):
        with suppress(ConnectionError):
            list(
                warc._write_archive(
                    generate_batches(should_fail),
                    tmp_path.as_uri(),
                    warc.UNKNOWN_DATE,
                    1,
                )
            )
    records = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert to_multiset(records.select("page_id", "payload", "error")) == to_multiset(
        [(1, b"a", None)]
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, pages=table(spark, PAGES_SCHEMA, []))
    assert queries.archived_pages(spark, data_dir).collect() == []
