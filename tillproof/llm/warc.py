"""Write web pages to WARC archives and read them back, verifying every record.

Tasks stream the archives through Arrow's file systems, so an archive is never held in memory.
"""

import io
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillproof.llm.batches import DEFAULT_SLICE_SIZE
from tillproof.llm.warc_records import (
    BLANK_LINE,
    Record,
    build_gzip_member,
    read_records,
    format_sha1_digest,
)
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.filesystem import Folder
from tillproof.sources.scratch import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
FILE_BUFFER_BYTES = 4 << 20
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "original_record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into an empty ``folder``.

    Returns each archive's ``path`` and number of ``records``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the others as revisit records with no payload. Rows tied for that id, including
    duplicate rows, are all responses, and null ids sort last. Null html becomes an empty payload.
    A null url is omitted from the headers; whitespace and non-ASCII characters in a url are
    percent-encoded. Empty input produces no archives.

    Each task writes one archive to a hidden temporary file and then renames it, so executor loss
    leaves no partial archive and retries are idempotent.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    # Materialize first so Spark knows whether it can broadcast this side and avoid shuffling pages.
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1"),
        "originals",
    )
    records = splittable_join(hashed_pages, originals, "sha1", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original.page_id <=> page_id, NULL, original) AS original",
    )
    write_partition = partial(
        _write_archive, folder=target.uri(), date=date, level=compression_level
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, records bigint"), "archives"
    )


def list_archives(
    spark: SparkSession, folder: str, with_content: bool = False
) -> DataFrame:
    """Return the ``path`` of each ``.warc.gz`` file under ``folder``.

    For storage that only Spark can access, set ``with_content`` to have Spark load each file in full.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    return files.selectExpr(
        "_metadata.file_path AS path", *(["content"] if with_content else [])
    )


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the archives returned by ``list_archives`` or ``write_archives``, one row per record.

    Archives are read in parallel, each one sequentially. A record with invalid compression, length
    or digests has an ``error`` and no payload; subsequent records are still read. Payloads are
    verified even when they are not returned, in which case they are never fully buffered.
    """
    if "content" not in archives.columns:
        archives = archives.select("path").repartition(max(1, archives.count()))
    read_partition = partial(_read_archives, with_payloads=with_payloads)
    records = archives.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get the payload, size and page id (as ``refers_to``).

    Sets ``error`` on revisits whose response is missing, is corrupt or has a different digest.
    """
    records = materialize(records, "records")
    is_revisit = F.expr("record_type <=> 'revisit' AND error IS NULL")
    join_keys = ["original_record_id", "payload_digest"]
    responses = (
        records.where("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("original_record_id"), "payload_digest")
        .agg(
            F.expr(
                "min(struct(page_id AS refers_to, payload_bytes, payload)) AS response"
            )
        )
        .select(*join_keys, "response.*")
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload")
    resolved = splittable_join(revisits, responses, join_keys, "left").withColumn(
        "error", F.expr("IF(payload_bytes IS NULL, 'response not found', NULL)")
    )
    return union_by_name(records.where(~is_revisit), resolved)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    num_records = 0
    fs.create_dir(root)
    with fs.open_output_stream(temp_path, buffer_size=FILE_BUFFER_BYTES) as archive:
        for page in chain([first_page], pages):
            archive.write(_build_page_record(page, date, level))
            num_records += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [num_records]})


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = format_sha1_digest(payload)
    http_headers = HTTP_HEAD % len(payload) + BLANK_LINE
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return build_gzip_member(headers, http_headers + payload, level)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return build_gzip_member(headers | revisit_headers, http_headers, level)


def _record_id(page: dict, digest: str) -> str:
    name = repr((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and quote(page["url"], safe=string.punctuation)


def _read_archives(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    for archive in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        rows, buffered_bytes = [], 0
        with _open(archive) as stream:
            for record in read_records(stream, with_payloads):
                rows.append(_record_to_row(archive["path"], record))
                buffered_bytes += len(record.payload or b"") + len(archive["path"])
                buffered_bytes += sum(map(len, record.headers.values()))
                if buffered_bytes >= DEFAULT_SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open(archive: dict) -> io.BufferedIOBase:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    fs, path = _resolve_filesystem(archive["path"])
    return io.BufferedReader(fs.open_input_file(path), FILE_BUFFER_BYTES)


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    return {
        "path": path,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "original_record_id": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": record.payload_bytes,
        "payload": record.payload,
        "error": record.error,
    }
