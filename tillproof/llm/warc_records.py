"""The WARC record format (ISO 28500), stored as one gzip member per record.

Records are decompressed, parsed and hashed in chunks. Verification uses little memory regardless of
the decompressed size, and a member that exceeds its declared length is never fully buffered.
"""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 14
PIECE_BYTES = 1 << 20
# Content with no blank line within this many bytes is reported as not being a WARC record.
MAX_HEAD_BYTES = 32 << 20
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A WARC record and its byte offset in the archive. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload_bytes: int | None = None
    payload: bytes | None = None
    error: str | None = None


class _InvalidRecordError(Exception):
    """Raised when a record is invalid, even though its gzip member may be intact."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build one compressed record, adding the block digest and length and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


def read_records(stream: BinaryIO, with_payloads: bool = True) -> Iterator[Record]:
    """Yield records from a seekable stream in order, buffering at most one payload at a time.

    Corrupt data never aborts the read. A byte range that cannot be decompressed yields one error
    record, and reading resumes at the next valid gzip member.
    """
    offset, pending, is_skipping = 0, b"", False
    while pending := pending or stream.read(READ_BYTES):
        try:
            record, pending = _read_member(stream, offset, pending, with_payloads)
        except zlib.error:
            if not is_skipping:
                yield Record(offset, {}, error="damaged gzip member")
            offset, pending, is_skipping = _seek_member(stream, offset + 1), b"", True
        else:
            yield record
            offset, is_skipping = stream.tell() - len(pending), False


def _read_member(
    stream: BinaryIO, offset: int, first_bytes: bytes, with_payload: bool
) -> tuple[Record, bytes]:
    """Read the gzip member starting with ``first_bytes``; return its record and any unused bytes."""
    decompressor = zlib.decompressobj(GZIP_WBITS)

    def decompress_chunks() -> Iterator[bytes]:
        yield decompressor.decompress(first_bytes, PIECE_BYTES)
        while not decompressor.eof:
            if not (
                compressed := decompressor.unconsumed_tail or stream.read(READ_BYTES)
            ):
                raise zlib.error("the archive ends inside a member")
            yield decompressor.decompress(compressed, PIECE_BYTES)

    content = decompress_chunks()
    record = _parse(offset, content, with_payload)
    # Parsing stops early on an invalid record, so drain the member to reach the next record.
    deque(content, maxlen=0)
    return record, decompressor.unused_data


def _seek_member(stream: BinaryIO, start: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the offset."""
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(READ_BYTES):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in buffer:
            stream.seek(stream.tell() - len(buffer) + buffer.index(GZIP_MAGIC))
            break
    return stream.tell()


def _parse(offset: int, content: Iterator[bytes], with_payload: bool) -> Record:
    headers, size, chunks = {}, 0, []
    try:
        headers, content = _parse_headers(content)
        payload = _verify_digest(
            _read_block(content, headers.get("content-length", "")), "block", headers
        )
        if headers.get("content-type", "").startswith("application/http"):
            payload = _skip_http_headers(payload)
        # A revisit's digest refers to a payload stored in another record.
        if headers.get("warc-type") != "revisit":
            payload = _verify_digest(payload, "payload", headers)
        for chunk in payload:
            size += len(chunk)
            if with_payload:
                chunks.append(chunk)
    except _InvalidRecordError as exc:
        return Record(offset, headers, error=str(exc))
    return Record(offset, headers, size, b"".join(chunks) if with_payload else None)


def _parse_headers(content: Iterator[bytes]) -> tuple[dict[str, str], Iterator[bytes]]:
    """Return the parsed headers and the content after their terminating blank line."""
    buffer = bytearray()
    for chunk in content:
        search_start = max(0, len(buffer) - len(BLANK_LINE))
        buffer += chunk
        if (end := buffer.find(BLANK_LINE, search_start)) >= 0 or len(
            buffer
        ) > MAX_HEAD_BYTES:
            break
    if end < 0 or not buffer.startswith(b"WARC/"):
        raise _InvalidRecordError("not a WARC record")
    unfolded = re.sub(r"\r\n[ \t]+", " ", buffer[:end].decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    return headers, chain([bytes(buffer[end + len(BLANK_LINE) :])], content)


def _read_block(content: Iterator[bytes], length: str) -> Iterator[bytes]:
    """Yield the first ``length`` bytes and check that the remainder is exactly ``BLANK_LINE``."""
    if not re.fullmatch("[0-9]{1,18}", length):
        raise _InvalidRecordError("wrong content length")
    remaining, trailer = int(length), b""
    for chunk in content:
        yield chunk[:remaining]
        trailer += chunk[remaining:]
        remaining = max(0, remaining - len(chunk))
        if len(trailer) > len(BLANK_LINE):
            break
    if trailer != BLANK_LINE:
        raise _InvalidRecordError("wrong content length")


def _skip_http_headers(chunks: Iterator[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer, separator, rest = (buffer[1 - len(BLANK_LINE) :] + chunk).partition(
            BLANK_LINE
        )
        if separator:
            yield rest
            yield from chunks


def _verify_digest(
    chunks: Iterator[bytes], part: str, headers: Mapping[str, str]
) -> Iterator[bytes]:
    """Yield the chunks unchanged, then verify them against the digest header, if present."""
    digest_header = headers.get(f"warc-{part}-digest", "")
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        yield from chunks
        if digest_header:
            raise _InvalidRecordError(f"unknown {part} digest algorithm")
        return
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
        yield chunk
    base32_digest = base64.b32encode(hasher.digest()).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (hasher.hexdigest(), base32_digest):
        raise _InvalidRecordError(f"wrong {part} digest")
