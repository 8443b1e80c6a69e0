"""Streaming reader for a single gzipped WARC archive. Keeps at most one batch of records in memory."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

_READ_BYTES = 64 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_LENGTH = re.compile("[0-9]{1,20}")
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


def read_record_batches(
    stream: BinaryIO, name: str, strict: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield an archive's records as ``RECORD_SCHEMA`` batches.

    A corrupt record raises an error if ``strict`` is true; otherwise the error is reported in ``fault``.
    """
    rows, buffered_bytes = [], 0
    for offset, member in _iter_gzip_members(stream):
        try:
            record = _parse_record(member)
        except CorruptRecordError as error:
            if strict:
                raise CorruptRecordError(f"{name} at byte {offset}: {error}") from None
            record = {"fault": str(error)}
        rows.append({"file": name, "offset": offset, **record})
        buffered_bytes += len(member or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and content of each gzip member.

    A corrupt byte range, up to the next valid member, is yielded once with ``None`` as its content.
    """
    offset, buffer, prev_valid = 0, b"", True
    while buffer := buffer or stream.read(_READ_BYTES):
        content, consumed, buffer = _decompress_member(buffer, stream)
        if prev_valid or content is not None:
            yield offset, content
        offset = offset + consumed
        prev_valid = content is not None


def _decompress_member(
    buffer: bytes, stream: BinaryIO
) -> tuple[bytes | None, int, bytes]:
    """Decompress the member at the start of ``buffer`` and return (content, consumed byte count, leftover bytes)."""
    inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
    inputs = []
    parts = []
    with suppress(zlib.error):
        while buffer:
            inputs.append(buffer)
            parts.append(inflater.decompress(buffer))
            if inflater.eof:
                return (
                    b"".join(parts),
                    sum(map(len, inputs)) - len(inflater.unused_data),
                    inflater.unused_data,
                )
            buffer = stream.read(_READ_BYTES)
    # The inflater may have consumed valid members before detecting the corruption, so rescan all of its input.
    return None, *_skip_to_signature(b"".join(inputs), stream)


def _skip_to_signature(corrupt_data: bytes, stream: BinaryIO) -> tuple[int, bytes]:
    """Scan to the next gzip signature and return the skipped byte count and the bytes buffered from there on."""
    skipped, buffer = 1, corrupt_data[1:]
    while (pos := buffer.find(_GZIP_SIGNATURE)) < 0:
        if not (chunk := stream.read(_READ_BYTES)):
            return skipped + len(buffer), b""
        tail = buffer[1 - len(_GZIP_SIGNATURE) :]
        skipped = skipped + len(buffer) - len(tail)
        buffer = tail + chunk
    return skipped + pos, buffer[pos:]


def _parse_record(member: bytes | None) -> dict:
    if member is None:
        raise CorruptRecordError("the gzip member is broken or cut off")
    headers, rest = _split_headers_and_body(member)
    length = headers.get("content-length", "")
    if not member.startswith(b"WARC/1.") or not _LENGTH.fullmatch(length):
        raise CorruptRecordError("there is no WARC header with a length")
    block = rest[: int(length)]
    trailer = rest[int(length) :]
    if trailer != _BLANK_LINE:
        raise CorruptRecordError("the record does not end where its length says")
    _verify_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, body = _split_headers_and_body(block) if is_http else ({}, block)
    payload = (
        _decode_chunked_body(body)
        if http_headers.get("transfer-encoding", "").lower() == "chunked"
        else body
    )
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        # The spec defines the digest over the decoded payload, but many crawlers hash the raw chunked body.
        _verify_digest(headers, "warc-payload-digest", payload, body)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers and body, skipping the first line. A repeated header keeps its last value."""
    header_block, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if it is truncated or the crawler already decoded it."""
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, pos):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        pos = end + 2
    return body


def _verify_digest(headers: dict[str, str], field: str, *candidates: bytes) -> None:
    """Verify that the hex or Base32 digest in ``field``, if present, matches one of the candidate contents."""
    if field not in headers:
        return
    algorithm, _, expected = (
        headers[field].lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGESTS:
        raise CorruptRecordError(f"{field} uses the unknown algorithm {algorithm}")
    for content in candidates:
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            return
    raise CorruptRecordError(f"{field} does not match")
