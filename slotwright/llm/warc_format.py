"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from slotwright.errors import InputError

CRLF = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]),
        ]
    )


def extract_response_payload(block: bytes) -> bytes | None:
    """Return the HTTP body with any chunked transfer encoding removed, or None if the framing is malformed."""
    header_end = _END_OF_HEAD.search(block)
    if not header_end:
        return None
    if not _CHUNKED.search(block, 0, header_end.end()):
        return block[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(block, position):
        chunk_end = min(size_line.end() + int(size_line[1], 16), len(block) + 1)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(block, chunk_end)):
            break
        chunks.append(block[size_line.end() : chunk_end])
        position = terminator.end()
    return None


def serialise(
    headers: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _serialise_record(headers, block)
        return
    yield _serialise_record(
        {**headers, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    origin_id = headers["WARC-Record-ID"]
    for number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialise_record(continuation, block[start : start + segment_bytes])


def parse(stream: BinaryIO, source_name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase keys) and block, holding only one record in memory at a time."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise InputError(
                f"{source_name} has {line[:40]!r} where a WARC record should begin"
            )
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        unfolded = re.sub(
            r"\r?\n[ \t]+", " ", b"".join(header_lines).decode(errors="replace")
        )
        fields = (field.partition(":") for field in unfolded.split("\n"))
        headers = {key.lower(): value.strip() for key, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise InputError(
                f"{source_name} has a record that is cut short or has no length"
            )
        yield headers, block


def _serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            CRLF,
            CRLF,
        ]
    )
