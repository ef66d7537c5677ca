"""Encode and decode WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_LEVEL = 1

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so readers can seek to any record."""
    header_lines = "".join([f"{name}: {value}\r\n" for name, value in headers.items()])
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    # Most records are small, and setting up full-size zlib tables would take longer than compressing the record.
    window_bits = min(max(len(record).bit_length(), 10), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        GZIP_LEVEL, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def _parse_headers(text: str) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. Values of a repeated header are joined with a space."""
    version, *lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.lower()
        headers[name] = (
            f"{headers[name]} {value.strip()}" if name in headers else value.strip()
        )
    return headers


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream. Invalid framing raises ``ValueError``."""
    buffer, start = b"", 0
    while True:
        while (header_end := buffer.find(_BLANK_LINE, start)) < 0:
            chunk = stream.read(_READ_BYTES)
            if not chunk and not buffer[start:].strip():
                return
            if not chunk or len(buffer) - start > _MAX_HEADER_BYTES:
                raise ValueError("a record's header does not end")
            buffer, start = buffer[start:] + chunk, 0

        text = buffer[start:header_end].decode(errors="replace").lstrip()
        start = header_end + len(_BLANK_LINE)
        if not text:
            continue
        headers = _parse_headers(text)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        length = int(headers["content-length"]) + len(_BLANK_LINE)
        if start + length > len(buffer):
            buffer = buffer[start:] + stream.read(start + length - len(buffer))
            start = 0
        block_end = start + length - len(_BLANK_LINE)
        if not buffer.startswith(_BLANK_LINE, block_end):
            raise ValueError("a record does not end where its Content-Length says")
        yield headers, buffer[start:block_end]
        start += length


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and raw body."""
    head, _, body = block.partition(_BLANK_LINE)
    return head.decode("latin-1"), body
