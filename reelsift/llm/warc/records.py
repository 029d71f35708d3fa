"""Read and write WARC records: a version line, header fields, a blank line and a content block."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

END_OF_RECORD = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 2**20
_READ_BYTES = 2**20
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class CorruptRecordError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, setting Content-Length from the block size."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + END_OF_RECORD
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its parsed header fields and remaining bytes."""
    header, *body = _EMPTY_LINE.split(data, maxsplit=1)
    return parse_header_fields(header), b"".join(body)


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's raw header, or return empty bytes at EOF."""
    line = stream.readline(MAX_HEADER_BYTES)
    while line.isspace():
        line = stream.readline(MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise CorruptRecordError(f"Expected a WARC version, but found {line[:20]!r}.")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptRecordError("The head of a record does not end.")
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in bounded chunks, using the Content-Length in `fields`."""
    content_length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        raise CorruptRecordError("A record has no valid Content-Length.")
    remaining = int(content_length)
    while remaining:
        chunk = stream.read(min(remaining, _READ_BYTES))
        if not chunk:
            raise CorruptRecordError("The archive ends inside a record.")
        remaining -= len(chunk)
        yield chunk
