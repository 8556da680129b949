"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"\r\ntransfer-encoding:[^\r\n]*\bchunked[ \t]*(\r\n|\Z)", re.IGNORECASE
)

# A single Spark value must be smaller than 2 GiB.
_BLOCK_LIMIT = 2**31


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 hash, the conventional WARC payload digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise MalformedRecordError("a record doesn't begin with its version")
        fields: dict[str, str] = {}
        name = ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = parse_int_field(fields, "content-length")
        if length is None or not 0 <= length < _BLOCK_LIMIT:
            raise MalformedRecordError("a record has no usable length")
        if len(block := stream.read(length)) < length:
            raise MalformedRecordError("a record is cut short")
        yield fields, block


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a signed 64-bit integer, or return None if it is missing."""
    if (value := fields.get(name)) is None:
        return None
    if not re.fullmatch(r"-?[0-9]{1,19}", value) or not -(2**63) <= int(value) < 2**63:
        raise MalformedRecordError(f"{name} is not a number")
    return int(value)


def http_head() -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )


def http_response(payload: bytes, chunk_size: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding."""
    chunks = [payload[i : i + chunk_size] for i in range(0, len(payload), chunk_size)]
    return http_head() + b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def http_payload(response: bytes) -> bytes:
    """Extract the response body, stripping any chunked framing, chunk extensions and trailers."""
    headers, separator, body = response.partition(b"\r\n\r\n")
    if not separator:
        raise MalformedRecordError("the HTTP header doesn't end")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while match := _CHUNK_HEAD.match(body, offset):
        size = int(match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[match.end() : offset - 2])
    raise MalformedRecordError("the chunked framing is broken")
