"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
DEFAULT_TARGET_URI = "about:blank"

_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


def record_id(name: str) -> str:
    """Derive a deterministic record ID from a name, so rewriting a record preserves its ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header."""
    return quote(url, _URI_SAFE_CHARS) if url else DEFAULT_TARGET_URI


def member(headers: dict[str, object], block: bytes) -> bytes:
    """Gzip one record, adding its content length and block digest and omitting null headers."""
    headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([VERSION_LINE, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS)


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP response status line and headers for an HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its headers, keyed by lowercase name, and its payload."""
    raw_headers, _, payload = block.partition(_BLANK_LINE)
    return _parse_headers(raw_headers.split(b"\r\n")[1:]), payload


def labelled_digest(content: bytes) -> str:
    """Return the SHA-256 digest in WARC header format, ``sha256:<hex>``."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. Raise on corrupt records."""
    while first_line := stream.readline():
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        if first_line != VERSION_LINE or "content-length" not in headers:
            raise ValueError("Found no WARC record where one should start")
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or labelled_digest(block) != headers["warc-block-digest"]
        ):
            raise ValueError(
                f"Record {headers['warc-record-id']} is cut off or altered"
            )
        yield headers, block


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}
