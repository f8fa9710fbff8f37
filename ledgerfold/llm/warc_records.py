"""Build and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from urllib.parse import quote

GZIP_BITS = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")


def target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL for safe use in a header, or return a placeholder URN if it is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def build_record(
    page_id: int, uri: str, payload: bytes, original_page_id: int | None, date: str
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original_page_id`` has the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE + (payload if original_page_id is None else b"")
    headers = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original_page_id, date),
        }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    compressor = zlib.compressobj(3, wbits=GZIP_BITS)
    return (
        compressor.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped WARC record. The payload is the raw content after any HTTP headers."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, GZIP_BITS)
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("an index entry does not point to a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": (
            body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        ),
    }


def build_index_line(
    uri: str, date: str, filename: str, offset: int, length: int
) -> str:
    """Build a CDXJ line with a SURT-style key, so lines sort by reversed host, then path and timestamp."""
    url_match = _URL_PATTERN.match(uri.lower())
    sort_key = (
        f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
        if url_match
        else uri
    )
    entry = json.dumps(
        {"url": uri, "filename": filename, "offset": offset, "length": length}
    )
    return f"{sort_key} {re.sub('[^0-9]', '', date)} {entry}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse an entry's ``url``, ``filename``, ``offset`` and ``length``. Return None for blank or metadata lines."""
    if not line.strip() or line.startswith(b"!meta"):
        return None
    entry = json.loads(line.split(b" ", 2)[-1])
    byte_range = {"offset": int(entry["offset"]), "length": int(entry["length"])}
    return {
        "url": entry.get("url"),
        "filename": entry["filename"].rpartition("/")[2],
        **byte_range,
    }


def _record_id(page_id: int, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}@{date}').urn}>"
