"""Serialize and parse WARC 1.1 records and their CDXJ index lines."""

import json
import re
import uuid
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from backthen.llm.zip_directory import ArchiveError

GZIP_WBITS = zlib.MAX_WBITS | 16

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Metadata for an archived page. `digest` is the hex SHA-256 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def uri(self) -> str:
        """The URL escaped for use in a header, or `about:blank` if it is missing."""
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url} {self.digest}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record."""

    record_id: str | None
    record_type: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to_record: str | None
    payload: bytes


def format_record(capture: Capture, content: bytes | Capture, date: datetime) -> bytes:
    """Serialize a record as a gzip member: a response for a payload, a revisit for a `Capture`."""
    is_revisit = isinstance(content, Capture)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = (
        b"\r\n"
        if is_revisit
        else b"Content-Length: %d\r\n\r\n%b" % (len(content), content)
    )
    block = http_header + body
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = content.record_id
        fields["WARC-Refers-To-Target-URI"] = content.uri
        fields["WARC-Refers-To-Date"] = fields["WARC-Date"]
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, GZIP_WBITS
    )


def format_index_line(capture: Capture, date: datetime, **location: str | int) -> str:
    """Format the capture's CDXJ line, using a SURT-style sort key (reversed host labels)."""
    host, path = _URL_PARTS.match(capture.uri.lower()).groups()
    json_block = json.dumps({"url": capture.uri, **location})
    return f"{','.join(reversed(host.split('.')))}){path or '/'} {date:%Y%m%d%H%M%S} {json_block}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON block of a CDXJ line. Return `None` for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[2])


def parse_record(stored: bytes) -> Record:
    """Parse a plain or gzipped record. The payload excludes HTTP headers and is not decoded."""
    content = (
        zlib.decompress(stored, GZIP_WBITS)
        if stored.startswith(b"\x1f\x8b")
        else stored
    )
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ArchiveError("an index entry doesn't lead to a whole WARC record")
    payload = body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    page_id = fields.get("warc-page-id", "")
    return Record(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-refers-to"),
        payload,
    )
