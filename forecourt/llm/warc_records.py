"""Serialization and parsing of WARC 1.1 records and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
from datetime import datetime
from typing import Any
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC revisit profile, the gzip magic number and the header block terminator.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header or an index line."""
    return quote(url or "about:blank", safe=string.punctuation)


def format_record(page: dict[str, Any], captured_at: datetime) -> bytes:
    """Serialize a page as a gzipped record: a revisit (no payload) if it has a ``response_id``, else a response."""
    payload = page["payload"]
    is_revisit = page["response_id"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": page["response_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def parse_record(data: bytes) -> dict[str, Any]:
    """Parse one plain or gzipped record. Raise :class:`ValueError` on truncation or a payload digest mismatch."""
    header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The index points at something that is no WARC record")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    record_id = fields["warc-record-id"]
    record_type = fields["warc-type"]
    length = int(fields["content-length"])
    if len(body) < length:
        raise ValueError(f"The WARC record {record_id} is cut short")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if record_type != REVISIT:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        expected_digest = digest
        digest = payload_digest(payload)
        if algorithm == "sha1" and expected_digest not in (
            digest,
            base64.b32decode(digest).hex(),
        ):
            raise ValueError(
                f"The payload of the WARC record {record_id} does not have its digest"
            )
    page_id = fields.get("warc-page-id", "")
    return {
        "record_id": record_id,
        "record_type": record_type,
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "response_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def format_index_line(
    url: str | None, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line: a SURT key (host reversed so a site's URLs sort together), timestamp and record location."""
    uri = target_uri(url)
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    location = {"url": uri, "filename": filename, "offset": offset, "length": length}
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(location)}\n"


def parse_index_line(line: bytes) -> dict[str, Any]:
    """Parse the JSON block of a CDXJ line."""
    return json.loads(line.split(b" ", 2)[2])
