"""Convert between WARC records and DataFrame rows."""

import io
from collections.abc import Mapping
from http.client import responses
from typing import Any

from tidemart.llm.warc.records import serialize_headers, read_headers, serialize_record

SCHEMA = """
    record_type string, record_id string, date string, target_uri string, content_type string,
    content_length long, payload_digest string, refers_to string, headers map<string, string>,
    file string, offset long, http_status int, http_headers map<string, string>, payload binary
"""
# Columns parsed from the content block, and record metadata columns not tied to a single header.
BLOCK_COLUMNS = ("http_status", "http_headers", "payload")
RECORD_COLUMNS = ("headers", "file", "offset")
# Other columns map to headers by name (`refers_to` to `WARC-Refers-To`), with these exceptions.
IRREGULAR_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
REQUIRED_COLUMNS = ("record_type", "record_id", "date")
HTTP_MESSAGE = "application/http"


def is_header(column: str) -> bool:
    return column not in BLOCK_COLUMNS + RECORD_COLUMNS


def header_name(column: str) -> str:
    return IRREGULAR_HEADERS.get(column) or f"WARC-{column.replace('_', '-').title()}"


def parse_block_columns(content_type: str, block: bytes) -> dict[str, Any]:
    """Parse an HTTP block into status, headers and raw body. Other blocks become the payload."""
    if not content_type.startswith(HTTP_MESSAGE):
        return {"http_status": None, "http_headers": None, "payload": block}
    stream = io.BytesIO(block)
    status = b"".join(stream.readline().split()[1:2])
    return {
        "http_status": int(status) if len(status) == 3 and status.isdigit() else None,
        "http_headers": read_headers(stream),
        "payload": stream.read(),
    }


def serialize_row(row: Mapping[str, Any]) -> bytes:
    """Serialize a row to WARC, wrapping the payload in an HTTP response if `http_status` is set."""
    if missing := [column for column in REQUIRED_COLUMNS if row.get(column) is None]:
        raise ValueError(f"A WARC record needs {', '.join(missing)}")
    block = row.get("payload") or b""
    if status := row.get("http_status"):
        status_line = f"HTTP/1.1 {status} {responses.get(status, '')}".encode()
        block = (
            serialize_headers(status_line, dict(row.get("http_headers") or ())) + block
        )

    column_headers = {
        header_name(c): v for c, v in row.items() if is_header(c) and v is not None
    }
    reserved_names = {name.lower() for name in (*column_headers, "Content-Length")}
    extra_headers = {
        k: v for k, v in row.get("headers") or () if k.lower() not in reserved_names
    }
    return serialize_record(column_headers | extra_headers, block)
