"""Serialize and parse individual WARC records."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNKNOWN_URI = "about:blank"
_INVALID_URI_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def capture_record(capture: Mapping) -> bytes:
    """Serialize a capture as a response, or as a revisit (no payload) if it has an `original`."""
    digest = base64.b32encode(bytes.fromhex(capture["digest"])).decode()
    fields = {
        "WARC-Type": REVISIT if capture["original"] else RESPONSE,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Capture-ID": capture["capture_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := capture["original"]:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
        return _serialize_record(fields, capture["http_headers"])
    return _serialize_record(fields, capture["http_headers"] + capture["payload"])


def build_warcinfo_record(record_id: str, date: str, file_name: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: moodtide\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode("latin-1").lower()] = value.strip().decode(
                "utf-8", "replace"
            )
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        if fields["warc-type"] in (RESPONSE, REVISIT):
            yield _parse_capture(fields, block)


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict:
    payload_offset = 0
    if block.startswith(b"HTTP/"):
        separator = _BLANK_LINE.search(block)
        payload_offset = separator.end() if separator else len(block)
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "capture_id": int(fields["capture-id"]) if "capture-id" in fields else None,
        "url": None if url == _UNKNOWN_URI else url,
        "date": fields["warc-date"],
        "http_headers": block[:payload_offset],
        "payload": block[payload_offset:] if fields["warc-type"] == RESPONSE else None,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _escape_uri(url: str | None) -> str:
    return (
        _INVALID_URI_CHARACTERS.sub(lambda match: quote(match[0]), url)
        if url
        else _UNKNOWN_URI
    )
