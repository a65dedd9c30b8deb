"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from tallyard.errors import InputError

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for a revisit whose payload is omitted because another record stores it.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)


def encode_record(capture: dict) -> bytes:
    """Serialize ``capture`` as a response record, or a revisit record if it has an ``original``."""
    original = capture["original"]
    block = capture["http_head"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture, capture["payload_digest"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Page-ID": str(capture["page_id"]),
        "WARC-Payload-Digest": capture["payload_digest"],
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, capture["payload_digest"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    header = "".join(
        f"{name}: {_escape_header_value(value)}\r\n" for name, value in fields.items()
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def decode_records(archive: bytes, archive_name: str) -> Iterator[dict]:
    """Yield the response and revisit records from an uncompressed or gzipped archive.

    Raises an error if the archive is corrupt or truncated.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for fields, block in _iter_records(stream):
            if fields["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_record(fields, block)
    except (EOFError, KeyError, OSError, ValueError) as error:
        raise InputError(
            f"{archive_name} is not a whole WARC archive: {error!r}"
        ) from error


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record lacks its version line")
        fields = _parse_header_fields(stream)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise EOFError("a record is cut short")
        yield fields, block


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    header_match = _HTTP_HEAD.match(block)
    header_length = header_match.end() if header_match else 0
    payload = block[header_length:] if fields["warc-type"] == RESPONSE else None
    digest = fields.get("warc-payload-digest")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest if digest or payload is None else _digest(payload),
        "payload_bytes": None if payload is None else len(payload),
        "http_head": block[:header_length] or None,
        "payload": payload,
    }


def _record_id(capture: dict, payload_digest: str) -> str:
    """Derive a deterministic ID from the capture, so task retries write identical records."""
    record_key = (
        f"{capture['page_id']} {capture['date']} {payload_digest} {capture['url']}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)
