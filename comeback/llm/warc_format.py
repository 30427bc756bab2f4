"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

# Every WARC 1.0 and 1.1 record starts with these bytes. They can also occur inside a payload.
MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

# URI characters that do not need percent-encoding.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
PLACEHOLDER_URI = "about:blank"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains malformed or truncated records."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that identifies a WARC payload."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header, using a placeholder if it is missing."""
    return quote(url or PLACEHOLDER_URI, URI_SAFE_CHARS)


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + BLANK_LINE
    )


def format_record(
    record_type: str, record_id: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    """Serialize a complete WARC record."""
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    return header("WARC/1.1", header_fields) + block + BLANK_LINE


def parse_records(chunks: Iterable[bytes], archive: str) -> Iterator[dict]:
    """Parse records from the chunks of an archive that was split on ``MAGIC``.

    Chunks are consumed until a record reaches its declared length, so a payload is never mistaken for a record.
    """
    chunks = iter(chunks)
    if next(chunks, b""):
        raise CorruptArchiveError(f"{archive} does not begin with a WARC record")

    def read_next_chunk() -> bytes:
        chunk = next(chunks, None)
        if chunk is None:
            raise CorruptArchiveError(f"{archive} ends within a record")
        return MAGIC + chunk

    for chunk in chunks:
        record = bytearray(chunk)
        while BLANK_LINE not in record:
            record += read_next_chunk()
        header_bytes, _, block = record.partition(BLANK_LINE)
        fields = _fields(header_bytes.decode(errors="replace"))
        declared_length = dict(fields).get("content-length", "")
        if not declared_length.isdecimal():
            raise CorruptArchiveError(
                f"{archive} has a record without a Content-Length"
            )
        length = int(declared_length)
        while len(block) < length:
            block += read_next_chunk()
        if block[length:].strip(BLANK_LINE):
            raise CorruptArchiveError(
                f"{archive} has a record that is longer than it declares"
            )
        yield {"archive": archive, **_record_to_row(fields, bytes(block[:length]))}


def _fields(header_text: str) -> list[tuple[str, str]]:
    """Parse a header into (lowercase name, value) pairs, skipping the start line and unfolding continuation lines."""
    lines = header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]


def _record_to_row(fields: list[tuple[str, str]], block: bytes) -> dict:
    header_fields = dict(fields)
    is_http = (
        header_fields.get("content-type", "").lower().startswith("application/http")
    )
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (None, None, block)
    )
    return {
        "record_id": header_fields.get("warc-record-id"),
        "record_type": header_fields.get("warc-type"),
        "date": header_fields.get("warc-date"),
        "target_uri": header_fields.get("warc-target-uri"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header_fields.get("warc-refers-to"),
        "content_type": header_fields.get("content-type"),
        "declared_digest": header_fields.get("warc-payload-digest"),
        "http_header": http_header.decode("latin-1") if is_http else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }
