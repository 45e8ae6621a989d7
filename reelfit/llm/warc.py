"""WARC records (ISO 28500) as DataFrame rows.

Each row holds one complete `record` as bytes: version line, header fields, blank line and block.
"""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Record:
    """A WARC record: raw header bytes (`head`), (name, value) `fields` and the content `block`."""

    head: bytes
    fields: tuple[tuple[str, str], ...]
    block: bytes

    @classmethod
    def build(
        cls, kind: str, fields: Iterable[tuple[str, str | None]], block: bytes
    ) -> "Record":
        """Build a record with a block digest, content length and deterministic, content-based id.

        Fields without a value are omitted, and line breaks in values are replaced with spaces.
        """
        headers = [
            (name, " ".join(value.splitlines()).strip())
            for name, value in fields
            if value
        ]
        headers += [
            ("WARC-Block-Digest", digest(block)),
            ("Content-Length", str(len(block))),
        ]
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, repr((kind, headers)))
        all_headers = (
            ("WARC-Type", kind),
            ("WARC-Record-ID", f"<{record_id.urn}>"),
            *headers,
        )
        lines = "".join(f"{name}: {value}\r\n" for name, value in all_headers)
        return cls(f"WARC/1.1\r\n{lines}\r\n".encode(), all_headers, block)

    @classmethod
    def read(cls, stream: BinaryIO) -> "Record | None":
        """Read the next record, or return None at EOF. Raises ValueError if it is malformed."""
        while (version := stream.readline()) and not version.strip():
            pass
        if not version:
            return None
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC version line")
        lines = [version]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        fields = read_fields(io.BytesIO(b"".join(lines[1:])))
        length = parse_block_length(fields)
        if len(block := stream.read(length)) < length:
            raise ValueError("the block is cut off")
        return cls(b"".join(lines), fields, block)

    def get(self, name: str) -> str | None:
        """Return the value of the first field with this name (case-insensitive)."""
        return get_field(self.fields, name)

    def to_bytes(self) -> bytes:
        """Serialize the record, without the two CRLFs that follow it in a file."""
        return self.head + self.block


def digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def get_field(fields: Iterable[tuple[str, str]], name: str) -> str | None:
    """Return the value of the first field with this name (case-insensitive)."""
    name = name.lower()
    return next((value for key, value in fields if key.lower() == name), None)


def parse_block_length(fields: Iterable[tuple[str, str]]) -> int:
    """Parse the Content-Length field. Raises ValueError if it is missing or invalid."""
    length = get_field(fields, "Content-Length") or ""
    if not length.isascii() or not length.isdigit() or len(length) > 10:
        raise ValueError("no valid Content-Length")
    return int(length)


def read_fields(stream: BinaryIO) -> tuple[tuple[str, str], ...]:
    """Read header fields up to a blank line, decoding lines with invalid UTF-8 as Latin-1."""
    fields: list[tuple[str, str]] = []
    while raw := stream.readline().rstrip(b"\r\n"):
        try:
            line = raw.decode()
        except UnicodeDecodeError:
            line = raw.decode("latin-1")
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return tuple(fields)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches with a few megabytes of `record` data each."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += len(row.get("record") or "") + 100
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
