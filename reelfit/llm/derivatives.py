"""Derive metadata and plain-text records from WARC response records.

The outputs correspond to the WAT and WET files of public crawls. Each derived record references its
response in WARC-Refers-To, and the metadata record references the text record in
WARC-Concurrent-To. Record IDs are derived from content, so a retried task writes identical bytes.
No shuffle is required.
"""

import base64
import hashlib
import io
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.llm.payloads import PlainText
from reelfit.llm.warc import Record, digest, get_field, to_record_batches, read_fields

_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "block_digest string, source_block_digest string, source_payload_digest string, "
    "source_intact boolean, content_length long, record binary, error string"
)


def derive_records(
    records_df: DataFrame,
    keep: tuple[str, ...] = (),
    segment_bytes: int = 16 << 20,
    max_payload_bytes: int | None = None,
) -> DataFrame:
    """Return a `metadata` row and a `conversion` row for each response in the `record` column.

    The metadata block is JSON containing all of the response's WARC and HTTP headers in their
    original order, its digests, and the page's title and links. The conversion block is the page's
    visible text in UTF-8, one text block per line; it is omitted for responses that are neither
    HTML nor text. Each row contains the new `record`, its main header fields, the response's
    digests, `source_intact` (whether the response's declared digests match its content), and the
    passthrough columns listed in `keep`.

    Payloads are streamed and converted in full, regardless of length. Text beyond `segment_bytes`
    is split at byte boundaries into `continuation` records. `max_payload_bytes` limits the
    decompressed size and is disabled by default; set it to guard against decompression bombs.

    Non-response records are skipped. A null or corrupt record produces one row with only `error`
    set. A corrupt or truncated payload sets `error` on its metadata row, and any text read up to
    that point is converted and marked WARC-Truncated. An empty payload produces empty text, and
    duplicate responses produce duplicate rows. Output columns replace passthrough columns of the
    same name. Empty input returns an empty DataFrame.
    """
    if segment_bytes < 1:
        raise ValueError("A segment must hold at least one byte.")
    passthrough_struct = F.struct(*keep, F.lit(0).alias("_filler")).alias("_kept")
    source_df = records_df.select(F.col("record").cast("binary"), passthrough_struct)
    derived_schema = StructType.fromDDL(_DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(derived_schema).append(
        pa.field("_source", pa.int64())
    )

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row | {"_source": source_index}
                for source_index, record in enumerate(batch["record"])
                for row in _derive_from_record(
                    record.as_py(), segment_bytes, max_payload_bytes
                )
            )
            for derived_batch in to_record_batches(rows, arrow_schema):
                passthrough = batch["_kept"].take(derived_batch["_source"])
                yield derived_batch.drop_columns("_source").append_column(
                    "_kept", passthrough
                )

    derived_df = source_df.mapInArrow(
        derive_batches, StructType([*derived_schema, source_df.schema["_kept"]])
    )
    passthrough_cols = (
        F.col("_kept")[name].alias(name)
        for name in keep
        if name not in derived_schema.names
    )
    return derived_df.select(*passthrough_cols, *derived_schema.names)


def _derive_from_record(
    raw: bytes | None, segment_bytes: int, max_bytes: int | None
) -> Iterable[dict]:
    try:
        source = Record.read(io.BytesIO(raw or b""))
    except ValueError as exc:
        return [{"error": str(exc)}]
    if source is None:
        return [{"error": "no record"}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    return _derive_from_response(source, segment_bytes, max_bytes)


def _derive_from_response(
    source: Record, segment_bytes: int, max_bytes: int | None
) -> Iterator[dict]:
    stream = io.BytesIO(source.block)
    is_http = source.block.startswith(b"HTTP/")
    status = stream.readline().decode("latin-1").strip() if is_http else None
    headers = read_fields(stream) if is_http else ()
    payload = stream.read()
    declared_digests = (
        source.get("WARC-Block-Digest"),
        source.get("WARC-Payload-Digest"),
    )
    source_info = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": declared_digests[0] or digest(source.block),
        "source_payload_digest": declared_digests[1] or digest(payload),
        "source_intact": _digest_matches(declared_digests[0], source.block)
        and _digest_matches(declared_digests[1], payload),
    }
    warc_fields = [
        ("WARC-Target-URI", source_info["target_uri"]),
        ("WARC-Date", source_info["warc_date"]),
        ("WARC-Refers-To", source_info["refers_to"]),
        ("WARC-Warcinfo-ID", source.get("WARC-Warcinfo-ID")),
    ]
    content_type = (
        get_field(headers, "Content-Type") if is_http else source.get("Content-Type")
    )
    text = PlainText(payload, headers, content_type or "text/html", max_bytes)
    conversion_id = None
    for record in _build_text_records(text, warc_fields, segment_bytes):
        yield (row := source_info | _summarize_record(record) | {"error": text.error})
        conversion_id = conversion_id or row["record_id"]
    response_metadata = {
        "warc_headers": source.fields,
        "http_status": status,
        "http_headers": headers,
        "block_digest": source_info["source_block_digest"],
        "payload_digest": source_info["source_payload_digest"],
        "payload_length": len(payload),
    }
    warc_fields += [
        ("WARC-Concurrent-To", conversion_id),
        ("Content-Type", "application/json"),
    ]
    metadata_record = Record.build(
        "metadata", warc_fields, json.dumps(response_metadata | text.page).encode()
    )
    yield source_info | _summarize_record(metadata_record) | {"error": text.error}


def _build_text_records(
    text: PlainText, base_fields: list[tuple[str, str | None]], segment_bytes: int
) -> Iterator[Record]:
    """Yield a conversion record, then continuation records for text beyond `segment_bytes`."""
    origin_id, total_bytes = None, 0
    for segment_number, (block, is_last) in enumerate(
        _iter_segments(text, segment_bytes), start=1
    ):
        if not (total_bytes := total_bytes + len(block)) and (
            text.error or not text.is_text
        ):
            return
        fields = [
            *base_fields,
            ("Content-Type", None if origin_id else "text/plain; charset=utf-8"),
            ("WARC-Truncated", "unspecified" if is_last and text.error else None),
        ]
        if origin_id or not is_last:
            fields += [
                ("WARC-Segment-Origin-ID", origin_id),
                ("WARC-Segment-Number", str(segment_number)),
            ]
            fields += [
                ("WARC-Segment-Total-Length", str(total_bytes) if is_last else None)
            ]
        yield (
            record := Record.build(
                "continuation" if origin_id else "conversion", fields, block
            )
        )
        origin_id = origin_id or record.get("WARC-Record-ID")


def _iter_segments(chunks: Iterable[bytes], size: int) -> Iterator[tuple[bytes, bool]]:
    """Yield (segment, is_last) pairs of `size` bytes each. The last segment may be shorter."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > size:
            yield bytes(buffer[:size]), False
            del buffer[:size]
    yield bytes(buffer), True


def _summarize_record(record: Record) -> dict:
    fields = dict(record.fields)
    return {
        "warc_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "block_digest": fields["WARC-Block-Digest"],
        "content_length": len(record.block),
        "record": record.to_bytes(),
    }


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = (declared_digest or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return True
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        actual.hex().upper(),
        base64.b32encode(actual).decode().rstrip("="),
    )
    return value.upper().rstrip("=") in encoded_digests
