"""Tests for records derived from synthetic responses and for WARC file round trips."""

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections import Counter

import pytest
import zstandard

from reelfit.llm.derivatives import derive_records
from reelfit.llm.payloads import CHUNK_BYTES
from reelfit.llm.warc import Record
from reelfit.llm.warc_files import read_warc, split_file, write_warc
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df

PAGE = "<title>A &amp; B</title><h1>Café</h1><p>See <a href='/x?a=1&amp;b=2'>this</a>.".encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(payload, headers="Content-Type: text/html", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    fields = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:example:{len(block)}>\r\n"
        "WARC-Target-URI: http://a.example/\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(payload)}\r\n"
        f"X-Note: folded\r\n  line\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return fields.encode() + block


def make_records_df(spark, *records):
    return make_df(spark, enumerate(records), "number int, record binary")


def collect_derivatives(spark, *records):
    rows = derive_records(make_records_df(spark, *records), keep=("number",)).collect()
    return {(row.number, row.warc_type): row for row in rows}


def parse_record(row):
    return Record.read(io.BytesIO(row.record))


def parse_archive(content):
    """Strictly parse an archive into (fields, block) pairs without using the library's reader."""
    records = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().replace("\r\n ", "").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version in ("WARC/1.0", "WARC/1.1")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        records.append((fields, rest[:length]))
        content = rest[length + 4 :]
    return records


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    raw = response(PAGE, "Content-Type: text/html\r\nVary: a\r\nVary: b")
    source = Record.read(io.BytesIO(raw))
    rows = collect_derivatives(spark, raw)
    metadata, conversion = (
        parse_record(rows[0, warc_type]) for warc_type in ("metadata", "conversion")
    )
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == source.get("WARC-Record-ID")
        assert record.get("WARC-Target-URI") == "http://a.example/"
        assert record.get("WARC-Date") == "2020-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == sha1(record.block)
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert conversion.block.decode() == "Café\nSee this."
    assert source.get("x-note") == "folded line"
    assert json.loads(metadata.block) == {
        "warc_headers": [list(pair) for pair in source.fields],
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [["Content-Type", "text/html"], ["Vary", "a"], ["Vary", "b"]],
        "block_digest": sha1(source.block),
        "payload_digest": sha1(PAGE),
        "payload_length": len(PAGE),
        "title": "A & B",
        "links": [{"url": "/x?a=1&b=2", "text": "this"}],
    }
    assert all(row.source_intact and row.error is None for row in rows.values())


def test_decodes_payloads_according_to_headers(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n" % (
        compressed[:5],
        len(compressed[5:]),
        compressed[5:],
    )
    expected = {
        response(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ): "packed",
        response(zlib.compress(b"<p>wrapped"), "Content-Encoding: deflate"): "wrapped",
        response(
            zlib.compress(b"<p>raw", wbits=-15), "Content-Encoding: deflate"
        ): "raw",
        response(zstandard.compress(b"<p>newer"), "Content-Encoding: zstd"): "newer",
        response(b"41", "Content-Type: text/plain; charset=hex"): "41",
        response(b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"): "café",
        response(b"<meta charset=koi8-r>\xc4\xc1"): "да",
        response(b"\xff", "Content-Type: text/html; charset=unheard-of"): "�",
        response(b"<p>as it is", "Content-Type: text/plain"): "<p>as it is",
        response(b""): "",
        response(b"<p>word" * 200_000): "\n".join(["word"] * 200_000),
    }
    rows = collect_derivatives(spark, *expected)
    texts = [
        parse_record(rows[i, "conversion"]).block.decode() for i in range(len(expected))
    ]
    assert texts == list(expected.values())


def test_reports_corrupt_records_without_raising(spark):
    # The corruption in these records is synthetic.
    valid_record = response(PAGE)
    rows = collect_derivatives(
        spark,
        None,
        b"no record",
        valid_record[:-5],
        valid_record.replace(b"See", b"Saw"),
        response(b"not packed", "Content-Encoding: gzip"),
        response(b"\x89PNG", "Content-Type: image/png"),
        response(PAGE, kind="request"),
    )
    assert {key: (row.source_intact, bool(row.error)) for key, row in rows.items()} == {
        (0, None): (None, True),
        (1, None): (None, True),
        (2, None): (None, True),
        (3, "metadata"): (False, False),
        (3, "conversion"): (False, False),
        (4, "metadata"): (True, True),
        (5, "metadata"): (True, False),
    }


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    records_df = with_conflicting_columns(
        make_records_df(spark, response(PAGE), response(PAGE)), "error _kept other"
    )
    result = derive_records(records_df, keep=("error", "_kept", "other"))
    assert sorted(to_multiset(result, "record", "error").values()) == [2, 2]
    assert result.first().other == result.first()["_kept"] == {"kept": True}
    assert derive_records(make_records_df(spark)).isEmpty()


def test_converts_large_decompressed_payload_without_truncation(spark):
    line, n_megabytes = b"x" * 1023 + b"\n", 260
    headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    large_record = response(gzip.compress(line * 1024) * n_megabytes, headers)
    rows = (
        derive_records(make_records_df(spark, large_record)).drop("record").toPandas()
    )
    text_rows = rows[rows.warc_type != "metadata"]
    assert text_rows.warc_type.tolist() == ["conversion"] + ["continuation"] * 16
    assert text_rows.content_length.sum() == n_megabytes << 20
    assert set(text_rows.block_digest) == {
        sha1(line * 1024 * 16),
        sha1(line * 1024 * 4),
    }
    assert rows.error.isna().all()


def test_long_page_is_parsed_in_chunks_and_split_into_continuation_records(spark):
    template = "<li>é &amp; {0}<script>'<p>'</script><svg><p>{1}</svg><!--<p>{1}--><a href=/>link</a>"
    page = "<title>T</title>" + "".join(
        template.format(n, "unseen " * 20) for n in range(9000)
    )
    record = response(zlib.compress(page.encode()), "Content-Encoding: deflate")
    rows = derive_records(
        make_records_df(spark, record), segment_bytes=50_001
    ).collect()
    *segments, (metadata_fields, metadata_block) = (
        parse_archive(row.record + b"\r\n\r\n")[0] for row in rows
    )
    text = "\n".join(f"é & {n}link" for n in range(9000)).encode()
    assert len(page) > 3 * CHUNK_BYTES
    assert b"".join(block for _, block in segments) == text
    origin, *continuations = (fields for fields, _ in segments)
    assert [fields["WARC-Segment-Number"] for fields in (origin, *continuations)] == [
        "1",
        "2",
        "3",
    ]
    assert {fields["WARC-Segment-Origin-ID"] for fields in continuations} == {
        origin["WARC-Record-ID"]
    }
    assert continuations[-1]["WARC-Segment-Total-Length"] == str(len(text))
    assert metadata_fields["WARC-Concurrent-To"] == origin["WARC-Record-ID"]
    assert (
        json.loads(metadata_block)["title"],
        len(json.loads(metadata_block)["links"]),
    ) == ("T", 9000)


def test_oversized_or_incomplete_payload_keeps_text_and_is_marked_truncated(spark):
    headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    text = b"0123456789" * 10
    payloads = gzip.compress(text * 9), gzip.compress(text)[:-4], gzip.compress(text)
    records_df = make_records_df(
        spark, *(response(payload, headers) for payload in payloads)
    )
    rows = (
        derive_records(records_df, max_payload_bytes=100)
        .where("warc_type = 'conversion'")
        .collect()
    )
    actual = [
        (
            parse_record(row).block,
            parse_record(row).get("WARC-Truncated"),
            bool(row.error),
        )
        for row in rows
    ]
    assert actual == [(text, "unspecified", True)] * 2 + [(text, None, False)]


def test_warc_round_trip_preserves_records(spark, tmp_path):
    records = [
        response(bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * n) for n in range(5)
    ]
    records.insert(2, response(bytes(17 << 20)))
    write_warc(
        make_records_df(spark, *records, None).coalesce(2), str(tmp_path / "out")
    )
    result = read_warc(spark, str(tmp_path / "out"))
    assert to_multiset(result, "record", "error") == Counter(
        (record, None) for record in records
    )


def test_independent_parser_reads_each_derivative_at_its_offset(spark, tmp_path):
    pages = [response(f"<p>{'page ' * n}".encode()) for n in range(1, 5)]
    write_warc(
        derive_records(make_records_df(spark, *pages)).coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    records = parse_archive(gzip.decompress(file.read_bytes()))
    texts = {
        fields["WARC-Refers-To"]: block
        for fields, block in records
        if fields["WARC-Type"] == "conversion"
    }
    source_ids = (
        parse_archive(page + b"\r\n\r\n")[0][0]["WARC-Record-ID"] for page in pages
    )
    assert texts == {
        source_id: b" ".join([b"page"] * n)
        for n, source_id in enumerate(source_ids, start=1)
    }
    assert all(fields["WARC-Block-Digest"] == sha1(block) for fields, block in records)
    offsets = (row.offset for row in read_warc(spark, str(file)).collect())
    members = (
        zlib.decompressobj(31).decompress(file.read_bytes()[offset:])
        for offset in offsets
    )
    assert [parse_archive(member) for member in members] == [
        [record] for record in records
    ]


def test_reads_complete_records_from_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(((response(PAGE) + b"\r\n\r\n") * 2)[:-20])
    result = read_warc(spark, str(tmp_path))
    assert to_multiset(result, "position", "error") == {
        (0, None): 1,
        (1, "the block is cut off"): 1,
    }


# Synthetic record corruptions for testing error recovery.
CORRUPTIONS = {
    "stray line": lambda record: b"a stray line\r\n",
    "no version": lambda record: record[3:],
    "cut head": lambda record: record[:70],
    "cut block": lambda record: record[:-30],
    "no length": lambda record: record.replace(
        b"Content-Length: ", b"Content-Length: x"
    ),
    "far too long": lambda record: record.replace(
        b"Content-Length: ", b"Content-Length: 999"
    ),
    "too short": lambda record: record.replace(
        b"<h1>", b"<h1>more than the length says"
    ),
}
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "gzipped whole": lambda records: gzip.compress(b"".join(records)),
    "gzipped apart": lambda records: b"".join(map(gzip.compress, records)),
}
RECORDS = [response(PAGE + b"." * n) for n in range(6)]


def assert_only_corrupt_record_fails(content, corrupt_index):
    rows = list(split_file(content))
    assert [row.get("record") for row in rows] == [
        *RECORDS[:corrupt_index],
        None,
        *RECORDS[corrupt_index:],
    ]
    assert rows[corrupt_index]["error"]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_reader_recovers_after_corrupt_record(damage, packing):
    for index in (0, 2, len(RECORDS)):
        records = [record + b"\r\n\r\n" for record in RECORDS]
        records.insert(index, CORRUPTIONS[damage](records[0]))
        assert_only_corrupt_record_fails(ARCHIVE_ENCODERS[packing](records), index)


def test_reader_recovers_after_corrupt_gzip_member():
    members = [gzip.compress(record + b"\r\n\r\n", mtime=0) for record in RECORDS]
    valid = members[0]
    for corrupt in (
        b"no gzip",
        valid[:60],
        valid[:-6] + bytes(6),
        valid[:99] + b"?" + valid[100:],
    ):
        for index in (0, 2, len(RECORDS)):
            assert_only_corrupt_record_fails(
                b"".join([*members[:index], corrupt, *members[index:]]), index
            )
