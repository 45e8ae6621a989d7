"""Read and write WARC files with Spark. Corruption loses only the records it directly affects."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelfit.llm.warc import parse_block_length, to_record_batches, read_fields

_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_END_OF_HEAD = re.compile(rb"\n\r?\n|" + _VERSION_LINE.pattern)
_END_OF_RECORD = re.compile(rb"(\r?\n){2}|\r?\nWARC/|[\r\n]*\Z")
_NON_WHITESPACE = re.compile(rb"\S")
_MAX_MATCH_BYTES = 16
_FIRST_LINE = re.compile(rb"\n|.{%d}" % _MAX_MATCH_BYTES)

_COMPRESSED_CHUNK_BYTES = 1 << 14
_UNCOMPRESSED_CHUNK_BYTES = 1 << 20

_ROW_FIELDS = {
    "file": pa.string(),
    "position": pa.int64(),
    "offset": pa.int64(),
    "record": pa.binary(),
    "error": pa.string(),
}


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write the `record` column to a new directory, as one `.warc.gz` file per partition.

    Each record is a separate gzip member, which allows random access by offset. Null records are
    skipped. The files become visible only after all tasks have succeeded.
    """
    spark = records.sparkSession
    non_null_df = records.filter("record IS NOT NULL")
    members_df = non_null_df.selectExpr("binary(record)").mapInArrow(
        _to_gzip_members, "member binary"
    )
    # Spark's text writer leaves the bytes unchanged, but always appends a line separator to a row.
    members_df.selectExpr("string(member)").write.text(
        output_dir, compression="none", lineSep="\0"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for file_path in (
        status.getPath() for status in fs.listStatus(hadoop_path(output_dir))
    ):
        if (name := file_path.getName()).endswith(".txt"):
            fs.rename(
                file_path,
                hadoop_path(output_dir, f"{name.removesuffix('.txt')}.warc.gz"),
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GB each, one file per task.

    Each row has the `file`, its `position` among that file's rows, the `record`, and the `offset`
    to seek to in order to read it, which is null if it starts inside a gzip member. A corrupt byte
    range produces a row with an `error` instead of a record. Reading then resumes at the next
    version line, or at the next gzip member if the compressed data is corrupt.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "file string, position long, offset long, record binary, error string"
    return files_df.mapInArrow(_split_files, schema)


def _to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which the line separator restores."""
    for batch in batches:
        members = [
            gzip.compress(x.as_py() + b"\r\n\r\n", 6, mtime=0) for x in batch["record"]
        ]
        # The last byte is the length's high byte, so very long records need an extra empty member.
        zero_terminated = (
            x + gzip.compress(b"", mtime=0) if x[-1] else x for x in members
        )
        yield pa.record_batch(
            {"member": pa.array([x[:-1] for x in zero_terminated], pa.binary())}
        )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            indexed_rows = enumerate(split_file(memoryview(content.as_buffer())))
            rows = (
                {"file": path, "position": position} | row
                for position, row in indexed_rows
            )
            yield from to_record_batches(rows, pa.schema(_ROW_FIELDS))


def split_file(content: bytes | memoryview) -> Iterator[dict]:
    """Yield the `offset` and the `record` or `error` for each record or corrupt range in a file."""
    first_marker = re.search(
        _GZIP_MEMBER.pattern + b"|" + _VERSION_LINE.pattern, content
    )
    if not first_marker or not _GZIP_MEMBER.match(content, first_marker.start()):
        starts = range(0, len(content), _UNCOMPRESSED_CHUNK_BYTES)
        yield from _split_stream(
            _LookaheadBuffer(
                content[pos : pos + _UNCOMPRESSED_CHUNK_BYTES] for pos in starts
            )
        )
        return
    start = 0
    while start < len(content):
        reader = _GzipMemberReader(content, start)
        try:
            for row in _split_stream(_LookaheadBuffer(iter(reader))):
                yield row | {"offset": reader.offsets.pop(row["offset"], None)}
            return
        except zlib.error as exc:
            yield {"offset": reader.current, "error": str(exc)}
        next_member = _GZIP_MEMBER.search(content, reader.current + 1)
        start = next_member.start() if next_member else len(content)


class _GzipMemberReader:
    """Iterates over the decompressed bytes of consecutive gzip members.

    `current` is the file offset of the member being read. `offsets` maps each member's offset in
    the decompressed stream to its offset in the file.
    """

    def __init__(self, content: bytes | memoryview, start: int) -> None:
        self._content, self.current = content, start
        self.offsets: dict[int, int] = {}

    def __iter__(self) -> Iterator[bytes]:
        pos, n_decompressed = self.current, 0
        while pos < len(self._content):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            self.current = self.offsets[n_decompressed] = pos
            while not decompressor.eof:
                if not (
                    compressed := self._content[pos : pos + _COMPRESSED_CHUNK_BYTES]
                ):
                    raise zlib.error("the gzip member is cut off")
                yield (decompressed := decompressor.decompress(compressed))
                pos += len(compressed) - len(decompressor.unused_data)
                n_decompressed += len(decompressed)


class _LookaheadBuffer:
    """A lazily filled stream buffer. `data` holds the bytes read so far, starting at `offset`."""

    def __init__(self, chunks: Iterator[bytes | memoryview]) -> None:
        self._chunks = chunks
        self.data = bytearray()
        self.offset = 0

    def holds(self, n_bytes: int) -> bool:
        while (
            len(self.data) < n_bytes and (chunk := next(self._chunks, None)) is not None
        ):
            self.data += chunk
        return len(self.data) >= n_bytes

    def drop(self, n_bytes: int) -> None:
        del self.data[:n_bytes]
        self.offset += n_bytes

    def search(self, pattern: re.Pattern, start: int) -> re.Match | None:
        while not (match := pattern.search(self.data, start)):
            start = max(start, len(self.data) - _MAX_MATCH_BYTES)
            if not self.holds(len(self.data) + 1):
                break
        return match

    def skip_to(self, pattern: re.Pattern) -> bool:
        """Discard everything before the next match, and return whether one was found."""
        while not (match := pattern.search(self.data)):
            self.drop(max(len(self.data) - _MAX_MATCH_BYTES, 0))
            if not self.holds(len(self.data) + 1):
                break
        self.drop(match.start() if match else len(self.data))
        return bool(match)


def _split_stream(window: _LookaheadBuffer) -> Iterator[dict]:
    while window.skip_to(_NON_WHITESPACE):
        try:
            length = _record_length(window)
        except ValueError as exc:
            yield {"offset": window.offset, "error": str(exc)}
            window.drop(1)
            window.skip_to(_VERSION_LINE)
        else:
            yield {"offset": window.offset, "record": bytes(window.data[:length])}
            window.drop(length)


def _record_length(window: _LookaheadBuffer) -> int:
    """Return the byte length of the record at the start of the buffer.

    The record's end is validated so that a wrong Content-Length does not consume later records.
    """
    window.search(_FIRST_LINE, 0)
    if not _VERSION_LINE.match(window.data):
        raise ValueError("no WARC version line")
    if not (terminator := window.search(_END_OF_HEAD, 1)) or terminator[0].startswith(
        b"WARC"
    ):
        raise ValueError("the head is cut off")
    length = terminator.end() + parse_block_length(
        read_fields(io.BytesIO(window.data[: terminator.end()]))
    )
    if not window.holds(length):
        raise ValueError("the block is cut off")
    # Avoid reading past a valid record, so that corruption in the next one cannot affect it.
    if window.holds(length + 4) and not window.data.startswith(b"\r\n\r\n", length):
        window.holds(length + _MAX_MATCH_BYTES)
    if not _END_OF_RECORD.match(window.data, length):
        raise ValueError("the block does not end where its length says")
    return length
