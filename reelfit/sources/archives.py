"""Zip archive ingestion. Python only decompresses the data; Spark splits the text into lines."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelfit.operators.lookup import Lookup
from reelfit.operators.sums import row_hash_sql, stack
from reelfit.session import get_shuffle_partitions
from reelfit.sources.scratch import checkpoint

_CHUNK_BYTES = 1 << 20
_MAX_CELL_BYTES = 2_000_000_000

# Each row holds an archive's digest, a chunk of complete lines from one member, or the error that
# made the archive unreadable.
_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "digest": pa.int64(),
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "reason": pa.string(),
    }
)

# Errors raised by zipfile and its codecs on truncated, corrupt, encrypted or non-zip content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    struct.error,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnpackResult(NamedTuple):
    """`lines`: archive_id, file_name, member, line_no, raw_line.

    `unreadable`: archive_id, file_name, reason.

    `digests`: each archive's `row_hash_sql` hash, which identifies the input without rereading it.
    """

    lines: DataFrame
    unreadable: DataFrame
    digests: DataFrame


def read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` into the `rating_archives` schema, using a path hash as the ID.

    Zip files are detected by content, not by name. Files that are empty or larger than 2 GB have
    null content. As usual in Spark, names that start with '.' or '_' are ignored.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    loaded_files = files.where(F.col("length") <= _MAX_CELL_BYTES).select(
        "path", "content"
    )
    # Spark lists empty files (as percent-encoded URIs) but returns no rows for them.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    return stack(
        loaded_files, listed_files.join(loaded_files, "path", "left_anti")
    ).selectExpr(
        "xxhash64(path) AS archive_id", "path AS file_name", "content AS zip_bytes"
    )


def unpack_archives(
    archives: DataFrame, names: Collection[str] | None = None
) -> UnpackResult:
    """Extract the text lines of all members, or only those whose base name is in `names`.

    Python emits text in 1 MB chunks that are repartitioned across the cluster, so even a single
    large archive is parsed in parallel. Corruption may only be detected at the end of an archive;
    its earlier chunks are then discarded, so a corrupt archive produces no lines.
    """
    num_partitions = get_shuffle_partitions(archives.sparkSession)
    digest_expr = f"{row_hash_sql(archives.columns)} AS digest"
    hashed_archives = archives.selectExpr(
        "archive_id", "file_name", "zip_bytes", digest_expr
    )
    if len(archives.inputFiles()) < num_partitions:
        hashed_archives = hashed_archives.hint("rebalance", "archive_id")
    chunks = hashed_archives.mapInArrow(
        partial(_unpack_batches, names=names), from_arrow_schema(_CHUNK_SCHEMA)
    )
    chunks = checkpoint(
        chunks.repartition(num_partitions, "archive_id", "member", "first_line_no")
    )
    metadata = checkpoint(chunks.where("text IS NULL"))
    chunks = chunks.where("text IS NOT NULL")
    errors = metadata.where("reason IS NOT NULL").select(
        "archive_id", "file_name", "reason"
    )
    unreadable = Lookup.of(errors, "archive_id")
    source_cols = ("archive_id", "file_name", "member")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("offset", "raw_line")
    lines = (
        unreadable.select()
        .join(chunks, "left_anti")
        .select(*source_cols, "first_line_no", exploded_lines)
    )
    numbered_lines = lines.selectExpr(
        *source_cols, "first_line_no + offset AS line_no", "raw_line"
    )
    return UnpackResult(
        numbered_lines, unreadable.table, metadata.select("digest").dropna()
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], names: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for archive_id, file_name, content, digest in zip(*batch.columns, strict=True):
            source_fields = {
                "archive_id": archive_id.as_py(),
                "file_name": file_name.as_py(),
            }
            chunks = _iter_archive_chunks(content.as_py(), names)
            for chunk in chain([{"digest": digest.as_py()}], chunks):
                buffer.append(source_fields | chunk)
                buffer_size += len(chunk.get("text") or chunk.get("reason") or " ")
                if buffer_size >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _iter_archive_chunks(
    content: bytes | None, names: Collection[str] | None
) -> Iterator[dict[str, Any]]:
    """Yield text chunks of the selected members, decompressing all members to verify checksums."""
    try:
        if content is None:
            raise zipfile.BadZipFile("No content")
        archive = zipfile.ZipFile(io.BytesIO(content))
        last_entry_by_name = {entry.filename: entry for entry in archive.infolist()}
        for entry in archive.infolist():
            member, line_no = entry.filename, 1
            name_matches = names is None or member.rpartition("/")[2] in names
            is_selected = (
                name_matches
                and not entry.is_dir()
                and last_entry_by_name[member] is entry
            )
            with archive.open(entry) as stream:
                while block := stream.read(_CHUNK_BYTES):
                    if is_selected:
                        text = (block + stream.readline()).decode("utf-8", "replace")
                        text = text.replace("\r\n", "\n").removesuffix("\n")
                        yield {"member": member, "first_line_no": line_no, "text": text}
                        line_no += text.count("\n") + 1
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": str(error) or type(error).__name__}
