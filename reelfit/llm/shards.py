"""Shuffle one record per word without the overhead of one Spark row per word.

Each task groups its records by shard and compresses each group's integer columns into one binary
value, called a *chunk*. Spark shuffles the chunks as ordinary rows. This reduces a record from about
thirty bytes to six and lets the JVM handle thousands of records at a time.
"""

import struct
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    fingerprint,
    numbers,
    lengths_to_offsets,
    find_runs,
    stable_argsort,
)
from reelfit.session import (
    get_shuffle_partitions,
    get_rows_per_slice,
    temporary_settings,
)

CHUNKS_SCHEMA = "shard long, data binary"

# Hot keys (too frequent for a single shard) are sent to every task, so their number is capped.
MAX_HOT_KEYS = 1 << 20

_SLICES_PER_SHARD = 3
_CHUNK_BATCH_BYTES = 3 << 20
_COLUMN_HEADER_FORMAT = "<IB?q"

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_PARTITIONS = 1 << 17


def get_records_per_shard(spark: SparkSession) -> int:
    """Return the average number of records per shard, which bounds task memory."""
    return _SLICES_PER_SHARD * get_rows_per_slice(spark)


def pack(*columns: np.ndarray) -> bytes:
    """Compress 64-bit integer columns by byte plane, delta-encoding the non-decreasing ones."""
    return _pack_cells(
        [_BytePlanes(column, slice(None), [0, len(column)]) for column in columns], 1
    )[0]


def unpack(*cells: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode cells written by `pack` into columns, concatenating their rows in order."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = (
        decompressor.decompressobj().decompress(cell.as_buffer()) for cell in cells
    )
    columns = []
    for segments in zip(*map(_read_byte_planes, payloads), strict=True):
        column = np.zeros(sum(planes.shape[1] for planes, _, _ in segments), "<i8")
        offset = 0
        column_bytes = column.view(np.uint8).reshape(-1, 8)
        for planes, is_delta_encoded, base in segments:
            row_slice = slice(offset, offset := offset + planes.shape[1])
            for byte_idx, plane in enumerate(planes):
                column_bytes[row_slice, byte_idx] = plane
            if is_delta_encoded:
                column[row_slice] = (
                    base + np.cumsum(column[row_slice]) if len(planes) else base
                )
        columns.append(column)
    return columns


def records(chunks: pa.Table) -> list[np.ndarray]:
    """Decode all records in `chunks` and return them as columns."""
    return unpack(*chunks["data"])


def iter_chunk_batches(
    chunks: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield `chunks` in small batches, for operations that do not need all records at once."""
    offsets = lengths_to_offsets(numbers(pc.binary_length(chunks["data"])))
    for start, length in zip(
        *find_runs(offsets[:-1] // _CHUNK_BATCH_BYTES), strict=True
    ):
        yield chunks.slice(start, length)


@dataclass(frozen=True)
class Shards:
    """A partitioning of records into `count` shards.

    Each task writes at most `fan_out` chunks so that chunks stay large. With more shards than that,
    a chunk covers a range of shards and is split again in a later shuffle. To save disk space, a
    shuffle can run in `waves`, each of which processes a subset of the shards.
    """

    count: int
    fan_out: int = 512
    wave: int = 0
    n_waves: int = 1

    @classmethod
    def holding(cls, spark: SparkSession, n_records: int) -> "Shards":
        """Create enough shards to hold `n_records`."""
        return cls(n_records // get_records_per_shard(spark) + 1)

    def by_range(self, fingerprints: np.ndarray) -> np.ndarray:
        """Range-partition fingerprints. A shard's values are close, so they pack well when sorted."""
        return (fingerprints >> 1) // ((1 << 62) // self.count + 1)

    def by_hash(self, values: np.ndarray) -> np.ndarray:
        """Hash-partition arbitrary integers, returning the shard ID of each."""
        return self.by_range(fingerprint(values))

    def deal(self, shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into chunks by target shard, preserving their order. Runs inside a task."""
        span = self._first_span()
        if self.n_waves > 1:
            in_wave = np.arange(self.fan_out) % self.n_waves == self.wave
            selected = np.flatnonzero(in_wave[shard_ids // span])
            shard_ids, *columns = (column[selected] for column in (shard_ids, *columns))
        return _chunks(shard_ids, columns, span)

    def route(self, chunks: DataFrame) -> DataFrame:
        """Shuffle and split chunks from `deal` until each holds only the records of its `shard`."""
        span = self._first_span()
        chunks = self.select(chunks)
        while span > 1:
            shuffled_df = chunks.repartition("shard", F.crc32("data") % span)
            span //= self.fan_out
            split_chunks = partial(_split_into_shards, span=span)
            chunks = shuffled_df.sortWithinPartitions("shard").mapInArrow(
                split_chunks, CHUNKS_SCHEMA
            )
        return chunks

    def gather(self, chunks: DataFrame) -> GroupedData:
        """Route chunks from `deal` and group them by shard."""
        return group_for_cogroup(self.route(chunks), "shard")

    def spread_out(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Temporarily raise the initial shuffle partition count to one per shard, up to a cap."""
        target = min(self.count, _MAX_PARTITIONS)
        current = int(
            spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
            or get_shuffle_partitions(spark)
        )
        return temporary_settings(
            spark, {_INITIAL_PARTITIONS_CONF: str(max(target, current))}
        )

    def waves(self, most: int) -> list["Shards"]:
        """Split the shards into up to `most` waves."""
        n_waves = min(most, -(-self.count // self._first_span()))
        return [replace(self, wave=wave, n_waves=n_waves) for wave in range(n_waves)]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose `shard` belongs to this wave."""
        in_wave = f"(shard DIV {self._first_span()}) % {self.n_waves} = {self.wave}"
        return df.filter(in_wave) if self.n_waves > 1 else df

    def _first_span(self) -> int:
        span = 1
        while span * self.fan_out < self.count:
            span *= self.fan_out
        return span


def group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with fresh attribute IDs, which the two sides of a cogroup must not share."""
    return df.toDF(*df.columns).groupBy(*keys)


class _BytePlanes:
    """Byte-plane encoding of `column[order]`, split into cells at the `bounds` offsets."""

    def __init__(
        self, column: np.ndarray, order: np.ndarray | slice, bounds: list[int]
    ) -> None:
        self._bounds = bounds
        self._firsts = [0] * len(bounds)
        self._rising = len(column) > 0 and bool((column[1:] >= column[:-1]).all())
        if self._rising:
            column, order = column[order], slice(None)
            self._firsts = column[bounds[:-1]].tolist()
            column = np.diff(column, prepend=0)
            column[bounds[:-1]] = 0
        max_value = int(column.view("<u8").max(initial=0))
        values = column.astype(np.min_scalar_type(max_value))[order]
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        self._planes = [
            plane.copy().data for plane in planes[: (max_value.bit_length() + 7) // 8]
        ]

    def of_cell(self, cell_idx: int) -> tuple[bytes, list[memoryview]]:
        start, stop = self._bounds[cell_idx : cell_idx + 2]
        header = (stop - start, len(self._planes), self._rising, self._firsts[cell_idx])
        return struct.pack(_COLUMN_HEADER_FORMAT, *header), [
            plane[start:stop] for plane in self._planes
        ]


def _pack_cells(columns: Sequence[_BytePlanes], n_cells: int) -> list[bytes]:
    # Byte planes have few long repeats, so keep the match search minimal. The savings come from
    # writing each plane as a separate block with its own Huffman table.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=8, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    cells = []
    for cell_idx in range(n_cells):
        stream, output = compressor.compressobj(), []
        for header, planes in (column.of_cell(cell_idx) for column in columns):
            output.append(stream.compress(header))
            for plane in planes:
                output += stream.compress(plane), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        cells.append(b"".join([*output, stream.flush()]))
    return cells


def _read_byte_planes(content: bytes) -> Iterator[tuple[np.ndarray, bool, int]]:
    offset = 0
    while offset < len(content):
        length, width, is_delta_encoded, base = struct.unpack_from(
            _COLUMN_HEADER_FORMAT, content, offset
        )
        offset += struct.calcsize(_COLUMN_HEADER_FORMAT)
        yield np.ndarray(
            (width, length), np.uint8, content, offset
        ), is_delta_encoded, base
        offset += width * length


def _chunks(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    """Build one chunk per `span` shards. If `span` > 1, prepend a column of per-record shard IDs."""
    keys, columns = (
        (shard_ids, columns)
        if span == 1
        else (shard_ids // span * span, [shard_ids, *columns])
    )
    order = stable_argsort(keys)
    starts, _ = find_runs(keys[order])
    bounds = [*starts.tolist(), len(order)]
    planes = [_BytePlanes(column, order, bounds) for column in columns]
    cells = pa.array(_pack_cells(planes, len(starts)), pa.binary())
    return pa.record_batch({"shard": keys[order[starts]], "data": cells})


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunks in iter_chunk_batches(batch):
            shard_ids, *columns = records(chunks)
            yield _chunks(shard_ids, columns, span)
