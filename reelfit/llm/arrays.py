"""NumPy helpers for sorted runs and ragged arrays, shared by code that runs on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Blocks of this many rows stay in the CPU cache across repeated passes.
_CACHE_BLOCK_ROWS = 1 << 14

_SMALL_ARRAY_THRESHOLD = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def fingerprint(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of the 64-bit columns to a uniformly distributed, non-negative 63-bit value."""
    result = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(result), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        hashes = np.uint64(0)
        for column in columns:
            hashes = mix64(column[block].view(np.uint64) + (GOLDEN_GAMMA + hashes))
        np.right_shift(hashes, 1, out=result[block])
    return result.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative 64-bit columns, primary key first.

    NumPy's sort is several times faster than its argsort, so each pass of this radix sort packs the
    row index into the low bits of the sort key.
    """
    order = index = np.arange(len(columns[0]))
    index_bits = len(index).bit_length()
    for digit, n_bits in _iter_radix_digits(columns, 63 - index_bits):
        keys = digit if order is index else digit[order]
        if n_bits <= 16:
            keys = np.argsort(
                keys.astype(np.uint8 if n_bits <= 8 else np.uint16), kind="stable"
            )
        else:
            keys = keys << index_bits | index
            keys.sort()
            keys &= (1 << index_bits) - 1
        order = keys if order is index else order[keys]
    return order


def sum_by_unique_key(
    keys: Sequence[np.ndarray], *values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by `keys` and return each group's first row index and sums of `values`, in key order."""
    order = stable_argsort(*keys)
    starts, _ = find_runs(*(column[order] for column in keys))
    return order[starts], *(np.add.reduceat(column[order], starts) for column in values)


def find(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each target's first occurrence in `values`, or -1 if it is missing."""
    positions = np.full(len(targets), -1)
    candidates = slice(None)
    if len(values) < _SMALL_ARRAY_THRESHOLD:
        # Prefiltering on the low 16 bits rules out most targets much faster than a hash lookup.
        is_present = np.zeros(1 << 16, bool)
        is_present[values.astype(np.uint16)] = True
        candidates = np.flatnonzero(is_present[targets & 0xFFFF])
    if (index := pd.Index(values)).is_unique:
        positions[candidates] = index.get_indexer(targets[candidates])
    else:
        first_indices = np.flatnonzero(~index.duplicated())
        positions[candidates] = np.append(first_indices, -1)[
            index[first_indices].get_indexer(targets[candidates])
        ]
    return positions


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each value, and the distinct values in code order."""
    return pd.factorize(values, size_hint=len(values) // 4)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two columns of codes below 2**31, with their counts."""
    keys = np.sort(major.astype(np.int64, copy=False) << 32 | minor)
    starts, counts = find_runs(keys)
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow integer column without nulls to an int64 NumPy array."""
    return np.asarray(column).astype(np.int64, copy=False)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into values and list lengths, treating null as an empty list."""
    return np.asarray(pc.list_flatten(lists)), numbers(
        pc.list_value_length(lists).fill_null(0)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and list lengths; the inverse of `flatten`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of packed `dtype` numbers into values and lengths, like `flatten`."""
    lengths = numbers(pc.binary_length(column)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack values into an Arrow binary array; the inverse of `from_binary_array`.

    Spark copies binary values in bulk, whereas it copies lists element by element.
    """
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data_buffer]
    )


def _iter_radix_digits(
    columns: Sequence[np.ndarray], max_bits: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the columns' used bits as digits of up to `max_bits` bits, least significant first."""
    digit, n_bits = 0, 0
    for column in reversed(columns):
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits > (free_bits := max_bits - n_bits):
            yield (column & (1 << free_bits) - 1) << n_bits | digit, max_bits
            column = column >> free_bits
            remaining_bits = remaining_bits - free_bits
            digit = 0
            n_bits = 0
        digit = column << n_bits | digit if n_bits else column
        n_bits = n_bits + remaining_bits
    yield digit, n_bits
