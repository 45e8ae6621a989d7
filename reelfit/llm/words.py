"""Vectorized tokenization of text batches into arrays of byte ranges and 63-bit fingerprints.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
The fingerprint collision probability for any two words or phrases is about 1e-19.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    fingerprint,
    numbers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
)

# Per-word arrays use about 20 times as much memory as the batch itself.
BATCH_BYTES = 1 << 20

# For steps with per-batch overhead, such as a chunk per shard or a lookup per distinct word.
LARGE_BATCH_BYTES = 4 << 20

_PUNCTUATION_TO_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * 32)
_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by row into slices of at most `limit` bytes of `column` plus one row."""
    for batch in batches:
        # Spark reuses Python workers, whose allocators would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        offsets = lengths_to_offsets(
            numbers(pc.binary_length(batch[column]).fill_null(0))
        )
        slice_bytes = offsets[-1] // (offsets[-1] // limit + 1) + 1
        for start, length in zip(*find_runs(offsets[:-1] // slice_bytes), strict=True):
            yield batch.slice(start, length)


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_expr: str = "string(text)",
) -> Column:
    """Apply `func` to small batches of `text_expr` as an Arrow UDF of SQL type `return_type`."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    # Nondeterministic, so the optimizer neither duplicates the call nor moves it across a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.expr(text_expr))


class Words:
    """The words of a batch of texts, flattened in text order. A null text has no words.

    `data` holds the texts, each followed by a line feed, and `text_starts` holds their offsets.
    `starts` and `ends` are the words' byte offsets in `data`, `counts` is the word count per text,
    and `first` is the index of each text's first word. `fold_case` lowercases ASCII letters, and
    `drop_punctuation` treats ASCII punctuation as whitespace.
    """

    def __init__(
        self, texts: pa.Array, fold_case: bool = True, drop_punctuation: bool = False
    ) -> None:
        binary_texts = texts.cast(pa.binary()).fill_null(b"")
        padded = pa.concat_arrays([binary_texts, pa.array([b" " * 8])])
        text_list = pa.ListArray.from_arrays([0, len(padded)], padded)
        content = pc.binary_join(text_list, b"\n")[0].as_py()
        if drop_punctuation:
            content = content.translate(_PUNCTUATION_TO_SPACES)
        self.data = np.frombuffer(content.lower() if fold_case else content, np.uint8)
        self.text_starts = lengths_to_offsets(
            numbers(pc.binary_length(binary_texts)) + 1
        )
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def texts(self) -> np.ndarray:
        """Return the text index of each word."""
        return segment_ids(self.counts)

    def spellings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the selected words as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)], lengths
        ).view(pa.string())

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of each word."""
        return self.fingerprint_bytes(self.starts, self.ends - self.starts)

    def fingerprint_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Fingerprint byte ranges of `data`, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = lengths.view(np.uint64) * GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + lengths[i]]
            )
        return (hashes >> 1).view(np.int64)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word sliding window, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first, counts), counts


def phrase_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """Fingerprint the `width`-word phrase at each of `starts` with a rolling polynomial hash."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), x))
        for x in (GOLDEN_GAMMA, _GOLDEN_INVERSE)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes.view(np.uint64) * powers, out=prefix_sums[1:])
    return fingerprint(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
    )
