"""Encode texts to token ids with a `tokenizers` definition, caching the ids of common words."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelfit.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten,
    numbers,
    lengths_to_offsets,
)

_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_MARKER = "~"

# Latin letters followed by optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"

# Covers a mix of adjacent word types, separated by every kind of ASCII whitespace.
_PROBE_TEXT = " It's 12  o'clock,\tΟΔΟΣ Α \u0301e\n\n'll ... !? 3 4\r\nNew York!\x0bCafé.'\x0c日本 語 a a \n"


class TextEncoder:
    """Encodes texts without adding special tokens. Null texts produce no ids.

    Some tokenizers encode a word identically regardless of case and of trailing whitespace or
    punctuation. For those, token ids are cached per word up to a size limit, which makes encoding
    several times faster with identical output. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, so disable the library's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = "<u2" if self.n_ids <= 1 << 16 else "<u4"
        marker_ids = self._ids(_MARKER)
        self._marker = marker_ids[0] if len(marker_ids) == 1 else -1
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_words(self._words)
        probe = pa.array([_PROBE_TEXT])
        self.is_wordwise = self._tokenizer.pre_tokenizer is not None and np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_by_word(texts)
            if self.is_wordwise
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in _decode_utf8(texts)]
        return np.fromiter(chain(*ids), self.id_type), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        word_parts = pc.dictionary_encode(_split_trailing_punctuation(words.dictionary))
        ids, lengths = flatten(
            self._ids_of(word_parts.dictionary).take(word_parts.indices)
        )
        ids, lengths = flatten(
            to_list_array(ids, lengths[0::2] + lengths[1::2]).take(words.indices)
        )
        return ids, np.diff(lengths_to_offsets(lengths)[numbers(word_lists.offsets)])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding only cache misses."""
        match_idx = pc.index_in(self._words, value_set=words)
        hit_idx = numbers(match_idx.drop_null())
        is_new = np.ones(len(words), bool)
        is_new[hit_idx] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._word_ids.filter(match_idx.is_valid()), new_ids])
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, np.flatnonzero(is_new)])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, joined by a marker token that delimits each word's ids."""
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = pa.ListArray.from_arrays(batch_offsets, words)
        lines = pc.binary_join(batches, f" {_MARKER} ")
        ids = [np.zeros(0, self.id_type)]
        lengths = [np.zeros(0, np.int64)]
        for batch, line in zip(batches, _decode_utf8(lines), strict=True):
            line_ids = np.array(self._ids(line), self.id_type)
            is_marker = line_ids == self._marker
            if is_marker.sum() == len(batch) - 1:
                marker_gaps = np.diff(
                    np.flatnonzero(is_marker), prepend=-1, append=len(line_ids)
                )
                batch_ids = line_ids[~is_marker]
                batch_lengths = marker_gaps - 1
            else:
                batch_ids, batch_lengths = self._encode_whole(batch.values)
            ids.append(batch_ids)
            lengths.append(batch_lengths)
        return to_list_array(np.concatenate(ids), np.concatenate(lengths))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split plain words into lowercased letters and punctuation; pair other words with ''."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    stripped = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
    lowercased = pc.if_else(is_plain, pc.ascii_lower(words), words)
    stripped_lengths, word_lengths = (
        numbers(pc.binary_length(array)) for array in (stripped, words)
    )
    lengths = np.column_stack(
        [stripped_lengths, word_lengths - stripped_lengths]
    ).ravel()
    return to_binary_array(
        np.frombuffer(lowercased.buffers()[2], np.uint8), lengths
    ).view(pa.string())


def _decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts, replacing invalid UTF-8 (which Spark strings may contain) with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
