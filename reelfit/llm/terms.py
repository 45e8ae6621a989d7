"""Extract terms from document passages and select the terms associated with a label.

A term is a whole word or a *stem*, the first few bytes of a word. Stems let what is learned about
one word form generalize to others. Words are case-insensitive and also split on ASCII punctuation.

Texts are split into *passages* with 50% overlap, so nearby words always share a passage regardless
of their position. A passage's terms do not depend on the length of the surrounding text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    count_pairs,
    factorize,
    numbers,
    lengths_to_offsets,
    sum_by_unique_key,
)
from reelfit.llm.shards import CHUNKS_SCHEMA, Shards, records
from reelfit.llm.words import LARGE_BATCH_BYTES, Words, split_batches

PASSAGE_WORDS = 100

# Size of the term hash space. Caps a TermSet at 64 MB regardless of the number of terms.
N_SLOTS = 1 << 22

# Offsets of the fingerprint fields that select which bits a term sets in its slot's Bloom filter.
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50, 56)

_STEM_BYTES = (4, 5, 6, 7)
_BYTES_PER_RECORD = 24

# Fixed-point scale factor for summing text weights as integers.
_STEPS = 64


@dataclass(frozen=True)
class TermSet:
    """An approximate set of terms, stored as sorted hash `slots` with one Bloom filter per slot.

    There are no false negatives. The Bloom filters in `masks` limit the false positive rate to
    about one in 100,000 for a million members.
    """

    slots: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray) -> "TermSet":
        """Build a set from term fingerprints."""
        slots, slot_idx = np.unique(terms % N_SLOTS, return_inverse=True)
        masks = np.zeros(len(slots), np.int64)
        np.bitwise_or.at(masks, slot_idx, _bloom_masks(terms))
        return cls(slots, masks)

    @classmethod
    def of_table(cls, terms: DataFrame) -> "TermSet":
        """Build a set from the `term` column, aggregated in Spark to at most one row per slot."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(term, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        slot_masks = terms.groupBy((F.col("term") % N_SLOTS).alias("slot")).agg(
            F.bit_or(F.expr(mask_sql))
        )
        return cls(*map(numbers, slot_masks.toArrow().sort_by("slot").columns))

    def __len__(self) -> int:
        return len(self.slots)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the fingerprints found in the set, and their slot indices."""
        candidates = np.flatnonzero(
            self._occurs[terms & len(self._occurs) - 1] & (terms >= 0)
        )
        slots = terms[candidates] % N_SLOTS
        masks = _bloom_masks(terms[candidates])
        slot_idx = np.searchsorted(self.slots[:-1], slots)
        is_member = (self.slots[slot_idx] == slots) & (
            self.masks[slot_idx] & masks == masks
        )
        return candidates[is_member], slot_idx[is_member]

    @cached_property
    def _occurs(self) -> np.ndarray:
        """A prefilter on the slots' low bits that rejects most non-members faster than a search."""
        bitmap = np.zeros(min(64 << len(self).bit_length(), N_SLOTS), bool)
        bitmap[self.slots % len(bitmap)] = True
        return bitmap


class Terms:
    """The terms extracted from a batch of texts.

    `words` holds the fingerprints of the distinct whole words. `forms` stacks these with one row
    per stem length, using -1 where a word is too short. `lengths` holds the word count per text.
    Passages are numbered across the batch; text i covers `passages[i]` up to `passages[i + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, drop_punctuation=True)
        self._text = words.texts()
        self._first = words.first
        self.lengths = words.counts
        self.passages = lengths_to_offsets(
            np.maximum((self.lengths - 1) // (PASSAGE_WORDS // 2), 1)
        )
        self._code, unique_hashes = factorize(words.fingerprints())
        representative_idx = np.empty(len(unique_hashes), np.int64)
        representative_idx[self._code] = np.arange(len(self._code))
        # Lowercasing non-ASCII letters is slow, so do it only once per distinct word.
        lowercased = Words(pc.utf8_lower(words.spellings(representative_idx)))
        starts = lowercased.starts
        lengths = lowercased.ends - lowercased.starts
        self.words = lowercased.fingerprints()
        forms = [self.words]
        for width in _STEM_BYTES:
            stems = (
                lowercased.fingerprint_bytes(starts, np.minimum(lengths, width)) ^ width
            )
            forms.append(np.where(lengths > width, stems, -1))
        self.forms = np.stack(forms)

    def among(self, term_set: TermSet) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (passage, slot index) pairs for the terms found in `term_set`."""
        pairs = []
        for forms in self.forms:
            member_codes, slot_idx = term_set.find(forms)
            passage_idx, word_codes = self._uses(member_codes)
            pairs.append(
                np.stack(
                    [passage_idx, slot_idx[np.searchsorted(member_codes, word_codes)]]
                )
            )
        return count_pairs(*np.concatenate(pairs, axis=1))[:2]

    def listed_in(self, lexicons: Sequence[TermSet]) -> np.ndarray:
        """Return a word-by-lexicon mask of whether the lexicon has the word or one of its stems."""
        membership = np.zeros((len(self.words), len(lexicons)), bool)
        for lexicon_idx, lexicon in enumerate(lexicons):
            membership[
                lexicon.find(self.forms.ravel())[0] % max(len(self.words), 1),
                lexicon_idx,
            ] = True
        return membership

    def count(self, membership: np.ndarray) -> np.ndarray:
        """Count distinct matching words per passage for each column of a `listed_in` mask."""
        passage_idx, word_codes = self._uses(np.flatnonzero(membership.any(axis=1)))
        counts = np.zeros((self.passages[-1], membership.shape[1]), np.int64)
        np.add.at(counts, passage_idx, membership[word_codes])
        return counts

    def per_text(self, passage_values: np.ndarray) -> np.ndarray:
        """Return the maximum passage value for each text."""
        return np.maximum.reduceat(passage_values, self.passages[:-1])

    def tally(self, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return every term with the sums of the integer `weights` of the texts containing it."""
        term_totals = []
        for forms in self.forms:
            term_codes, terms = factorize(forms)
            occurrences = np.flatnonzero((forms >= 0)[self._code])
            text_idx, term_idx, _ = count_pairs(
                self._text[occurrences], term_codes[self._code[occurrences]]
            )
            sums = (
                np.bincount(term_idx, weight[text_idx], len(terms)).astype(np.int64)
                for weight in weights
            )
            term_totals.append(np.stack([terms, *sums])[:, terms >= 0])
        return tuple(np.concatenate(term_totals, axis=1))

    def _uses(self, word_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, word code) pairs for occurrences of the given words."""
        is_selected = np.zeros(len(self.words), bool)
        is_selected[word_codes] = True
        occurrences = np.flatnonzero(is_selected[self._code])
        text_idx = self._text[occurrences]
        first_passage = self.passages[text_idx]
        last_passage = self.passages[text_idx + 1] - 1
        stride_idx = first_passage + (occurrences - self._first[text_idx]) // (
            PASSAGE_WORDS // 2
        )
        passage_idx = np.clip(
            [stride_idx - 1, stride_idx], first_passage, last_passage
        ).ravel()
        return count_pairs(passage_idx, np.tile(self._code[occurrences], 2))[:2]


def select_informative_terms(
    df: DataFrame, n_bytes: int, min_positive_rate: float
) -> DataFrame:
    """Select terms in two or more positive texts with a positive rate >= `min_positive_rate`.

    Counts every term in `df` (text, n, positive), whose texts total about `n_bytes`. Each row
    represents `n` texts, of which `positive` are positive. The result has both sums per `term`.
    """
    shards = Shards.holding(df.sparkSession, n_bytes // _BYTES_PER_RECORD)

    def shard_term_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=LARGE_BATCH_BYTES):
            scaled_weights = (
                np.rint(_STEPS * np.asarray(batch[name])) for name in ("n", "positive")
            )
            term_counts = Terms(batch["text"]).tally(*scaled_weights)
            order = np.argsort(term_counts[0])
            yield shards.deal(
                shards.by_range(term_counts[0][order]), *(x[order] for x in term_counts)
            )

    def aggregate_and_filter(chunks: pa.Table) -> pa.Table:
        terms, *counts = records(chunks)
        unique_idx, *scaled_sums = sum_by_unique_key([terms], *counts)
        n, positive = np.divide(scaled_sums, _STEPS)
        term_counts = pa.table(
            {"term": terms[unique_idx], "n": n, "positive": positive}
        )
        return term_counts.filter(
            (positive > 1.5) & (positive >= min_positive_rate * n)
        )

    grouped_chunks = shards.gather(
        df.select("text", "n", "positive").mapInArrow(shard_term_counts, CHUNKS_SCHEMA)
    )
    return grouped_chunks.applyInArrow(
        aggregate_and_filter, "term long, n double, positive double"
    )


def _bloom_masks(terms: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (terms >> shift & 63) for shift in _BLOOM_HASH_SHIFTS]
    )
