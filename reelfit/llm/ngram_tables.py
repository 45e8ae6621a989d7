"""Sharding, discounting and lookup of the n-grams in one order of a Katz backoff model.

An n-gram is a `word` plus a `context`: columns of the preceding words, nearest first. N-grams are
sharded by context, so each context's total and backoff weight can be computed locally. A hot
(`crowded`) context is instead salted by word across shards, with its aggregates stored separately.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelfit.llm.arrays import (
    to_list_array,
    factorize,
    find,
    fingerprint,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from reelfit.llm.shards import Shards, pack, unpack

# Good-Turing estimates replace counts up to this value; higher counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Even reliable counts are discounted by this amount. Otherwise a context with only frequent
# continuations would have no backoff mass, and one unseen word would give a text zero probability.
_RESERVED_MASS = 0.1

# One count class per value up to MAX_DISCOUNTED_COUNT + 1, plus one for all higher counts.
N_CLASSES = MAX_DISCOUNTED_COUNT + 3

TABLE_SCHEMA = "shard long, grams binary, counts binary, weights binary"
NGRAMS_SCHEMA = (
    "word long, context array<long>, count long, probability double, backoff double"
)

# Intermediate table with each shard's partial aggregates for the discounts and hot contexts.
COUNTED_SCHEMA = (
    f"{TABLE_SCHEMA}, n_tokens long, classes array<long>, frequent array<struct<key: long, n: long>>, "
    "crowded array<struct<key: long, total: long, lower: double, classes: array<long>>>"
)


@dataclass(frozen=True)
class Discounts:
    """The discount per count class, which reserves probability mass for unseen n-grams."""

    given_up: np.ndarray

    @classmethod
    def good_turing(cls, count_of_counts: np.ndarray) -> "Discounts":
        """Compute Katz (1987) discounts, whose total over low counts equals the singleton count.

        Falls back to 0.5 where a small or repetitive corpus yields no ratio between 0 and 1.
        """
        n = count_of_counts.astype(float)
        count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
        is_valid = (correction < 1) & (ratio > 0) & (ratio < 1)
        low_count_discounts = np.where(is_valid, count * (1 - ratio), 0.5)
        return cls(np.array([0, *low_count_discounts, _RESERVED_MASS, _RESERVED_MASS]))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.given_up[count_class(counts)]


@dataclass(frozen=True)
class ShardLayout:
    """Assigns n-grams to shards.

    `crowded` holds the fingerprints of hot contexts, which occur more than `crowded_count` times,
    and `sizes` holds their counts. Each is salted into buckets of about `crowded_count`.
    """

    shards: Shards
    crowded_count: int
    crowded: np.ndarray
    sizes: np.ndarray

    def deal(
        self, depth: int, word: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records into shard chunks by n-gram: `word` and the next `depth` columns."""
        context_keys = fingerprint(*columns[:depth])
        shard_ids = self.shards.by_range(context_keys)
        hot_idx = find(context_keys, self.crowded)
        hot_rows = np.flatnonzero(hot_idx >= 0)
        n_salts = (self.sizes // self.crowded_count + 1)[hot_idx[hot_rows]]
        shard_ids[hot_rows] = (
            shard_ids[hot_rows] + fingerprint(word[hot_rows]) % n_salts
        ) % self.shards.count
        return self.shards.deal(shard_ids, word, *columns)


@dataclass(frozen=True)
class Weighting:
    """Global statistics that every shard needs: the discounts and the hot-context aggregates."""

    discounts: Discounts
    crowded: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


class Shard:
    """One row of an order's table, holding a shard's n-grams sorted by context.

    The `grams` column holds the words and contexts, `counts` the n-gram counts and the number of
    n-grams per context, and `weights` one value per context. In a finalized table that value is the
    backoff weight; before that, it is the total lower-order probability of the context's words.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, weighting: Weighting) -> None:
        self._weighting = weighting
        self.counts, self.n_words, self._crowded, hot_keys = unpack(row["counts"][0])
        self._at_crowded = find(hot_keys, weighting.crowded)
        codes, uniques = unpack(row["weights"][0])
        self.weights = uniques.view(np.float64)[codes]
        self.totals = self._per_context(self.counts)
        self.totals[self._crowded] = weighting.totals[self._at_crowded]

    def backoff_weights(self) -> np.ndarray:
        """Compute the backoff weights that make each context's probabilities sum to one."""
        discounted_mass = self._per_context(
            self._weighting.discounts.given_up[count_class(self.counts)]
        )
        backoffs = discounted_mass / self.totals / (1 - self.weights)
        backoffs[self._crowded] = self._weighting.backoffs[self._at_crowded]
        return backoffs

    def _per_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.n_words)[:-1])


class ShardIndex:
    """Looks up n-grams in the finalized shard in `rows`, which has no rows for an empty shard.

    `counts` and `totals` hold the training counts of each n-gram and of its context.
    """

    def __init__(self, rows: pa.Table, weighting: Weighting) -> None:
        self._weighting = weighting
        self._backoffs = np.ones(1)
        self._contexts = self._grams = self.counts = self.totals = np.zeros(0, np.int64)
        if len(rows):
            shard, (word, *context) = Shard(rows, weighting), unpack(rows["grams"][0])
            self._contexts = fingerprint(*context)
            self._backoffs = np.append(shard.weights, 1.0)
            self._grams = (
                fingerprint(word) ^ np.repeat(self._contexts, shard.n_words) >> 1
            )
            self.counts = shard.counts
            self.totals = np.repeat(shard.totals, shard.n_words)

    def find(self, word: np.ndarray, *context: np.ndarray) -> np.ndarray:
        """Return each n-gram's index into `counts` and `totals`, or -1 if unseen in training."""
        return find(fingerprint(word) ^ fingerprint(*context) >> 1, self._grams)

    def backoffs(self, *context: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context, or 1 for an unseen context."""
        context_keys = fingerprint(*context)
        backoffs = self._backoffs[find(context_keys, self._contexts)]
        hot_idx = find(context_keys, self._weighting.crowded)
        backoffs[hot_idx >= 0] = self._weighting.backoffs[hot_idx[hot_idx >= 0]]
        return backoffs


def list_ngrams(
    batches: Iterator[pa.RecordBatch], weighting: Weighting
) -> Iterator[pa.RecordBatch]:
    """Unpack finalized shards into `NGRAMS_SCHEMA` rows."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            shard, (word, *context) = Shard(row, weighting), unpack(row["grams"][0])
            context_idx = segment_ids(shard.n_words)
            context_lengths = np.full(len(word), len(context))
            yield pa.record_batch(
                {
                    "word": word,
                    "context": to_list_array(
                        np.column_stack(context)[context_idx].ravel(), context_lengths
                    ),
                    "count": shard.counts,
                    "probability": weighting.discounts.apply(shard.counts)
                    / shard.totals[context_idx],
                    "backoff": shard.weights[context_idx],
                }
            )


def count_class(counts: np.ndarray) -> np.ndarray:
    """Map each count to its count class."""
    return np.minimum(counts, N_CLASSES - 1)


def pack_weights(weights: np.ndarray) -> bytes:
    """Dictionary-encode the weights at full precision, since many values repeat."""
    return pack(*factorize(weights.view(np.int64)))


def build_counted_shard(
    ngram_columns: Sequence[np.ndarray],
    counts: np.ndarray,
    lower: np.ndarray,
    layout: ShardLayout,
) -> dict[str, object]:
    """Build `COUNTED_SCHEMA` columns from sorted n-grams and their lower-order probabilities."""
    word, *context = ngram_columns
    is_frequent = counts > layout.crowded_count
    classes = count_class(counts)
    frequent_columns = [
        fingerprint(*(column[is_frequent] for column in ngram_columns)),
        counts[is_frequent],
    ]
    starts, n_words = find_runs(*context)
    context, lower = [column[starts] for column in context], np.add.reduceat(
        lower, starts
    )
    context_keys = fingerprint(*context)
    hot_contexts = np.flatnonzero(find(context_keys, layout.crowded) >= 0)
    hot_rows = concat_ranges(starts[hot_contexts], n_words[hot_contexts])
    group_ids = segment_ids(n_words[hot_contexts])
    class_counts = np.bincount(
        group_ids * N_CLASSES + classes[hot_rows],
        minlength=len(hot_contexts) * N_CLASSES,
    )
    hot_aggregates = {
        "key": context_keys[hot_contexts],
        "total": np.bincount(group_ids, counts[hot_rows]).astype(np.int64),
        "lower": lower[hot_contexts],
        "classes": to_list_array(class_counts, np.full(len(hot_contexts), N_CLASSES)),
    }
    return {
        "grams": [pack(word, *context)],
        "counts": [pack(counts, n_words, hot_contexts, context_keys[hot_contexts])],
        "weights": [pack_weights(lower)],
        "n_tokens": [counts.sum()],
        "classes": [np.bincount(classes, minlength=N_CLASSES)],
        "frequent": to_list_array(
            pa.StructArray.from_arrays(frequent_columns, ["key", "n"]),
            [is_frequent.sum()],
        ),
        "crowded": to_list_array(
            pa.record_batch(hot_aggregates).to_struct_array(), [len(hot_contexts)]
        ),
    }
