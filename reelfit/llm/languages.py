"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: each
slot is a bitmask of languages, so ANDing an n-gram's slots gives all languages that contain it.
A text's hits are then counted per bit. Fuller filters have more false positives, so each count is
corrected for its filter's false positive rate before the languages are compared.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    GOLDEN_GAMMA,
    numbers,
    lengths_to_offsets,
    find_runs,
    mix64,
    sum_by_unique_key,
)
from reelfit.llm.words import per_text, split_batches
from reelfit.llm.workspace import Workspace

UNDETERMINED = "und"

_CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"
_SPACE = ord(" ")

# Lookup table from a byte to its bits, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

_CHARS_PER_BLOCK = 1 << 15
_BLOCKS_PER_SORT = 128
_COUNTS_PER_TASK = 1 << 21

# The filters are shipped to every executor, so models above these limits are rejected.
_MAX_FILTER_BYTES = 256 << 20
_MAX_LANGUAGES = 10_000


class NormalizedTexts:
    """A batch of texts normalized to lowercase words, separated and padded by single spaces.

    A word is a run of letters and combining marks. `has_letter` flags texts containing a letter.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = "".join(f" {text} " for text in texts.to_pylist())
        codepoints = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        starts = lengths_to_offsets(numbers(pc.utf8_length(texts)) + 2)[:-1]
        char_counts = np.bincount(codepoints)
        char_map = np.full(len(char_counts), _SPACE, np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for codepoint in np.flatnonzero(char_counts).tolist():
            if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
                char_map[codepoint], is_letter[codepoint] = (
                    ord(chr(codepoint).lower()[0]),
                    category == "L",
                )
        self.has_letter = np.logical_or.reduceat(is_letter[codepoints], starts)
        codepoints = char_map[codepoints]
        keep_mask = codepoints != _SPACE
        keep_mask[1:] |= codepoints[:-1] != _SPACE
        keep_mask[starts] = True
        self._points = codepoints[keep_mask]
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self._texts = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    def ngrams(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, hashes) for all n-grams of up to `longest` characters."""
        for start in range(0, len(self._points), _CHARS_PER_BLOCK):
            block = slice(start, start + _CHARS_PER_BLOCK + longest - 1)
            char_hashes = mix64(self._points[block].astype(np.uint64))
            text_ids = self._texts[block]
            hashes = np.zeros(_CHARS_PER_BLOCK, np.uint64)
            for offset in range(min(longest, len(char_hashes))):
                ends = slice(offset, offset + _CHARS_PER_BLOCK)
                n_starts = len(char_hashes[ends])
                hashes = (
                    hashes[:n_starts] ^ hashes[:n_starts] >> 32
                ) * GOLDEN_GAMMA + char_hashes[ends]
                in_same_text = text_ids[:n_starts] == text_ids[ends]
                if in_same_text.any():
                    yield text_ids[ends][in_same_text], (
                        hashes[in_same_text] >> 1
                    ).view(np.int64)


@dataclass(frozen=True)
class SlicedBloomFilter:
    """Bloom filters of equal shape, where bit j of `masks[i, slot]` belongs to filter 8 i + j.

    `false_positives` holds each filter's false positive rate.
    """

    masks: np.ndarray
    n_probes: int
    false_positives: np.ndarray

    @staticmethod
    def slots(hashes: np.ndarray, n_slots: int, n_probes: int) -> Iterator[np.ndarray]:
        """Yield the slots of 63-bit hashes using double hashing (Kirsch and Mitzenmacher, 2006)."""
        step = hashes >> 32 | 1
        for _ in range(n_probes):
            yield hashes & n_slots - 1
            hashes = hashes + step

    @classmethod
    def bits_of(cls, hashes: np.ndarray, n_slots: int, n_probes: int) -> bytes:
        """Build a single Bloom filter from `hashes`, packed at eight slots per byte."""
        is_set = np.zeros(n_slots, bool)
        for slots in cls.slots(hashes, n_slots, n_probes):
            is_set[slots] = True
        return np.packbits(is_set).tobytes()

    @classmethod
    def of(
        cls, filters: Sequence[bytes], n_slots: int, n_probes: int
    ) -> "SlicedBloomFilter":
        """Combine packed filters from `bits_of` into one bit-sliced filter."""
        masks = np.zeros((-(-len(filters) // 8), n_slots), np.uint8)
        fill_ratios = np.zeros(len(filters))
        for i, packed in enumerate(filters):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_slots)
            masks[i // 8] |= bits << i % 8
            fill_ratios[i] = bits.mean()
        return cls(masks, n_probes, fill_ratios**n_probes)

    def count(self, group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Count how many of each group's hashes hit each filter."""
        slots = list(self.slots(hashes, self.masks.shape[1], self.n_probes))
        counts = []
        bin_offsets = group_ids.astype(np.intp) << 8
        for masks in self.masks:
            hit_masks = np.bitwise_and.reduce(
                [masks.take(probe_slots) for probe_slots in slots]
            )
            # Count identical masks first, so each is unpacked only once per group.
            mask_counts = np.bincount(
                bin_offsets | hit_masks, minlength=bin_offsets.max() + 256
            )
            counts.append(mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS)
        return np.hstack(counts)[:, : len(self.false_positives)]

    def corrected(self, hits: np.ndarray, n_queries: np.ndarray) -> np.ndarray:
        """Estimate the number of true positives in `hits[group, filter]`."""
        excess_hits = np.maximum(hits - n_queries[:, None] * self.false_positives, 0)
        return excess_hits / np.maximum(1 - self.false_positives, np.finfo(float).eps)


@dataclass(frozen=True)
class LanguageModel:
    """The `languages`, in descending order of training data size, and their n-gram filters."""

    languages: Sequence[str]
    filters: SlicedBloomFilter
    longest: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and `score`, computed only from each row's full `text`.

        The score is the top language's margin over the runner-up, as a fraction of the n-grams the
        runner-up does not match: 0 for a tie and 1 for a full match. Ties go to the language with
        more training data. Texts that are null or have no letters get `und` with a score of 0, as
        do all texts if the model has no languages. Duplicate rows and other columns are preserved.
        Empty input gives empty output.
        """
        scored = docs.withColumn(
            "score", per_text(self.judge, "lang string, p double", _CLEAN_TEXT_EXPR)
        )
        return scored.withColumns(
            {"lang_pred": F.col("score.lang"), "score": F.col("score.p")}
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score of each text. `texts` must not contain nulls."""
        normalized = NormalizedTexts(texts)
        best_idx = np.zeros(len(texts), np.int64)
        margin = np.zeros(len(texts))
        if self.languages:
            matches, n_ngrams = self.matches(normalized)
            # Pad with a zero so there is a runner-up even with only one language.
            runner_up, top = np.sort(np.pad(matches, [(0, 0), (0, 1)]))[:, -2:].T
            best_idx = np.where(
                normalized.has_letter, matches.argmax(axis=1), len(self.languages)
            )
            margin = (
                normalized.has_letter
                * (top - runner_up)
                / np.maximum(n_ngrams - runner_up, 1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, margin.clip(0, 1)], ["lang", "p"])

    def matches(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram matches per language, and its total n-gram count."""
        hits = np.zeros((len(normalized.has_letter), len(self.languages)), np.int64)
        n_ngrams = np.zeros(len(hits), np.int64)
        for text_ids, hashes in normalized.ngrams(self.longest):
            id_range = np.arange(text_ids[0], text_ids[-1] + 1, dtype=text_ids.dtype)
            hits[id_range] += self.filters.count(text_ids - text_ids[0], hashes)
            n_ngrams[id_range] += np.diff(
                np.searchsorted(text_ids, id_range), append=len(text_ids)
            )
        return self.filters.corrected(hits, n_ngrams).round(6), n_ngrams


def fit_language_model(
    docs: DataFrame,
    longest: int = 4,
    min_share: float = 2e-6,
    min_ratio: float = 0.2,
    n_slots: int = 1 << 21,
    n_probes: int = 2,
) -> LanguageModel:
    """Fit a model on the full texts of `docs` (text, lang), using 1- to `longest`-character n-grams.

    In a large corpus, nearly every n-gram occurs in every language. A language's filter therefore
    includes only n-grams whose relative frequency is at least `min_share`, which also bounds their
    number, and at least `min_ratio` times that in any other language. `n_slots` must be a power
    of two.

    Rows with a null lang or no letters are skipped, and duplicate rows are each counted. Other
    columns are ignored. Empty input gives a model with no languages.
    """
    if min(longest, n_probes, n_slots) < 1 or n_slots & n_slots - 1 or min_share <= 0:
        raise ValueError(
            "Sizes and shares must be positive, and n_slots a power of two."
        )
    texts = docs.selectExpr("string(lang)", f"{_CLEAN_TEXT_EXPR} AS text").filter(
        "lang IS NOT NULL"
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, longest=longest), "lang string, ngram long, n long"
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.stage(
            partial_counts.groupBy("ngram", "lang").agg(F.sum("n").alias("n"))
        )
        totals = _total_ngrams_by_language(
            counts, min(8 * _MAX_FILTER_BYTES // n_slots, _MAX_LANGUAGES)
        )
        totals_map = F.map_from_arrays(
            F.lit(list(totals)), F.lit(list(totals.values()))
        )
        share = F.col("n") / totals_map.cast("map<string, long>")[F.col("lang")]
        selected_ngrams = (
            counts.select("lang", "ngram", share.alias("share"))
            .filter(F.col("share") >= min_share)
            .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
            .filter(F.col("share") >= min_ratio * F.col("greatest"))
        )

        def build_filter(ngrams: pa.Table) -> pa.Table:
            bits = SlicedBloomFilter.bits_of(
                numbers(ngrams["ngram"]), n_slots, n_probes
            )
            return pa.table({"lang": ngrams["lang"][:1], "bits": [bits]})

        by_language = selected_ngrams.select("lang", "ngram").groupBy("lang")
        bits_by_lang = dict(
            by_language.applyInArrow(build_filter, "lang string, bits binary").collect()
        )
    empty_filter = SlicedBloomFilter.bits_of(np.zeros(0, np.int64), n_slots, n_probes)
    filters = SlicedBloomFilter.of(
        [bits_by_lang.get(lang, empty_filter) for lang in totals], n_slots, n_probes
    )
    return LanguageModel(list(totals), filters, longest)


def _total_ngrams_by_language(counts: DataFrame, most: int) -> dict[str, int]:
    """Return the total n-gram count per language, in descending order."""
    totals = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    if len(top_rows := totals.take(most + 1)) > most:
        raise ValueError("There are too many languages for filters with so many slots.")
    return dict(top_rows)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating within the task as far as memory allows."""
    buffers: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for lang, hashes in _ngrams_by_language(batches, longest):
        hashes.sort()
        starts, counts = find_runs(hashes)
        buffers.setdefault(lang, []).append((hashes[starts], counts))
        if (
            sum(len(counts) for buffer in buffers.values() for _, counts in buffer)
            > _COUNTS_PER_TASK
        ):
            yield from (
                _merge_counts(lang, buffers.pop(lang)) for lang in list(buffers)
            )
    yield from (_merge_counts(lang, buffer) for lang, buffer in buffers.items())


def _ngrams_by_language(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield n-gram hashes by language, at most a few million at a time even for long texts."""
    for batch in split_batches(batches):
        batch = batch.filter(pc.match_substring_regex(batch["text"], r"\pL"))
        for lang in batch["lang"].unique():
            normalized = NormalizedTexts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for blocks in batched(normalized.ngrams(longest), _BLOCKS_PER_SORT):
                yield lang.as_py(), np.concatenate([hashes for _, hashes in blocks])


def _merge_counts(
    lang: str, partial_counts: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    hashes, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    unique_idx, sums = sum_by_unique_key([hashes], counts)
    columns = [pa.repeat(lang, len(sums)), hashes[unique_idx], sums]
    return pa.record_batch(columns, ["lang", "ngram", "n"])
