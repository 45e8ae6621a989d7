"""Remove passages duplicated across documents using a sparse word-level suffix array.

In each window of `min_words` consecutive words, the minimizer is the position whose *key* (the
n-gram starting there) has the smallest hash (Grabowski and Raniszewski, "Sampling the suffix array
with minimizers", 2015). Sampling depends only on content, so every copy of a passage yields the
same suffixes, about one in thirteen.

Suffixes whose key occurs in multiple documents are bucketed by key and sorted twice: by the
following words and by the preceding words. Comparing adjacent suffixes in each order gives the
match length to the right and left, and a match of at least `min_words` is a duplicate. There are no
false negatives. Hot keys that exceed one bucket are extended to full windows first, then grouped by
window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_binary_array,
    count_pairs,
    factorize,
    find,
    flatten,
    from_binary_array,
    numbers,
    concat_ranges,
    find_runs,
)
from reelfit.llm.corpus import deduplicate_by_key
from reelfit.llm.key_filter import join_with_key_filter
from reelfit.llm.words import Words, phrase_fingerprints, split_batches
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup
from reelfit.session import get_rows_per_slice

_SUFFIXES_SCHEMA = (
    "key long, doc_id long, position long, least_left long, most_left long, "
    "preceding binary, following binary"
)
_SPANS_SCHEMA = "doc_id long, start long, stop long"

# Suffix rows include their context words, so a bucket holds fewer rows than a regular slice.
_BUCKETS_PER_SLICE = 4


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a lower doc_id.

    Words are compared by case-sensitive hash, ignoring the whitespace between them. The first
    document containing a passage keeps it. `text` is overwritten; texts with no cross-document
    duplicates are unchanged, including null, empty and self-repeating texts. Two columns are added
    or replaced: `removed`, the removed spans as `start` and `stop` word offsets into the original
    text, and `n_removed`, the number of words removed. Other columns are preserved, and empty input
    produces empty output.

    Rows are deduplicated by id, keeping the maximum text. Rows with a null id are dropped.
    """
    docs = deduplicate_by_key(docs.drop("removed"))
    spans = _find_repeated_spans(
        docs.selectExpr("bigint(doc_id)", "string(text)"), _SuffixSampler(min_words)
    )
    docs_with_spans = join_with_key_filter(spans, docs)
    empty_spans = F.array().cast(docs_with_spans.schema["removed"].dataType)
    affected_text = F.when(F.isnotnull("removed"), F.col("text").cast("binary"))
    # Nondeterministic so that a downstream filter on text does not rerun the UDF in another worker.
    cleaned_text = (
        F.arrow_udf(_remove_spans, "binary")
        .asNondeterministic()(affected_text, "removed")
        .cast("string")
    )
    n_removed = (
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return docs_with_spans.withColumns(
        {
            "text": F.coalesce(cleaned_text, "text"),
            "n_removed": F.coalesce(F.expr(n_removed), F.lit(0)),
            "removed": F.coalesce("removed", empty_spans),
        }
    )


@dataclass(frozen=True)
class _SampledSuffixes:
    """The sampled suffixes of a batch, each with the range of windows it is the minimizer of."""

    words: np.ndarray
    at: np.ndarray
    key: np.ndarray
    text: np.ndarray
    position: np.ndarray
    most_left: np.ndarray
    n_windows: np.ndarray


@dataclass(frozen=True)
class _SuffixSampler:
    """Samples suffixes so that every window of `min_words` words contains a complete key."""

    min_words: int

    def __post_init__(self) -> None:
        if self.min_words < 2:
            raise ValueError("A passage needs at least two words.")

    @property
    def key_words(self) -> int:
        return self.min_words // 2

    @property
    def margin(self) -> int:
        """The number of words in a window outside its key, left and right combined."""
        return self.min_words - self.key_words

    def retain(
        self, texts: pa.Array, key_filter: np.ndarray | None = None
    ) -> _SampledSuffixes:
        words = Words(texts, fold_case=False)
        word_hashes = words.fingerprints()
        key_offsets = np.arange(max(len(word_hashes) - self.key_words + 1, 0))
        keys = phrase_fingerprints(word_hashes, key_offsets, self.key_words)
        # Sliding-window minimum by doubling. The offset in the low bits breaks ties to the left.
        window_min = keys >> 32 << 32 | key_offsets
        covered = 0
        while covered < self.margin:
            step = min(covered + 1, self.margin - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        window_starts, _ = words.window_starts(self.min_words)
        minimizers = window_min[window_starts] & 0xFFFFFFFF
        run_starts, n_windows = find_runs(minimizers)
        if key_filter is not None:
            in_filter = find(keys[minimizers[run_starts]], key_filter) >= 0
            run_starts = run_starts[in_filter]
            n_windows = n_windows[in_filter]
        offsets = minimizers[run_starts]
        text_idx = np.searchsorted(words.first, offsets, side="right") - 1
        position = offsets - words.first[text_idx]
        max_left = offsets - window_starts[run_starts]
        return _SampledSuffixes(
            word_hashes, offsets, keys[offsets], text_idx, position, max_left, n_windows
        )

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of sampled suffixes, `n`, per document and key."""
        for batch in split_batches(batches):
            sampled = self.retain(batch["text"])
            codes, keys = factorize(sampled.key)
            text_idx, key_idx, counts = count_pairs(sampled.text, codes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "key": keys[key_idx],
                    "n": counts,
                }
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield suffixes matching `keys`, with 32-bit hashes of the context words on each side."""
        context_offsets = np.arange(self.margin)
        for batch in split_batches(batches):
            sampled = self.retain(batch["text"], flatten(batch["keys"])[0])
            word_hashes = sampled.words.astype("<u4")
            offsets = sampled.at[:, None]
            lengths = np.full(len(offsets), self.margin)
            preceding = word_hashes.take(offsets - 1 - context_offsets, mode="clip")
            following = word_hashes.take(
                offsets + self.key_words + context_offsets, mode="clip"
            )
            yield pa.record_batch(
                {
                    "key": sampled.key,
                    "doc_id": batch["doc_id"].take(sampled.text),
                    "position": sampled.position,
                    "least_left": sampled.most_left - sampled.n_windows + 1,
                    "most_left": sampled.most_left,
                    "preceding": to_binary_array(preceding, lengths),
                    "following": to_binary_array(following, lengths),
                }
            )

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each suffix matching `keys` into one row per window it is the minimizer of."""
        for batch in split_batches(batches):
            sampled = self.retain(batch["text"], flatten(batch["keys"])[0])
            window_starts = concat_ranges(
                sampled.at - sampled.most_left, sampled.n_windows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(sampled.text, sampled.n_windows)
                    ),
                    "start": concat_ranges(
                        sampled.position - sampled.most_left, sampled.n_windows
                    ),
                    "key": np.repeat(sampled.key, sampled.n_windows),
                    "match": phrase_fingerprints(
                        sampled.words, window_starts, self.min_words
                    ),
                }
            )

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Return, per suffix, the span of its windows that also occur under a lower doc_id."""
        key, doc_id, position, min_left, max_left = (
            numbers(bucket[name])
            for name in ("key", "doc_id", "position", "least_left", "most_left")
        )
        left_sorted, right_sorted = (
            _SortedSuffixes(
                key, from_binary_array(bucket[side], "<u4")[0].reshape(len(key), -1)
            )
            for side in ("preceding", "following")
        )
        start, stop = position.copy(), position.copy()
        for n_left in range(self.margin + 1):
            candidates = np.flatnonzero((min_left <= n_left) & (n_left <= max_left))
            left_groups = left_sorted.intervals(n_left)[candidates]
            right_groups = right_sorted.intervals(self.margin - n_left)[candidates]
            match_ids, unique_matches = factorize(left_groups << 32 | right_groups)
            min_doc_id = np.full(len(unique_matches), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_id, match_ids, doc_id[candidates])
            duplicates = candidates[doc_id[candidates] > min_doc_id[match_ids]]
            start[duplicates] = position[duplicates] - n_left
            stop[duplicates] = np.maximum(
                stop[duplicates], start[duplicates] + self.min_words
            )
        return pa.table({"doc_id": doc_id, "start": start, "stop": stop}).filter(
            stop > start
        )


class _SortedSuffixes:
    """Suffixes sorted by key and context words, with their longest common prefix (LCP) array."""

    def __init__(self, key: np.ndarray, words: np.ndarray) -> None:
        rows = np.column_stack([factorize(key)[0].astype(words.dtype), words])
        self._order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel())
        rows = rows[self._order]
        mismatches = np.column_stack(
            [rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)]
        )
        self._common_words = np.append(0, mismatches.argmax(axis=1)) - 1

    def intervals(self, n_words: int) -> np.ndarray:
        """Return an LCP interval id per suffix, grouping by key and the first `n_words` words."""
        interval_ids = np.empty(len(self._order), np.int64)
        interval_ids[self._order] = np.cumsum(self._common_words < n_words)
        return interval_ids


def _find_repeated_spans(texts: DataFrame, sampler: _SuffixSampler) -> Lookup:
    """Return a lookup of merged duplicate spans, `removed`, for each document that has any."""
    spark = texts.sparkSession
    rows_per_bucket = get_rows_per_slice(spark) // _BUCKETS_PER_SLICE + 1
    with Workspace(spark) as workspace:
        doc_keys = workspace.stage(
            texts.mapInArrow(sampler.keys, "doc_id long, key long, n long")
        )
        key_counts = doc_keys.groupBy("key").agg(
            F.count("*").alias("n_docs"), F.sum("n").alias("total")
        )
        shared_keys = Lookup.of(
            workspace.stage(key_counts.filter("n_docs > 1").drop("n_docs")),
            "key",
            n_suffixes="coalesce(sum(total), 0)",
            n_crowded=f"count_if(total > {rows_per_bucket})",
        )

        def get_texts_with_keys(condition: str) -> DataFrame:
            matched_keys = shared_keys.join(doc_keys, "inner").filter(condition)
            keys_by_doc = workspace.stage(
                matched_keys.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
            )
            return join_with_key_filter(
                Lookup.of(keys_by_doc, "doc_id"), texts, "inner"
            )

        regular_key_texts = get_texts_with_keys(f"total <= {rows_per_bucket}")
        suffixes = regular_key_texts.mapInArrow(sampler.suffixes, _SUFFIXES_SCHEMA)
        bucket_id = F.col("key") % (
            shared_keys.totals["n_suffixes"] // rows_per_bucket + 1
        )
        buckets = suffixes.withColumn("bucket", bucket_id).groupBy("bucket")
        spans = buckets.applyInArrow(
            lambda bucket: sampler.repeats(bucket), _SPANS_SCHEMA
        )
        if shared_keys.totals["n_crowded"]:
            hot_key_texts = get_texts_with_keys(f"total > {rows_per_bucket}")
            spans = spans.union(
                _find_hot_key_repeats(workspace, hot_key_texts, sampler)
            )
        return Lookup.of(workspace.keep(_merge_spans(spans)), "doc_id")


def _find_hot_key_repeats(
    workspace: Workspace, texts: DataFrame, sampler: _SuffixSampler
) -> DataFrame:
    """Find duplicate spans for hot keys. Partial aggregation finds each match's first document."""
    schema = "doc_id long, start long, key long, match long"
    matches = workspace.stage(texts.mapInArrow(sampler.extensions, schema))
    doc_id_bounds = (
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    shared_matches = (
        matches.groupBy("key", "match")
        .agg(*doc_id_bounds)
        .filter("first_doc < last_doc")
    )
    duplicates = (
        Lookup.build(shared_matches, "key", "match")
        .join(matches, "inner")
        .filter("doc_id > first_doc")
    )
    return duplicates.selectExpr(
        "doc_id", "start", f"start + {sampler.min_words} AS stop"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("island", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and the whitespace after it, or before it if the span ends the text."""
    results = []
    for batch in split_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words(batch["text"], fold_case=False)
        for text_idx, text_spans in enumerate(batch["spans"].to_pylist()):
            if text_spans is None:
                results.append(None)
                continue
            first_word = words.first[text_idx]
            text_end = words.text_starts[text_idx + 1] - 1
            word_starts = np.append(
                words.starts[first_word : first_word + words.counts[text_idx]], text_end
            )
            cut_offsets = word_starts[
                [span[bound] for span in text_spans for bound in ("start", "stop")]
            ]
            keep_ranges = np.concatenate(
                [[words.text_starts[text_idx]], cut_offsets, [text_end]]
            ).reshape(-1, 2)
            cleaned = b"".join(words.data[start:stop] for start, stop in keep_ranges)
            results.append(cleaned.rstrip() if cut_offsets[-1] == text_end else cleaned)
    return pa.array(results, pa.binary())
