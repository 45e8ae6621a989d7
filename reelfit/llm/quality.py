"""Document quality classifier: calibrated kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, NIPS 2007), so fitting only
requires their normal equations, which are accumulated per partition and then summed by Spark.
Isotonic regression maps ridge scores to probabilities. It is fitted on leave-one-out scores, so no
separate calibration set is needed and all labelled rows are used for training.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_list_array,
    count_pairs,
    factorize,
    flatten,
    segment_ids,
    find_runs,
)
from reelfit.llm.corpus import build_label_lookup
from reelfit.llm.words import Words, per_text, phrase_fingerprints
from reelfit.llm.workspace import Workspace

# Byte classes whose relative frequencies are used as statistics: uppercase letters, digits, spaces
# and tabs, newlines, periods and commas, other punctuation, symbols, and non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    b"!?:;",
    b"#$%&*+<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)

_RIDGE_PENALTIES = np.logspace(-3, 1, 9)
_BINS_PER_UNIT = 500
_ROWS_PER_BATCH = 2048
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, scale: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel exp(-|(x - y) / scale|**2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(mean), n_features)) / scale[:, None]
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` with `base_rate` as the intercept, and the knots of the calibration curve.

    A Gaussian kernel does not extrapolate beyond its training data, so each statistic is first
    clipped to its `limits`, the minimum and maximum observed in the labelled texts.
    """

    base_rate: float
    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None
    limits: np.ndarray | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of high quality, computed from `text` alone.

        Texts are never truncated and null is treated as empty, so identical texts get the same
        score regardless of id. Other columns are preserved, and empty input produces empty output.
        """
        if self.features is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        return docs.withColumn("score", per_text(self._probabilities, "double"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        statistics = document_statistics(texts).clip(*self.limits)
        chunks = np.array_split(statistics, len(statistics) // _ROWS_PER_BATCH + 1)
        ridge_scores = np.concatenate(
            [self.features(chunk) @ self.weights for chunk in chunks]
        )
        # Round off floating-point noise: a matmul's low bits depend on the other rows in the batch.
        return pa.array(
            np.interp(np.round(self.base_rate + ridge_scores, 8), *self.curve)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    n_features: int = 512,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text) with 0/1 `labels` (doc_id, `column`).

    The kernel width is `bandwidth` times the root mean square distance of the standardized
    statistics from their mean. The ridge penalty is chosen by generalized cross-validation. Null
    ids and labels are ignored, multiple labels for an id are averaged, and documents are not
    deduplicated. With no labels every score is 0.5; with a single class it is that class's label.
    """
    label_lookup = build_label_lookup(labels, column)
    # Drop unlabelled texts early if that needs no shuffle; otherwise shuffle only the statistics.
    texts = label_lookup.join(docs, "left_semi") if label_lookup.is_small else docs
    stats_df = texts.select(
        "doc_id", per_text(_compute_statistics_array, "array<double>").alias("x")
    )
    with Workspace(docs.sparkSession) as workspace:
        labelled = label_lookup.join(stats_df, "inner", docs.select("doc_id"))
        examples = workspace.stage(labelled.select("x", "label"))
        n_rows, means, stds, limits = _compute_moments(examples)
        if not n_rows or not stds[-1]:
            return QualityModel(float(means[-1]) if n_rows else 0.5)
        base_rate = float(means[-1])
        feature_stds = np.where(stds[:-1] > 1e-9, stds[:-1], 1.0)
        scale = feature_stds * bandwidth * np.sqrt(len(feature_stds))
        features = FourierFeatures.draw(means[:-1], scale, n_features, seed)
        examples = examples.coalesce(n_rows // _ROWS_PER_TASK + 1)
        inverse, weights = _solve(
            _normal_equations(examples, features, base_rate), n_rows
        )
        loo_scorer = partial(
            _score_leave_one_out,
            features=features,
            base_rate=base_rate,
            inverse=inverse,
            weights=weights,
        )
        curve = _calibrate(
            examples.mapInArrow(loo_scorer, "score double, label double")
        )
    return QualityModel(base_rate, features, weights, curve, limits[:, :-1])


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of length, character, word, line and repetition statistics per text."""
    words = Words(texts, fold_case=False)
    fingerprints = words.fingerprints()
    columns = [
        *_byte_statistics(words),
        *_word_statistics(words, fingerprints),
        *_line_statistics(words, fingerprints),
    ]
    return np.column_stack(columns)


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `values` (pool adjacent violators)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (prev_mean * prev_weight + mean * weight) / (prev_weight + weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _byte_statistics(words: Words) -> list[np.ndarray]:
    bounds = zip(words.text_starts[:-1], words.text_starts[1:] - 1, strict=True)
    counts = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in bounds]
    )
    n_bytes = counts.sum(axis=1)
    freqs = counts / np.maximum(n_bytes, 1)[:, None]
    entropy = -(freqs * np.log(np.maximum(freqs, 1e-300))).sum(axis=1)
    class_stats = [
        np.sqrt(freqs[:, list(byte_class)].sum(axis=1)) for byte_class in _BYTE_CLASSES
    ]
    return [np.log1p(n_bytes), entropy, *class_stats]


def _word_statistics(words: Words, fingerprints: np.ndarray) -> list[np.ndarray]:
    text_idx = words.texts()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(n_words)) / n_words

    pair_text_idx, _, term_freqs = count_pairs(text_idx, factorize(fingerprints)[0])
    max_repeats = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_repeats, pair_text_idx, term_freqs - 1)
    is_consecutive_repeat = np.ones(len(text_idx))
    is_consecutive_repeat[find_runs(text_idx, fingerprints)[0]] = 0
    starts, n_trigrams = words.window_starts(3)
    return [
        np.log1p(mean_per_text(lengths)),
        mean_per_text(lengths <= 3),
        np.sqrt(mean_per_text(lengths > 20)),
        np.bincount(pair_text_idx, term_freqs - 1, len(n_words)) / n_words,
        max_repeats / n_words,
        mean_per_text(is_consecutive_repeat),
        _duplicate_fraction(phrase_fingerprints(fingerprints, starts, 3), n_trigrams),
    ]


def _line_statistics(words: Words, fingerprints: np.ndarray) -> list[np.ndarray]:
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    bounds = np.unique(np.append(line_breaks, 0))
    line_starts = bounds[:-1]
    n_words = np.diff(bounds)
    text_idx = words.texts()[line_starts]
    n_lines = np.bincount(text_idx, minlength=len(words.counts))
    ends_sentence = np.isin(words.data[words.ends[bounds[1:] - 1] - 1], _SENTENCE_ENDS)
    return [
        np.log1p(words.counts / np.maximum(n_lines, 1)),
        np.bincount(text_idx, ends_sentence, len(n_lines)) / np.maximum(n_lines, 1),
        _duplicate_fraction(
            phrase_fingerprints(fingerprints, line_starts, n_words), n_lines
        ),
    ]


def _duplicate_fraction(values: np.ndarray, per_text_counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's values that duplicate an earlier value in that text."""
    text_idx, _, counts = count_pairs(
        segment_ids(per_text_counts), factorize(values)[0]
    )
    return np.bincount(text_idx, counts - 1, len(per_text_counts)) / np.maximum(
        per_text_counts, 1
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    statistics = document_statistics(texts)
    return to_list_array(statistics.ravel(), np.full(*statistics.shape))


def _compute_moments(
    examples: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count and the mean, stddev and min/max of each statistic and the label."""
    values = examples.select(F.posexplode(F.array_append("x", F.col("label"))))
    aggregates = (
        agg_fn("col") for agg_fn in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    )
    summary = values.groupBy("pos").agg(*aggregates)
    _, counts, means, stds, *limits = (
        np.array(sorted(summary.collect())).reshape(-1, 6).T
    )
    return int(counts.max(initial=0)), means, stds, np.array(limits)


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            yield features(flatten(chunk["x"])[0].reshape(len(chunk), -1)), np.asarray(
                chunk["label"]
            )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute the Gram matrix of the features, with the centred label as the last column."""
    size = len(features.phases) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for design, label in _iter_design_matrices(batches, features):
            augmented = np.column_stack([design, label - base_rate])
            gram += augmented.T @ augmented
        flat_idx = np.ravel_multi_index(np.triu_indices(size), gram.shape)
        yield pa.record_batch({"cell": flat_idx, "value": gram.flat[flat_idx]})

    partial_sums = examples.mapInArrow(compute_partial_gram, "cell long, value double")
    flat_idx, values = map(
        np.asarray, partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    upper = np.zeros((size, size))
    upper.flat[flat_idx] = values
    return upper + np.triu(upper, 1).T


def _solve(gram: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularized Gram inverse and the weights for the lowest-GCV-error penalty."""
    eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1])
    projected_rhs = eigvecs.T @ gram[:-1, -1]

    def compute_gcv_error(penalty: float) -> float:
        damped = eigvals + penalty
        squared_error = (
            gram[-1, -1] - (projected_rhs**2 * (damped + penalty) / damped**2).sum()
        )
        return squared_error / (n_rows - (eigvals / damped).sum()) ** 2

    inverse = (
        eigvecs / (eigvals + min(_RIDGE_PENALTIES, key=compute_gcv_error))
    ) @ eigvecs.T
    return inverse, inverse @ gram[:-1, -1]


def _score_leave_one_out(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    base_rate: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for design, label in _iter_design_matrices(batches, features):
        leverage = ((design @ inverse) * design).sum(axis=1)
        score = base_rate + (design @ weights - leverage * (label - base_rate)) / (
            1 - leverage
        )
        yield pa.record_batch({"score": score, "label": label})


def _calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression on finely binned scores. The two outermost bins are open-ended."""
    bins = scored.groupBy(
        F.expr(f"floor(greatest(-1, least(2, score)) * {_BINS_PER_UNIT})")
    )
    bin_stats = bins.agg(F.avg("score"), F.avg("label"), F.count("*")).collect()
    _, scores, positive_rates, counts = np.array(sorted(bin_stats)).T
    return scores, isotonic_fit(positive_rates, counts)
