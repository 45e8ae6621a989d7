"""Tests for the quality classifier on synthetic text, and for its components against reference formulas."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    isotonic_fit,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def marked():
    rng = random.Random(1)
    true_labels = [rng.random() < 0.7 for _ in range(500)]
    return [
        (prose if is_good else junk)(rng, rng.randrange(20, 200))
        for is_good in true_labels
    ], true_labels


@pytest.fixture(scope="module")
def model(spark, marked):
    texts, true_labels = marked
    labels = [
        *enumerate(map(int, true_labels[:300])),
        (None, 1),
        (301, None),
        (9999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "x label quality")
    return fit_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text label"),
    )


def collect_scores(scored_df):
    return np.array(
        [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]
    )


def test_classifies_held_out_documents(spark, marked, model):
    texts, true_labels = marked
    scores = collect_scores(model.score(documents(spark, texts[300:])))
    assert ((scores >= 0.5) == true_labels[300:]).mean() >= 0.98


def test_classifies_texts_much_longer_than_training_examples(spark, model):
    rng = random.Random(4)
    texts = [generate(rng, 30_000) for generate in (prose, junk) for _ in range(8)]
    assert (collect_scores(model.score(documents(spark, texts))) >= 0.5).tolist() == [
        1
    ] * 8 + [0] * 8


def test_weights_solve_ridge_normal_equations(marked, model):
    texts, true_labels = marked
    design_matrix = model.features(document_statistics(pa.array(texts[:300])))
    neg_gradient = design_matrix.T @ (
        np.array(true_labels[:300]) - model.base_rate - design_matrix @ model.weights
    )
    penalty = neg_gradient @ model.weights / (model.weights @ model.weights)
    assert penalty > 0
    assert neg_gradient == pytest.approx(penalty * model.weights, abs=1e-8)


def test_scores_are_calibrated_under_noisy_labels(spark, marked, as_if_large):
    rng, (texts, true_labels) = random.Random(2), marked
    noisy_labels = [
        (i, int(rng.random() < (0.8 if true_labels[i % 500] else 0.2)))
        for i in range(2000)
    ]
    noisy_model = fit_quality_model(
        documents(spark, texts * 4), make_df(spark, noisy_labels, LABELS_SCHEMA)
    )
    scores = collect_scores(noisy_model.score(documents(spark, texts)))
    means = scores[true_labels].mean(), scores[~np.array(true_labels)].mean()
    assert means == pytest.approx((0.8, 0.2), abs=0.05)


def test_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(3), 100_000)]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    scored_df = model.score(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA), "score")
    )
    row_counts = to_multiset(scored_df.fillna("", "text"), "text", "score")
    assert sorted(row_counts.values()) == [3] * (len(texts) - 2) + [6]
    assert all(0 <= score <= 1 for _, score in row_counts)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 1.0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a", None, "b c"])
    fitted_model = fit_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert to_multiset(fitted_model.score(docs), "score") == {(score,): 3}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scale = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), scale, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scale) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    values, weights = np.random.default_rng(1).random((2, 25))

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    assert isotonic_fit(values, weights) == pytest.approx(expected)
