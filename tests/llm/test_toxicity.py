"""Tests for weakly supervised toxicity scoring on synthetic texts with injected abusive terms."""

import random
import re
import string
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.label_model import LabelModel
from reelfit.llm.logistic import L1_PENALTY, L2_PENALTY, Examples, fit_logistic
from reelfit.llm.terms import PASSAGE_WORDS, Terms, TermSet
from reelfit.llm.toxicity import LEXICONS, PATTERNS, fit_toxicity_model
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON_TERMS = ["idiot", "STUPID", "scum,", "vile", "clown", "shut up"]
OUT_OF_LEXICON_TERMS = ["grolsk", "Mürkx", "zzyph."]


def corpus(toxic_terms, n_insults):
    rng, texts = random.Random(1), []
    toxic_flags = [rng.random() < 0.15 for _ in range(900)]
    for is_toxic in toxic_flags:
        words = prose(rng, rng.randrange(5, 120)).split()
        for insult in rng.choices(toxic_terms, k=n_insults * is_toxic):
            words.insert(rng.randrange(len(words) + 1), insult)
        texts.append(" ".join(words))
    return texts, np.array(toxic_flags)


def predict_toxic_flags(model, spark, texts):
    scored_df = model.score(documents(spark, texts)).select("doc_id", "score")
    return np.array([score >= 0.5 for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_flags = corpus(LEXICON_TERMS[:5] + OUT_OF_LEXICON_TERMS, n_insults=2)
    labels = [
        *enumerate(map(int, toxic_flags[:500])),
        (None, 1),
        (501, None),
        (9999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label toxic votes terms"
    )
    return fit_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))


def test_learns_out_of_lexicon_terms_from_labels(spark, model):
    texts, toxic_flags = corpus(LEXICON_TERMS[:5] + OUT_OF_LEXICON_TERMS, n_insults=2)
    assert (predict_toxic_flags(model, spark, texts) == toxic_flags)[
        500:
    ].mean() >= 0.99
    assert predict_toxic_flags(
        model, spark, [f"some {word} here" for word in OUT_OF_LEXICON_TERMS]
    ).all()


def test_learns_from_labeling_functions_alone(spark, as_if_large):
    texts, toxic_flags = corpus(LEXICON_TERMS, n_insults=3)
    model_without_labels = fit_toxicity_model(documents(spark, texts[:300]))
    assert (predict_toxic_flags(model_without_labels, spark, texts) == toxic_flags)[
        300:
    ].mean() >= 0.99


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    clean_text = prose(random.Random(2), 50_000)
    assert predict_toxic_flags(
        model, spark, [clean_text, f"{clean_text} stupid idiot"]
    ).tolist() == [False, True]


@pytest.mark.parametrize("n_before", [0, 1475, 3000])
def test_detects_learned_insults_despite_benign_padding(spark, model, n_before):
    texts, toxic_flags = corpus(OUT_OF_LEXICON_TERMS, n_insults=2)
    padding = prose(random.Random(3), 3000).split()
    padded = [
        " ".join([*padding[:n_before], text, *padding[n_before:]])
        for text in texts[600:]
    ]
    assert (predict_toxic_flags(model, spark, padded) == toxic_flags[600:]).all()


def test_learns_large_vocabulary_from_sampled_examples(spark):
    rng = random.Random(4)
    toxic_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(3000)
    ]
    texts = [f"{prose(rng, 6)} {word}" for word in toxic_terms for _ in range(8)]
    texts += [prose(rng, 7) for _ in range(2 * len(texts))]
    labels_df = make_df(
        spark, ((i, int(3 * i < len(texts))) for i in range(len(texts))), LABELS_SCHEMA
    )
    trained_model = fit_toxicity_model(
        documents(spark, texts), labels_df, max_examples=1000
    )
    assert len(trained_model.features.terms) > 4 * len(toxic_terms)
    assert predict_toxic_flags(
        trained_model, spark, [f"{word} {prose(rng, 20)}" for word in toxic_terms]
    ).all()
    assert (
        predict_toxic_flags(
            trained_model, spark, [prose(rng, 20) for _ in range(1000)]
        ).mean()
        <= 0.002
    )


def test_votes_match_python_reference(model):
    texts, _ = corpus([*LEXICON_TERMS, "YOU ARE SO ", "f**k", "what?!?"], n_insults=3)
    boundary_texts = [
        f"idiot {'so ' * n} moron" for n in (PASSAGE_WORDS - 2, PASSAGE_WORDS - 1)
    ]
    texts, stride = [
        *texts[:300],
        *boundary_texts,
        *EDGE_CASE_TEXTS,
    ], PASSAGE_WORDS // 2
    votes = dict(
        zip(model.voters.names, model.voters.votes(pa.array(texts)).T, strict=True)
    )
    for i, text in enumerate(text or "" for text in texts):
        words = re.findall(r"\w+", text.lower())
        passages = [
            {*words[start : start + 2 * stride]}
            for start in range(0, len(words) + 1, stride)
        ]
        for name, lexicon in LEXICONS.items():
            max_matches = max(len(passage & {*lexicon}) for passage in passages)
            assert (votes[name][i], votes[f"{name}_twice"][i]) == (
                max_matches > 0,
                max_matches > 1,
            )
        for name, pattern in PATTERNS.items():
            assert votes[name][i] == bool(re.search(pattern, text))
    assert votes["insults_twice"][300:302].tolist() == [1, 0]


def test_posteriors_match_bayes_rule():
    rng = np.random.default_rng(2)
    votes = np.array(list(product([0, 1], repeat=4)))
    counts = rng.integers(100, size=16) * np.where(votes[:, 0] == votes[:, 1], 50, 1)
    label_model = LabelModel.fit(votes, counts, rng.integers(9, size=(2, 16)))
    joint = np.tile([[1 - label_model.prior], [label_model.prior]], len(votes))
    for label, (i, pattern), voter in product(range(2), enumerate(votes), range(4)):
        rate = label_model.rates[label, voter, pattern[label_model.parents[voter]]]
        joint[label, i] *= rate if pattern[voter] else 1 - rate
    assert joint.sum() == pytest.approx(1)
    assert label_model.posterior(votes) == pytest.approx(joint[1] / joint.sum(axis=0))


def test_logistic_regression_minimizes_regularized_loss():
    rng = np.random.default_rng(3)
    features = rng.random((500, 40)) < 0.1
    counts = rng.integers(1, 50, 500)
    offset = -rng.random(500)
    positive_counts = counts / (1 + np.exp(1 - features @ rng.normal(size=40)))
    weights, intercept = fit_logistic(
        Examples(*np.nonzero(features), offset, counts, positive_counts), 41
    )
    residuals = (
        counts / (1 + np.exp(-intercept - offset - features @ weights[:40]))
        - positive_counts
    )
    gradient = np.append(residuals @ features, 0) + L1_PENALTY + L2_PENALTY * weights
    assert 10 < (weights > 0).sum() < 30 and weights.min() == 0
    assert gradient[weights > 0] == pytest.approx(0, abs=1e-3)
    assert (gradient[weights == 0] > 0).all()
    assert residuals.sum() + 1 / (1 + np.exp(-intercept)) == pytest.approx(
        0.5, abs=1e-3
    )


def test_term_set_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(4).integers(
        1 << 63, size=(2, 1_000_000)
    )
    term_set = TermSet.of(members)
    assert len(term_set.find(members)[0]) == len(members)
    assert len(term_set.find(np.append(non_members, -1))[0]) < 30
    words = Terms(pa.array([" ".join(chain(*LEXICONS.values()))])).words
    spark_term_set = TermSet.of_table(spark.createDataFrame(pa.table({"term": words})))
    assert np.array_equal(spark_term_set.masks, TermSet.of(words).masks)


def test_scores_every_row_based_only_on_text(spark, model):
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    scored_df = model.score(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA), "score")
    )
    text_score_counts = to_multiset(scored_df.fillna("", "text"), "text", "score")
    assert sorted(text_score_counts.values()) == [3] * (len(EDGE_CASE_TEXTS) - 2) + [6]
    assert all(0 < score < 0.5 for _, score in text_score_counts)


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    scores = empty_model.score(documents(spark, ["idiot", None])).toPandas().score
    assert scores.tolist() == pytest.approx([0.5, 0.5], abs=1e-4)
    assert empty_model.score(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_and_correlations():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.2], [0.7, 0.6, 0.5, 0.8, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, counts, np.zeros((2, len(counts))))
    assert label_model.prior == pytest.approx(0.2, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert (
        label_model.correlations[4, 5]
        > 0.9
        > 0.05
        > abs(label_model.correlations[0, 1])
    )
    baseline, with_correlated_vote = label_model.posterior(
        np.array([[1, 0, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1]])
    )
    assert baseline == pytest.approx(with_correlated_vote, abs=0.05)
