"""Tests that the sharded language model matches a reference implementation of Katz backoff."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.llm.katz import train_and_score
from reelfit.llm.ngram_tables import Discounts
from reelfit.llm.vocabulary import UNKNOWN_ID
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_df

END = None


class ReferenceKatzModel:
    """Katz backoff model that stores counts in dictionaries and computes probabilities on demand."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.grams(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.n_with_count = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.n_with_count[len(context)].update(counts.values())

    def grams(self, text):
        tokens = [END] * (self.order - 1) + words_of(text) + [END]
        positions = range(self.order - 1, len(tokens))
        return [(tuple(tokens[i - self.order + 1 : i]), tokens[i]) for i in positions]

    def discounted(self, count, depth):
        n = self.n_with_count[depth]
        if count > 5:
            return count - 0.1
        if not 6 * n[6] < n[1]:
            return count - 0.5
        cutoff_ratio = 6 * n[6] / n[1]
        estimate = ((count + 1) * n[count + 1] / n[count] - count * cutoff_ratio) / (
            1 - cutoff_ratio
        )
        return estimate if 0 < estimate < count else count - 0.5

    def probability(self, context, word):
        counts = self.followers.get(context, Counter())
        seen_probs = {
            w: self.discounted(n, len(context)) / counts.total()
            for w, n in counts.items()
        }
        if word in seen_probs:
            return seen_probs[word]
        leftover_mass = 1 - sum(seen_probs.values())
        if not context:
            n_singletons, n_doubletons = (self.n_with_count[0][n] for n in (1, 2))
            n_unseen = max(
                n_singletons * (n_singletons - 1) / 2 / (n_doubletons + 1), 1
            )
            return min(leftover_mass / n_unseen, self.discounted(1, 0) / counts.total())
        lower_order_unseen_mass = 1 - sum(
            self.probability(context[1:], w) for w in seen_probs
        )
        return (
            leftover_mass
            / lower_order_unseen_mass
            * self.probability(context[1:], word)
        )

    def describe(self, text):
        unigrams = self.followers[()]
        ngrams = self.grams(text)
        smoothed_total = unigrams.total() + len(unigrams) + 1
        return (
            len(ngrams),
            sum(unigrams[word] > 0 for _, word in ngrams),
            sum(
                math.log10((unigrams[word] + 1) / smoothed_total) for _, word in ngrams
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def generate_zipf_texts(n_texts):
    rng = random.Random(1)
    lengths = (rng.randrange(1, 25) for _ in range(n_texts))
    return [
        " ".join(f"W{int(rng.paretovariate(0.8))}" for _ in range(n)) for n in lengths
    ]


def assert_scores_match_reference(scores, texts, reference):
    actual = scores.select("doc_id", "n_tokens", "n_known", "base_score", "score")
    expected = [
        (doc_id, *reference.describe(text)) for doc_id, text in enumerate(texts)
    ]
    np.testing.assert_allclose(sorted(actual.collect()), expected, rtol=0, atol=1e-7)


def assert_normalised(model):
    """Assert that seen and unseen word probabilities sum to one in every stored context."""
    ids = np.arange(model.vocabulary.frequencies.n_ids.sum())
    distributions = {(): model.unigrams.probabilities(ids)}
    for order in model.orders:
        for word, context, _, probability, backoff in order.ngrams().collect():
            backoff_probs = backoff * distributions[tuple(context[:-1])]
            distributions.setdefault(tuple(context), backoff_probs)[word] = probability
    n_words = np.where(ids == UNKNOWN_ID, model.unigrams.n_unseen, 1)
    np.testing.assert_allclose(
        [probs @ n_words for probs in distributions.values()], 1, rtol=1e-12
    )


def test_scores_match_reference_and_probabilities_are_normalised(spark, at_any_size):
    texts = generate_zipf_texts(60) + EDGE_CASE_TEXTS + ["much copied text"] * 40
    model, scores = train_and_score(documents(spark, texts), F.col("doc_id") % 4 != 0)
    reference = ReferenceKatzModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order=3
    )
    assert_scores_match_reference(scores, texts, reference)
    assert all(row.trained == bool(row.doc_id % 4) for row in scores.collect())
    assert_normalised(model)


@pytest.mark.parametrize("order", [2, 4])
def test_model_scores_held_out_texts(spark, order):
    texts = generate_zipf_texts(50)
    docs = with_conflicting_columns(
        documents(spark, texts[:40]), "trains block row shard score"
    )
    model, _ = train_and_score(docs, order=order)
    held_out = texts[40:] + EDGE_CASE_TEXTS
    reference = ReferenceKatzModel(texts[:40], order)
    assert_scores_match_reference(
        model.score(documents(spark, held_out)), held_out, reference
    )


def test_gibberish_scores_below_held_out_texts(spark):
    rng = random.Random(2)
    texts = generate_zipf_texts(600)
    texts.append(
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(200))
    )
    model, scores = train_and_score(documents(spark, texts), F.col("doc_id") < 500)
    per_token_scores = (
        scores.filter("NOT trained").selectExpr("doc_id", "score / n_tokens").collect()
    )
    *held_out_scores, gibberish_score = (score for _, score in sorted(per_token_scores))
    assert gibberish_score < min(held_out_scores)
    ids = np.arange(model.vocabulary.frequencies.n_ids.sum())
    assert model.unigrams.unknown == pytest.approx(
        model.unigrams.probabilities(ids).min()
    )


def test_good_turing_discounts_sum_to_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35, 200])
    discounts = Discounts.good_turing(count_of_counts).given_up
    assert discounts[:6] @ count_of_counts[:6] == pytest.approx(1000)


def test_scores_every_row_in_full_with_null_or_duplicate_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, "very long " * 500_000)]
    _, scores = train_and_score(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert to_multiset(scores, "doc_id", "n_tokens") == {
        (None, 3): 1,
        (1, 3): 2,
        (1, 1_000_001): 1,
    }


def test_handles_empty_training_set_and_empty_input(spark):
    model, scores = train_and_score(documents(spark, ["a b", None]), F.lit(None))
    assert to_multiset(scores) == {
        (0, False, 3, 0, 0.0, 0.0): 1,
        (1, False, 1, 0, 0.0, 0.0): 1,
    }
    assert model.score(documents(spark, [])).isEmpty()
    assert train_and_score(documents(spark, []))[1].isEmpty()
