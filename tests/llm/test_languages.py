"""Tests for Bloom filter language identification on synthetic languages, against exact n-gram sets."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.languages import (
    UNDETERMINED,
    NormalizedTexts,
    SlicedBloomFilter,
    fit_language_model,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

TRAINING_SCHEMA = "text string, lang string"

# More languages than fit in a one-byte bitmask. All but two share an alphabet.
ALPHABETS = {f"l{n}": "aeioubdgklmnprst" for n in range(9)} | {
    "el": "αεοβγδκλ",
    "zh": "映画文字语言",
}


def generate_text(rng, lang, n_words):
    lang_rng = random.Random(lang)
    syllables = [
        "".join(lang_rng.choices(ALPHABETS[lang], k=lang_rng.randint(2, 3)))
        for _ in range(25)
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return ", ".join(words).capitalize() + " 42."


def extract_ngrams(text, longest=4):
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [
        padded[i : i + n]
        for n in range(1, longest + 1)
        for i in range(len(padded) - n + 1)
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, 60), lang)
        for lang in [*ALPHABETS, *["l0"] * 8]
        for _ in range(12)
    ]
    return rows + [
        (generate_text(rng, "l1", 60), "l0"),
        (generate_text(rng, "l2", 500), None),
        (None, "no text"),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, training, TRAINING_SCHEMA), "ngram n share"
        )
    )


def collect_predictions(model, spark, texts):
    predictions_df = model.identify(documents(spark, texts)).select(
        "doc_id", "lang_pred", "score"
    )
    return [row[1:] for row in sorted(predictions_df.collect())]


def test_identifies_unseen_texts_with_imbalanced_training_data(spark, model):
    rng = random.Random(2)
    languages = list(ALPHABETS) * 30
    predictions = collect_predictions(
        model,
        spark,
        [generate_text(rng, lang, rng.randint(3, 20)) for lang in languages],
    )
    assert (
        np.mean(
            [
                predicted == lang
                for (predicted, _), lang in zip(predictions, languages, strict=True)
            ]
        )
        >= 0.99
    )
    assert model.languages[0] == "l0" and sorted(model.languages) == sorted(ALPHABETS)


def test_match_counts_agree_with_exact_ngram_sets(model, training):
    counts = {lang: Counter() for lang in model.languages}
    for text, lang in training:
        counts.get(lang, Counter()).update(extract_ngrams(text or ""))
    frequencies = [
        Counter({x: n / counter.total() for x, n in counter.items()})
        for counter in counts.values()
    ]
    ngram_sets = [
        {x for x in freq if freq[x] >= 0.2 * max(other[x] for other in frequencies)}
        for freq in frequencies
    ]
    rng = random.Random(3)
    texts = [generate_text(rng, lang, 30) for lang in ALPHABETS] + [
        generate_text(rng, "l3", 9000)
    ]
    matches, n_ngrams = model.matches(NormalizedTexts(pa.array(texts)))
    assert n_ngrams.tolist() == [len(extract_ngrams(text)) for text in texts]
    expected = [
        [sum(x in ngrams for x in extract_ngrams(text)) for ngrams in ngram_sets]
        for text in texts
    ]
    np.testing.assert_allclose(matches, expected, rtol=1e-3, atol=0.1)


def test_counts_are_corrected_for_false_positives():
    members, non_members = np.random.default_rng(4).integers(1 << 62, size=(2, 40_000))
    filters = [
        SlicedBloomFilter.bits_of(x, 1 << 16, 2)
        for x in (members[:3000], members[2000:])
    ]
    sliced = SlicedBloomFilter.of(filters, 1 << 16, 2)
    query_hashes = np.append(members[:3000], non_members[:7000])
    raw_counts = sliced.count(np.zeros(len(query_hashes), int), query_hashes)
    assert raw_counts[0, 1] > raw_counts[0, 0] >= 3000
    corrected = sliced.corrected(raw_counts, np.array([len(query_hashes)]))
    np.testing.assert_allclose(corrected, [[3000, 1000]], atol=250)


def test_long_texts_are_not_truncated_and_mixed_languages_score_lower(spark, model):
    rng = random.Random(5)
    first = generate_text(rng, "l4", 40_000)
    second = generate_text(rng, "l5", 90_000)
    monolingual, mixed = collect_predictions(model, spark, [first, first + second])
    assert (monolingual[0], mixed[0]) == ("l4", "l5") and 1 >= monolingual[
        1
    ] > 1.5 * mixed[1] > 0


def test_training_does_not_truncate_long_texts(spark):
    rng = random.Random(6)
    rows = [
        (generate_text(rng, "l6", 200_000) + generate_text(rng, "el", 2000), "long"),
        ("some words", "short"),
    ]
    fitted_model = fit_language_model(make_df(spark, rows, TRAINING_SCHEMA))
    ((lang, score),) = collect_predictions(
        fitted_model, spark, [generate_text(rng, "el", 30)]
    )
    assert lang == "long" and score > 0.5


def test_predictions_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🎬", "́"]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "score lang_pred lang"
    )
    predictions = to_multiset(model.identify(docs), "text", "lang_pred", "score")
    assert set(predictions.values()) == {3} and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined_scores = {
        text: score for text, lang, score in predictions if lang == UNDETERMINED
    }
    assert undetermined_scores == dict.fromkeys([*texts[:3], *texts[-2:]], 0)
    assert model.identify(docs).first().lang == {"kept": True}


def test_ties_resolve_to_language_with_more_training_text(spark):
    tied_model = fit_language_model(
        make_df(spark, [("same", "a"), *[("same", "b")] * 2], TRAINING_SCHEMA)
    )
    assert collect_predictions(tied_model, spark, ["same", "ωω"]) == [
        ("b", 0),
        ("b", 0),
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, [], TRAINING_SCHEMA))
    assert (
        collect_predictions(empty_model, spark, ["words", None])
        == [(UNDETERMINED, 0)] * 2
    )
    assert empty_model.identify(documents(spark, [])).isEmpty()
