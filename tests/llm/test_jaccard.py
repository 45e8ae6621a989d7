"""Tests that the blocked matrix product finds the same components and edges as brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.jaccard import drop_near_duplicates, jaccard_components
from reelfit.llm.overlaps import overlap_counts
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_df


def brute_force_components(texts, threshold=Fraction(4, 5), width=5):
    """Return (index, distinct shingle count, component ID, degree) for each text."""
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
            degrees[a] += 1
            degrees[b] += 1
    return list(
        zip(range(len(texts)), map(len, shingles), component_ids, degrees, strict=True)
    )


def make_near_duplicate_texts():
    """Generate exact duplicates, near-duplicates, sliding-window chains and shared-prefix texts."""
    rng = random.Random(3)
    shared_prefix = generate_words(rng, 30)
    base_words = generate_words(rng, 100)
    texts = [shared_prefix + generate_words(rng, rng.randrange(12)) for _ in range(25)]
    texts += [
        base_words[:i] + ["changed"] + base_words[i + 1 :] for i in range(0, 100, 4)
    ]
    texts += [base_words] * 5
    for _ in range(6):
        stream, step = generate_words(rng, 90), rng.randint(2, 7)
        texts += [stream[i : i + rng.randint(44, 52)] for i in range(0, 36, step)]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    texts.append(texts[0].upper())
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark, at_any_size):
    texts = make_near_duplicate_texts()
    result = jaccard_components(documents(spark, texts), block_rows=8)
    assert sorted(map(tuple, result.collect())) == [
        row[:3] for row in brute_force_components(texts)
    ]


def test_edge_counts_match_brute_force_at_custom_threshold(spark):
    texts = make_near_duplicate_texts()
    result = jaccard_components(
        documents(spark, texts), 0.7, 3, block_rows=16, count_links=True
    )
    assert sorted(map(tuple, result.collect())) == brute_force_components(
        texts, Fraction(7, 10), 3
    )


def test_threshold_is_inclusive_for_short_and_long_texts(spark):
    long_doc = [str(number) for number in range(200_004)]
    first, second = (generate_words(random.Random(seed), 105) for seed in (1, 2))
    texts = [
        " ".join(words) for words in (first[:104], first[:84], second, second[:84])
    ]
    result = jaccard_components(
        documents(spark, [*texts, " ".join(long_doc), " ".join(long_doc[40_000:])])
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 101, 2),
        (3, 80, 3),
        (4, 200_000, 4),
        (5, 160_000, 4),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (-(2**63), "a b"),
        (7, "A B"),
        (8, "c"),
        (8, "d"),
        (None, "e"),
        (9, None),
        (10, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "node size component_id count _row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(to_multiset(deduped_df, "doc_id", "text")) == {
        (-(2**63), "a b"),
        (8, "d"),
        (9, None),
        (10, None),
    }


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(1)
    sets = [
        {int(rng.paretovariate(0.3)) % 5000 for _ in range(n % 60)} for n in range(150)
    ]
    left, right = (
        pa.chunked_array([list(map(list, side))]) for side in (sets[:80], sets[80:])
    )
    expected = [
        [len(left_set & right_set) for right_set in sets[80:]] for left_set in sets[:80]
    ]
    assert np.array_equal(overlap_counts(left, right), expected)
