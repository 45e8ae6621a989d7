"""Tests that partitioned suffix trees match brute-force phrase counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm import suffix_trees
from reelfit.llm.collocations import mine_collocations
from reelfit.llm.suffix_trees import Leaves, count_phrases, plan_prefix_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_df

TEXTS_SCHEMA = "part string, text string"


def count_all_phrases(texts, max_words=4):
    counts = Counter()
    for segment in (
        segment
        for text in texts
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or "")
    ):
        words = tuple(words_of(segment, r"[^\x20\x09]+"))
        for i in range(len(words)):
            counts.update({words[i : i + n] for n in range(max_words + 1)})
    return counts


def brute_force_collocations(texts, min_count, top):
    counts, scored = count_all_phrases(texts), []
    candidates = {
        " ".join(x): count
        for x, count in counts.items()
        if len(x) > 1 and count >= min_count
    }
    for phrase, count in candidates.items():
        superphrase_counts = (
            n
            for x, n in candidates.items()
            if x != phrase and f" {phrase} " in f" {x} "
        )
        if 100 * max(superphrase_counts, default=0) < 80 * count:
            words = tuple(phrase.split(" "))
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [2_000_000 * count // sum(pair) for pair in split_counts]
            scored.append(
                (
                    phrase,
                    count,
                    *split_counts[scores.index(min(scores))],
                    counts[()],
                    min(scores),
                )
            )
    scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(rank, *row) for rank, row in enumerate(scored[:top], start=1)]


def corpus():
    rng = random.Random(1)
    phrases = ["the"] * 9 + ["of the", "New York", "new york city hall", "é ü", "ｚ ｚ"]
    phrases += ["🎬 🎬", "a\tb", "la la la la la", "x y z", ".", ",", "\r", "?!"]
    phrases += [f"w{n}" for n in range(12)]
    rows = [
        (
            rng.choice(["en", "en", "de x", ""]),
            " ".join(rng.choices(phrases, k=rng.randrange(40))),
        )
        for _ in range(90)
    ]
    return (
        rows + [("en", text) for text in EDGE_CASE_TEXTS * 3] + [("rare", "said once")]
    )


@pytest.mark.parametrize("budget", [40, 100_000])
def test_phrase_counts_are_independent_of_tree_partitioning(spark, budget):
    rows = corpus()
    expected = Counter(
        (part, " ".join(words), n)
        for part in {part for part, _ in rows}
        for words, n in count_all_phrases(
            [text for row_part, text in rows if row_part == part], 3
        ).items()
        if n >= 2
    )
    assert (
        to_multiset(
            count_phrases(
                make_df(spark, rows, TEXTS_SCHEMA).repartition(3), 3, 2, budget
            )
        )
        == expected
    )


def test_collocations_match_brute_force(spark, at_any_size):
    rows = corpus()
    docs = make_df(
        spark, [(part or None, text) for part, text in rows], "lang string, text string"
    )
    docs = with_conflicting_columns(docs, "part phrase count a n score group")
    expected = Counter(
        (part, *row)
        for part in {part for part, _ in rows}
        for row in brute_force_collocations(
            [text for row_part, text in rows if row_part == part], 3, top=70
        )
    )
    assert (
        to_multiset(mine_collocations(docs, "lang", min_count=3, top=70, budget=500))
        == expected
    )
    assert Counter(part for part, *_ in expected)["en"] == 70


def test_prefix_groups_stay_near_budget_under_skew(spark):
    rng = random.Random(2)
    words = ["the"] * 450 + list(map(str, range(900)))
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(400)]
    parts = pa.array([b"x"] * len(texts))
    segments = pa.array(texts, pa.binary())
    plan = plan_prefix_groups(
        spark.createDataFrame(pa.table({"part": parts, "text": segments})), 4, 2048
    )
    sizes = np.bincount(plan.of_leaves(Leaves.of_pieces(parts, segments, 4)))
    assert sizes.sum() == 40_000 and sizes.max() <= 1.5 * 2048 and len(sizes) <= 30


def test_counts_phrases_at_end_of_long_segment(spark):
    text = " ".join(map(str, range(300_000))) + " over again" * 30
    result = mine_collocations(documents(spark, [text]))
    assert to_multiset(result) == {
        ("", 1, "over again", 30, 30, 30, 300_060, 1_000_000): 1
    }


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["too rare"]])
def test_returns_empty_result_without_candidates(spark, texts):
    result = mine_collocations(documents(spark, texts))
    assert (
        result.isEmpty() and [dtype for _, dtype in result.dtypes].count("bigint") == 6
    )


@pytest.mark.parametrize("max_words", [1, 2, 4])
@pytest.mark.parametrize("batch_bytes", [1, 7, 50])
def test_long_segments_are_processed_in_chunks(monkeypatch, max_words, batch_bytes):
    monkeypatch.setattr(suffix_trees, "_BATCH_BYTES", batch_bytes)
    rng = random.Random(batch_bytes)
    segments = ["".join(rng.choices("abé  ", k=size)) for size in (0, 3, 60, 900)] + [
        " " * 99
    ]
    expected = Counter(
        tuple([*words, *"." * max_words][i : i + max_words])
        for words in map(str.split, segments)
        for i in range(len(words))
    )
    batch = pa.record_batch(
        {"part": [b"x", b"x"], "text": [".".join(segments).encode(), None]}
    )
    actual = Counter()
    for leaves in suffix_trees._iter_suffixes([batch], max_words):
        symbols = [symbol.decode() for symbol in leaves.symbols.to_pylist()]
        actual.update(
            tuple(symbols[code] for code in leaf[1:]) for leaf in leaves.codes
        )
        assert len(leaves.counts) <= 2 * batch_bytes
    assert actual == expected
