"""Tests that sparse suffix array deduplication matches a brute-force sliding window comparison."""

import random
import re

import pytest

from reelfit.llm.suffixes import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_dedup_matches_brute_force(spark, texts, min_words):
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), min_words).collect()
    )
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        words = split_on_whitespace(text)
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        duplicate_starts = (i for i, window in enumerate(windows) if window in seen)
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + min_words)
        }
        seen.update(windows)
        assert [pos for span in row.removed for pos in range(*span)] == sorted(
            removed_positions
        )
        assert row.n_removed == len(removed_positions)
        assert split_on_whitespace(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_removes_injected_duplicate_passages(spark, at_any_size):
    rng = random.Random(1)
    common, long, repeated = (generate_words(rng, n) for n in (60, 200, 55))
    texts = [
        generate_words(rng, rng.randrange(30)) + common + generate_words(rng, 9)
        for _ in range(12)
    ]
    texts += [
        long,
        long[:49],
        long[100:150],
        long[20:90] + ["gap"] + long[91:],
        long,
        repeated + repeated,
    ]
    texts = [
        rng.choice([" ", "\n", "  "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    assert_dedup_matches_brute_force(spark, [*texts, " ".join(long).upper()], 50)


@pytest.mark.parametrize("min_words", [2, 9])
def test_removes_overlapping_duplicates_with_two_word_vocabulary(spark, min_words):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(40)]
    assert_dedup_matches_brute_force(spark, texts, min_words)


def test_deduplicates_very_long_text(spark):
    words = generate_words(random.Random(3), 60_000)
    assert_dedup_matches_brute_force(
        spark, [" ".join(words[100:-100]), " ".join(words)], 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\ty\na b c\nz ", "x  a b c ", "a  b  c"]
    deduped_df = remove_repeated_passages(documents(spark, texts), min_words=3)
    assert [row.text for row in sorted(deduped_df.collect())] == [
        "a b c",
        " x\ty\nz ",
        "x",
        "",
    ]


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    rows = [(-5, "a b c"), (2, "a b c d"), (2, "a b c d"), (2, "a"), (None, "a b c")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "removed n_removed key keys start"
    )
    deduped_df = remove_repeated_passages(docs_df, min_words=3)
    assert to_multiset(deduped_df, "doc_id", "text", "n_removed") == {
        (-5, "a b c", 0): 1,
        (2, "d", 3): 1,
    }
    assert deduped_df.first().start == {"kept": True}


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
