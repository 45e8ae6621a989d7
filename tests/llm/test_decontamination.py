"""Tests that the prefix-filtered join matches a brute-force sliding-window search."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelfit.llm.decontamination import find_contamination
from reelfit.llm.workspace import Workspace
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_df, get_query_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "contaminated")


def brute_force_contamination(text, items, width=10):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        for start in range(max(len(item_words) - width, 0) + 1 if item_words else 0):
            window = item_words[start : start + width]
            for i in range(len(words)):
                if words[i : i + len(window)] == window:
                    hit_positions.update(range(i, i + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, texts, items, width=10):
    result = find_contamination(
        documents(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA), width
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, width))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(map(tuple, result.select("doc_id", *RESULT_COLUMNS).collect()))
        == expected
    )


def test_detects_injected_benchmark_passages(spark, at_any_size):
    rng = random.Random(1)
    long_passage, short_passage, filler = (generate_words(rng, n) for n in (30, 12, 20))
    items = [
        (10, long_passage),
        (9, long_passage[5:20]),
        (9, short_passage),
        (None, filler[:10]),
        (3, ["Two", "words"]),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items]
    items += [(4, "ÜNÏ"), (5, None), (6, "?!"), (7, "same " * 12), items[0]]
    texts = [
        filler[1:] + long_passage + filler[1:],
        long_passage[:9],
        long_passage[:10],
        long_passage[20:],
        long_passage[:10] + short_passage + long_passage[:10],
        long_passage[:5] + ["wrong"] + long_passage[6:15],
        long_passage[::-1],
        filler,
        ["words", "two"],
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    texts += [", ".join(short_passage).upper(), "(two-WORDS)", "ünï"]
    assert_matches_brute_force(spark, texts, items)


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("aAb", k=rng.randrange(40))) for _ in range(50)]
    items = [(i, " ".join(rng.choices("ab", k=rng.randrange(4, 9)))) for i in range(12)]
    assert_matches_brute_force(spark, texts, items, width=6)


def test_checks_rows_independently_and_preserves_columns(spark, at_any_size):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x a b"),
        (1, "x"),
        (None, "x " * 300_000 + "a b"),
    ]
    column_names = (
        "words places start length phrase item position n_hit hit _hit Version _slot"
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), column_names
    )
    items = with_conflicting_columns(
        make_df(spark, [(1, "a b")], BENCHMARK_SCHEMA), f"doc_id {column_names}"
    )
    result = find_contamination(docs, items)
    expected = {(1, 3, 2): 3, (1, 1, 0): 1, (None, 300_002, 2): 1}
    assert to_multiset(result, "doc_id", "n_words", "n_hit") == expected
    passthrough_values = result.select(
        "phrase", "hit", "_hit", "Version", "_slot"
    ).first()
    assert passthrough_values == ({"kept": True},) * 5


@pytest.mark.parametrize(
    "n_items", [6000, pytest.param(60_000, marks=pytest.mark.exhaustive)]
)
def test_shuffles_only_candidate_matches_for_large_inputs(spark, n_items):
    def build_text_expr(seed):
        words_expr = (
            f"transform(sequence(1, 50), n -> hex(xxhash64({seed}, n) & 16777215))"
        )
        return f"array_join({words_expr}, ' ') AS text"

    items = spark.range(n_items).selectExpr("id AS item_id", build_text_expr("id"))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", build_text_expr("if(id < 200, id, -id)")
    )
    staged, original_stage = {}, Workspace.stage

    def stage_spy(workspace, df):
        staged["doc_id" in df.columns] = (
            get_query_plan(df),
            (staged_df := original_stage(workspace, df)).count(),
        )
        return staged_df

    with patch.object(Workspace, "stage", stage_spy):
        result = find_contamination(docs, items)
    plan, n_rows = staged[True]
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert 200 * 46 <= n_rows <= 1.05 * 200 * 46
    hits = to_multiset(
        result.where("contaminated").withColumn("item", F.explode("items")),
        "n_hit",
        "item",
    )
    assert hits == {(50, str(item_id)): 1 for item_id in range(200)}


def test_handles_empty_inputs(spark):
    items = make_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(documents(spark, []), items).isEmpty()
    (row,) = find_contamination(documents(spark, ["a b"]), items.limit(0)).collect()
    assert [row[name] for name in RESULT_COLUMNS] == [2, 0, [], False]


def test_query_plan_has_no_python_udfs(spark):
    plan = get_query_plan(
        find_contamination(
            documents(spark, ["a"]), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        )
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
