"""Tests that joins on failing IDs give the same counts as running every filter permutation."""

import random
import re
from collections import Counter
from itertools import permutations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelfit.llm import filters
from reelfit.llm.filter_audit import audit_filters
from reelfit.llm.workspace import Workspace
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_query_plan

METRIC_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "shapley",
)


def brute_force_filter_audit(failures, names, good_ids):
    """Compute audit metrics for one corpus partition from each document's failed filter names."""
    steps, removed_by = {}, Counter()
    for order in map("".join, permutations(names)):
        remaining = set(failures)
        for step, name in enumerate(order, start=1):
            failing = {
                doc_id
                for doc_id, failed_filters in failures.items()
                if name in failed_filters
            }
            removed = remaining & failing
            remaining = remaining - failing
            n_unique = sum(
                failed_filters == {name} for failed_filters in failures.values()
            )
            metrics = (
                len(remaining),
                len(removed),
                len(failing - removed),
                n_unique,
                len(removed & good_ids),
            )
            steps[order, step] = metrics
            removed_by[name] += len(removed)
    return [
        (*key, *metrics, removed_by[key[0][key[1] - 1]])
        for key, metrics in steps.items()
    ]


def test_audit_metrics_match_brute_force(spark, at_any_size):
    rng = random.Random(1)
    parts = ["en", "en", "de", None, ""]
    rows = [
        (n, "".join(rng.sample("abcd", n % 4)), rng.choice(parts)) for n in range(60)
    ]
    rows += [(60, "abcd", "all fail"), (61, None, "none fail")]
    docs = make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string")
    good_ids = set(range(0, 99, 3))
    rules = {name: F.col("text").contains(name) for name in "abc"}
    rules["d"] = lambda all_docs: all_docs.union(all_docs).filter("text LIKE '%d%'")
    labelled = {
        "good": make_df(
            spark, [(x,) for x in [*good_ids, *good_ids, None]], "doc_id int"
        )
    }
    report = audit_filters(docs, rules, "lang", labelled)
    expected = Counter()
    for part in {lang or "" for *_, lang in rows}:
        failures = {
            doc_id: set(text or "")
            for doc_id, text, lang in rows
            if (lang or "") == part
        }
        expected.update(
            (part, *row) for row in brute_force_filter_audit(failures, rules, good_ids)
        )
    assert (
        to_multiset(report, "part", "filter_order", "step", *METRIC_COLUMNS) == expected
    )
    assert len(expected) == 5 * 24 * 4


def test_builtin_filters_flag_expected_documents(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng, 30) for make_text in (prose, junk) for _ in range(8)),
    ]
    texts += [
        "a b c d a",
        "a b c a",
        "Aéééééééé🎬",
        "AÉéééééé🎬",
        "a b\x1cc",
        "a|b",
        "one",
    ]
    texts += [" ".join(map(str, range(200_000))) + "#"]
    docs = documents(spark, texts)
    rules = (
        filters.has_few_words(4),
        filters.is_repetitive(80),
        filters.has_many_capitals(10),
    )
    for doc_id, *flags in docs.select(
        "doc_id", *rules, filters.contains_any_char("#|")
    ).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text := texts[doc_id] or "")
        n_capitals = len(re.findall("[A-Z]", text))
        expected = (
            len(words) < 4,
            5 * len(set(words)) < 4 * len(words),
            10 * n_capitals > len(text),
        )
        assert flags == [*expected, "#" in text or "|" in text]
    assert set(to_multiset(filters.later_copies(docs))) == {
        (texts.index(""),),
        (len(texts) - 2,),
    }


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a"), (1, "a"), (1, "b b"), (None, "a"), (2, None), (3, "b b")]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "part prefix number fails_0 step kept"
    )
    rules = {"short": filters.has_few_words(2), "copy": filters.later_copies}
    report = audit_filters(docs, rules, separator=">")
    assert set(
        to_multiset(report, "part", "filter_order", "filter", "kept", "removed")
    ) == {
        ("", "short>copy", "short", 2, 1),
        ("", "short>copy", "copy", 1, 1),
        ("", "copy>short", "copy", 2, 1),
        ("", "copy>short", "short", 1, 1),
    }


def test_id_joins_avoid_shuffle_and_broadcast(spark):
    plans, original_keep = [], Workspace.keep

    def keep_spy(workspace, df):
        plans.append(get_query_plan(df))
        return original_keep(workspace, df)

    rules = {"a": filters.has_few_words(2), "b": filters.later_copies}
    with patch.object(Workspace, "keep", keep_spy):
        audit_filters(
            docs := documents(spark, ["a", "a"]), rules, labelled={"good": docs}
        )
    (plan,) = plans
    assert "LeftSemi" in plan and "LeftAnti" in plan
    assert "hashpartitioning(doc_id" not in plan and "Broadcast" not in plan
    assert not spark.catalog.listTables(pattern="reelfit_*")


def test_accepts_empty_input_and_rejects_empty_filters(spark):
    assert audit_filters(
        documents(spark, []), {"a": filters.has_few_words(1)}
    ).isEmpty()
    with pytest.raises(ValueError, match="filters"):
        audit_filters(documents(spark, ["a"]), {})
