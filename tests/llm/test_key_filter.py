"""Tests that the key filter keeps every match and drops nearly all other rows before the shuffle."""

import pytest

from reelfit.llm.key_filter import MAX_SLOTS, KeyFilter, join_with_key_filter
from reelfit.operators.lookup import Lookup
from tests.support import to_multiset, make_df


def test_large_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(2_000_000)
    key_filter = KeyFilter.of(keys, keys.count())
    assert key_filter.stopped(keys).isEmpty()
    assert key_filter.passed(spark.range(-1_000_000, 0)).count() < 1000


def test_filter_stays_broadcastable_regardless_of_key_count(spark):
    slots = Lookup.of(KeyFilter.of(spark.range(4 * MAX_SLOTS), 10**12).slots, "_slot")
    assert 0.95 * MAX_SLOTS < slots.n_rows <= MAX_SLOTS and slots.is_small


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_filtered_join_matches_unfiltered_join(spark, as_if_large, how):
    docs = make_df(
        spark, [(x, str(x)) for x in [*range(200), 7, None]], "doc_id int, text string"
    )
    lookup_df = make_df(
        spark, [(x, -x) for x in range(0, 300, 7)], "doc_id bigint, finding bigint"
    )
    joined_df = join_with_key_filter(Lookup.of(lookup_df, "doc_id"), docs, how)
    assert to_multiset(joined_df) == to_multiset(docs.join(lookup_df, "doc_id", how))
