"""Tests that skew handling does not change the results of joins, sums, ranks and quantiles."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.operators.as_of import with_next_event
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import top_per_group, with_position
from reelfit.operators.skew import SALT_COLUMN, HotKeys
from reelfit.operators.sums import should_repartition_by_key
from reelfit.session import BROADCAST_BYTES_KEY, temporary_settings
from tests.support import to_multiset, make_df, get_query_plan

SKEWED_KEYS = [7] * 600 + [None] * 300 + list(range(100))


@pytest.fixture
def skewed(spark):
    return make_df(spark, [(key, 1) for key in SKEWED_KEYS], "key bigint, x bigint")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "entries", [[(7, "a"), (7, "b"), (3, "c")], [(None, "d"), (500, "e")]]
)
def test_lookup_join_matches_null_safe_join(spark, skewed, at_any_size, how, entries):
    lookup = Lookup.of(make_df(spark, entries, "key bigint, value string"), "key")
    expected = Counter()
    for key in SKEWED_KEYS:
        matches = [
            (key, 1, value) for lookup_key, value in entries if lookup_key == key
        ]
        rows_by_join_type = {"left": matches or [(key, 1, None)], "inner": matches}
        rows_by_join_type |= {
            "left_semi": [(key, 1)] * bool(matches),
            "left_anti": [(key, 1)] * (not matches),
        }
        expected.update(rows_by_join_type[how])
    assert to_multiset(lookup.join(skewed, how)) == expected


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    texts_df = make_df(
        spark,
        [(1, "x" * 5000, ["y" * 5000])],
        "key bigint, text string, list array<string>",
    )
    lookup = Lookup.of(texts_df, "key")
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert not lookup.select("text").is_small
        assert not lookup.select("list").is_small
        assert not lookup.select().select("repeat('z', 5000) AS made").is_small
        assert lookup.select("length(text) AS length").is_small
        assert SALT_COLUMN in get_query_plan(lookup.join(skewed))
    assert SALT_COLUMN not in get_query_plan(lookup.join(skewed))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_broadcasts_hot_keys(spark, skewed, how):
    counts_df = skewed.filter("key IS NULL OR key < 80").groupBy("key").count()
    lookup = Lookup.build(counts_df, "key")
    expected_df = lookup.select("-count AS value").join(skewed, how)
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "500"}):
        assert lookup.select("1 AS even").with_head("even").head is None
        split_lookup = (
            lookup.with_head("count").select("-count AS made").rename(made="value")
        )
        assert set(to_multiset(split_lookup.head.table, "key")) == {(7,), (None,)}
        assert to_multiset(
            split_lookup.join(skewed, how), *expected_df.columns
        ) == to_multiset(expected_df)


def test_large_lookup_is_filtered_to_join_keys_of_small_input(spark):
    lookup = Lookup.of(
        spark.range(1000).selectExpr("nullif(id, 0) AS key", "-id AS value"), "key"
    )
    small_df = make_df(spark, [(5,), (5,), (None,), (-1,)], "key bigint")
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        filtered_lookup = lookup.for_keys_of(small_df)
        assert (filtered_lookup.n_rows, filtered_lookup.is_small) == (2, True)
        assert to_multiset(filtered_lookup.join(small_df)) == to_multiset(
            lookup.join(small_df)
        )


def test_salting_distributes_duplicate_rows_of_hot_keys(skewed, as_if_large):
    bucket_sizes = to_multiset(
        HotKeys.of(skewed, ["key"]).salt(skewed), "key", SALT_COLUMN
    )
    assert sum(bucket_sizes.values()) == len(SKEWED_KEYS)
    assert max(bucket_sizes.values()) <= len(SKEWED_KEYS) / 4
    assert {salt for key, salt in bucket_sizes if key not in (7, None)} == {0}


def test_only_hot_keys_are_split_across_partitions(skewed, as_if_large):
    doubled_df = skewed.union(skewed)
    repartitioned_df = HotKeys.of(doubled_df, ["key"]).gather(doubled_df)
    assert to_multiset(repartitioned_df) == to_multiset(doubled_df)
    partitions_per_key = Counter(
        key
        for key, _ in to_multiset(
            repartitioned_df.select("key", F.spark_partition_id().alias("task"))
        )
    )
    assert {key for key, n in partitions_per_key.items() if n > 1} == {7, None}


def test_repartitions_only_when_keys_are_spread_across_partitions(spark, as_if_large):
    df = spark.range(0, 64_000, 1, 16)
    assert should_repartition_by_key(
        df.selectExpr("id % 4000 AS key"), ["key"], 64_000, 42
    )
    assert not should_repartition_by_key(
        df.selectExpr("id DIV 16 AS key"), ["key"], 64_000, 42
    )
    assert not should_repartition_by_key(
        df.selectExpr("id % 4000 AS key"), ["key"], 64_000, 2
    )


def test_duplicate_rows_get_consecutive_positions(skewed, at_any_size):
    positions = to_multiset(
        with_position(skewed, ["key"], ["x"]), "key", "position", "group_size"
    )
    assert positions == Counter(
        (key, position, n)
        for key, n in Counter(SKEWED_KEYS).items()
        for position in range(n)
    )


def test_weighted_positions_are_prefix_sums_in_sort_order(spark, at_any_size):
    values = list(range(200, 0, -1))
    df = make_df(
        spark, [(x,) for x in random.Random(1).sample(values, 200)], "x bigint"
    )
    positions_df = with_position(df, [], [F.desc("x")], weight="x")
    prefix_sums = accumulate(values, initial=0)
    assert dict(positions_df.select("x", "position").collect()) == dict(
        zip(values, prefix_sums, strict=False)
    )


def test_skew_handling_recomputes_same_results_after_shuffle_output_loss(
    spark, skewed, as_if_large
):
    lookup = Lookup.build(skewed.groupBy("key").count(), "key")
    result_df = lookup.join(with_position(skewed, ["key"], ["x"]))
    expected = Counter(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == expected


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in get_query_plan(top_per_group(skewed, ["key"], ["x"], 2)).split("Exchange")[1]
    )


def test_next_event_matches_brute_force_search(spark, at_any_size):
    rng = random.Random(3)
    rows = [
        (i, rng.choice([1, 1, 2, 3, None]), rng.randrange(-40, 200)) for i in range(300)
    ]
    events = [
        (rng.choice([1, 1, 2, None]), rng.randrange(-40, 200, 3), i) for i in range(50)
    ]
    joined_df = with_next_event(
        make_df(spark, rows, "id int, key int, ts bigint"),
        make_df(spark, events, "key int, ts bigint, event int"),
        ["key"],
        within=10,
        name="next",
    )

    def find_next_event(key, ts):
        candidates = (
            (event_ts, event_id)
            for event_key, event_ts, event_id in events
            if key and event_key == key and 0 <= event_ts - ts <= 10
        )
        return min(candidates, default=None)

    assert to_multiset(joined_df, "id", "next") == Counter(
        (i, find_next_event(key, ts)) for i, key, ts in rows
    )
