"""Tests for tokenization, array utilities, packed shards and the workspace."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfit.llm.arrays import find, numbers, stable_argsort
from reelfit.llm.corpus import assign_blocks
from reelfit.llm.shards import CHUNKS_SCHEMA, Shards, pack, records, unpack
from reelfit.llm.words import Words, split_batches
from reelfit.llm.workspace import Workspace
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of
from tests.support import to_multiset, get_query_plan

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAäÄ \n\x0c\x1f\0", max_size=50),
        min_size=1,
    )
)
def test_tokenizes_words_and_assigns_unique_fingerprints(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    tokens = words.spellings(np.arange(len(words.starts))).to_pylist()
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    pairs = set(zip(tokens, words.fingerprints(), strict=True))
    assert len(pairs) == len(set(tokens)) == len(set(words.fingerprints()))


def test_split_batches_preserves_all_rows():
    texts = ["x" * n for n in (0, 5, 300, 1, 1, 40, 40, 40)] + [None]
    batches = list(split_batches([pa.record_batch({"text": texts})], limit=100))
    assert len(batches) > 1
    assert pa.Table.from_batches(batches)["text"].to_pylist() == texts


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**63 - 1), st.integers(0, 70_000))
    )
)
def test_argsort_is_stable(rows):
    order = stable_argsort(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@pytest.mark.parametrize("n_among", [0, 50, 50_000])
def test_find_returns_index_of_first_occurrence(n_among):
    values = np.random.default_rng(1).integers(-20_000, 20_000, 5000 + n_among) << 10
    queries, candidates = values[:5000], values[5000:]
    first_index = {
        value: index for index, value in reversed(list(enumerate(candidates)))
    }
    assert find(queries, candidates).tolist() == [
        first_index.get(value, -1) for value in queries
    ]


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_pack_round_trips_int64_values(values):
    columns = [
        np.array(column, np.int64)
        for column in (values, sorted(values), [7] * len(values))
    ]
    packed = pa.scalar(pack(*columns))
    assert np.array_equal(unpack(packed, packed), np.tile(columns, 2))


@pytest.mark.parametrize("shards", [Shards(5), Shards(50, fan_out=3)])
def test_routes_each_record_to_its_shard_exactly_once(spark, shards):
    def collect_routed_records(wave):
        def route_batches(batches):
            for batch in batches:
                yield wave.deal(numbers(batch["id"]) % wave.count, numbers(batch["id"]))

        def unpack_shard(chunks):
            (ids,) = records(chunks)
            return pa.table(
                {"shard": pa.repeat(chunks["shard"][0], len(ids)), "id": ids}
            )

        chunks = spark.range(0, 500, 1, 3).mapInArrow(route_batches, CHUNKS_SCHEMA)
        return to_multiset(
            wave.gather(chunks).applyInArrow(unpack_shard, "shard long, id long")
        )

    actual = sum(map(collect_routed_records, shards.waves(2)), Counter())
    assert actual == Counter(
        (record_id % shards.count, record_id) for record_id in range(500)
    )


def test_splits_skewed_key_into_blocks(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    assigned_df = assign_blocks(df, "key", "1", 100, F.xxhash64("id"))
    sizes = to_multiset(assigned_df, "family", "slice")
    assert sizes.total() == 3000
    assert max(sizes.values()) <= 200
    blocks_per_key = Counter(
        key for key, _, _ in to_multiset(assigned_df, "key", "family", "slice")
    )
    assert [key for key, n in blocks_per_key.items() if n > 1] == [-1]


def test_workspace_cleans_up_only_staged_tables(spark):
    with Workspace(spark) as workspace:
        tables = workspace.stage(spark.range(1)), workspace.keep(spark.range(1))
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    assert [file.exists() for file in files] == [False, True]


def test_temporarily_raises_shuffle_partitions_to_shard_count(spark):
    def get_aggregation_plan():
        return get_query_plan(spark.range(9).groupBy(F.col("id") % 2).count())

    with Shards(777).spread_out(spark):
        assert ", 777)" in get_aggregation_plan()
    with Shards(1).spread_out(spark):
        assert (
            f", {spark.conf.get('spark.sql.shuffle.partitions')})"
            in get_aggregation_plan()
        )
