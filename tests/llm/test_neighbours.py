"""Tests for nearest-neighbour search over learned partitions, against brute-force search."""

import numpy as np
import pytest

from reelfit.llm.neighbours import build_index
from reelfit.llm.partitioning import Router, partition_graph, l2_normalize
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(n_rows, n_clusters=24, length=16):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_clusters, length))[np.arange(n_rows) % n_clusters]
    return (centres + 0.4 * rng.normal(size=centres.shape)) * rng.uniform(
        0.8, 1.2, (n_rows, 1)
    )


def collect_neighbour_lists(matches_df):
    neighbour_lists = {}
    for query_id, rank, vec_id, score in sorted(matches_df.collect()):
        neighbour_lists.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(neighbour_lists[query_id])
    return neighbour_lists


def test_probing_few_partitions_achieves_high_recall(spark):
    vectors = generate_clustered_vectors(3000)
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(df, n_parts=16, sample_rows=1500, trial_queries=200)
    assert index.parts.table.toPandas()["size"].sum() == len(vectors)
    assert index.recall[5] >= 0.95
    neighbour_lists = collect_neighbour_lists(
        index.search(df.where("vec_id % 20 = 0"), block_rows=100)
    )
    assert sorted(neighbour_lists) == list(range(0, 3000, 20))
    n_hits = 0
    for query_id, matches in neighbour_lists.items():
        dot_products = vectors @ vectors[query_id]
        ids, scores = map(list, zip(*matches, strict=True))
        assert len(set(ids) - {query_id}) == 20
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(dot_products[ids].tolist())
        )
        dot_products[query_id] = -np.inf
        n_hits += len(set(ids) & set(np.argsort(-dot_products)[:20]))
    assert n_hits >= 0.93 * 20 * len(neighbour_lists)


def test_candidates_per_query_stay_stable_as_index_grows(spark):
    rng, n_candidates = np.random.default_rng(2), []
    centres = rng.normal(size=(8, 32))
    axes = rng.normal(size=(8, 2, 32))
    for n_rows in (3000, 12_000):
        cluster_ids = np.arange(n_rows) % 8
        offsets = np.einsum(
            "ij,ijk->ik", rng.uniform(-0.5, 0.5, (n_rows, 2)), axes[cluster_ids]
        )
        vectors = l2_normalize(centres[cluster_ids] + offsets)
        df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        queries_df = df.where("vec_id % 21 = 0")
        index = build_index(df, part_rows=100, sample_rows=512, trial_queries=200)
        assert len(index.routers) > 1
        assert index.parts.table.toPandas()["size"].max() <= 200
        assert sorted(index.vectors.toPandas().vec_id) == list(range(n_rows))
        recalls = []
        for query_id, matches in collect_neighbour_lists(
            index.search(queries_df)
        ).items():
            exact_neighbours = np.argsort(-vectors @ vectors[query_id])[1:21]
            recalls.append(
                len({vec_id for vec_id, _ in matches} & set(exact_neighbours)) / 20
            )
        assert len(recalls) == queries_df.count() and np.mean(recalls) >= 0.9
        n_candidates.append(
            index.probes(queries_df).toPandas()["size"].sum() / len(recalls)
        )
    assert n_candidates[1] <= 1.25 * n_candidates[0] <= 500


def test_search_only_matches_vectors_of_same_dimension(spark, at_any_size):
    low_dim = generate_clustered_vectors(300, length=4)
    high_dim = generate_clustered_vectors(30, length=6)
    df = make_df(
        spark, enumerate([*low_dim.tolist(), *high_dim.tolist()]), EMBEDDINGS_SCHEMA
    )
    neighbour_lists = collect_neighbour_lists(
        build_index(df, recall=1).search(df.where("vec_id IN (0, 300)"), 3)
    )
    for first_id, vectors in ((0, low_dim), (300, high_dim)):
        exact_neighbours = 1 + np.argsort(-vectors[1:] @ vectors[0])[:3]
        assert [
            vec_id - first_id for vec_id, _ in neighbour_lists[first_id]
        ] == exact_neighbours.tolist()


def test_duplicate_vectors_are_ranked_by_id(spark, as_if_large):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = 3 * vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    neighbour_lists = collect_neighbour_lists(
        build_index(df).search(df.where("vec_id IN (3, 300)"), 4, block_rows=50)
    )
    assert {
        query_id: [vec_id for vec_id, _ in matches]
        for query_id, matches in neighbour_lists.items()
    } == {3: [0, 6, 9, 12], 300: [0, 3, 6, 9]}


def test_invalid_vectors_are_excluded(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (None, [9.0, 9.0])] + [
        (3, [-1.0, 0.0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    df = make_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], EMBEDDINGS_SCHEMA
    )
    df = with_conflicting_columns(df, "part parts score rank query_id")
    assert collect_neighbour_lists(build_index(df).search(df)) == {
        1: [(2, 2.0), (3, -1.0)],
        2: [(1, 2.0), (3, -2.0)],
        3: [(1, -1.0), (2, -2.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_matches(spark, rows):
    df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    matches_df = build_index(df).search(df)
    assert (matches_df.columns, matches_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_partitions_are_balanced_and_learnable_with_low_edge_cut():
    vectors = generate_clustered_vectors(960)
    neighbours = np.argsort(-vectors @ vectors.T)[:, :10]
    partition_ids = partition_graph(vectors, neighbours, 8)
    assert np.bincount(partition_ids).max() <= 1.05 * 960 / 8
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() >= 0.85
    router = Router.fit(vectors, np.eye(8)[partition_ids])
    assert (router.logits(vectors).argmax(axis=1) == partition_ids).mean() >= 0.9
