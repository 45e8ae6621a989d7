"""Tests for connected components and k-cores on graphs that need many iterations to converge."""

import random
from unittest.mock import patch

from reelfit.operators import graph
from reelfit.operators.graph import rating_components, compute_k_core
from tests.support import to_multiset, make_df


def make_ratings_df(spark, edges):
    return make_df(spark, [(user, item, 3.0, 0) for user, item in edges])


def test_each_long_chain_forms_one_connected_component(spark, at_any_size):
    users = random.Random(1).sample(range(-500, 500), 400)
    chains = [users[:300], users[300:399], users[399:]]
    # Each user rates the items matching their own ID and the previous user's ID in the chain.
    edges = [(user, user) for user in users]
    edges += [
        (user, prev_user)
        for chain in chains
        for prev_user, user in zip(chain, chain[1:], strict=False)
    ]
    expected = {
        (min(chain), len(chain), len(chain), 2 * len(chain) - 1, 3.0): 1
        for chain in chains
    }
    assert to_multiset(rating_components(make_ratings_df(spark, edges))) == expected


def test_user_and_item_with_same_id_are_distinct_nodes(spark):
    components_df = rating_components(make_ratings_df(spark, [(1, 2), (2, 1)]))
    assert set(to_multiset(components_df, "component_id")) == {(1,), (2,)}


def band(n_users, first_id):
    """Return edges linking each user to three consecutive items.

    K-core pruning removes this graph from its ends, one node at a time.
    """
    return [
        (first_id + i, first_id + i + offset)
        for i in range(n_users)
        for offset in range(3)
    ]


def test_k_core_fully_prunes_long_cascade(spark):
    core_edges = [(user, item) for user in range(3) for item in range(4)]
    core_df = compute_k_core(
        make_ratings_df(spark, core_edges * 2 + band(2000, 100) + [(1000, 0)]),
        min_support=3,
    )
    assert to_multiset(core_df) == {(user, item, 4, 3): 1 for user, item in core_edges}


def test_k_core_prunes_cross_partition_chain_in_one_full_pass(spark, as_if_large):
    core_edges = [(user, item) for user in range(3) for item in range(4)]
    with patch.object(
        graph, "_sure_to_fall", wraps=graph._sure_to_fall
    ) as full_pass_spy:
        core_df = compute_k_core(
            make_ratings_df(spark, core_edges + band(300, 100)), min_support=3
        )
    assert to_multiset(core_df) == {(user, item, 4, 3): 1 for user, item in core_edges}
    assert full_pass_spy.call_count == 1


def test_k_core_prunes_across_partitions_and_retains_ring(spark, as_if_large):
    ring_edges = [
        (user, (user + offset) % 5) for user in range(5) for offset in range(3)
    ]
    core_df = compute_k_core(
        make_ratings_df(spark, ring_edges + band(6, 100)), min_support=3
    )
    assert to_multiset(core_df) == {(user, item, 3, 3): 1 for user, item in ring_edges}
