"""Graph algorithms on the bipartite user-item graph, where each rating is an edge."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sums import stack, sum_by_key
from reelfit.session import run_concurrently, get_rows_per_slice
from reelfit.sources.scratch import checkpoint, stage

# Filter on items first: there are fewer of them, so their joins are cheaper.
_SIDES = ("item", "user")

# Nodes with support below this multiple of `min_support` are at risk of cascading removal.
_AT_RISK_MULTIPLE = 4

# Pairs are much narrower than full rows, so one peeling task can process several slices of them.
_SLICES_PER_CHAIN_TASK = 16


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return the user, item and rating counts and the mean rating of each connected component.

    `component_id` is the component's minimum user ID. Each item is first contracted into its
    minimum user ID (its hub), and each user into the minimum hub of its items. This takes two
    passes over the ratings and usually leaves very few edges.
    """
    hubs = ratings.groupBy("item_id").agg(
        F.min("user_id").alias("hub"), F.count("*").alias("n")
    )
    items = Lookup.build(hubs, "item_id").with_head("n").select("hub")
    sums = {"n": "1", "total": "rating"}
    user_hubs = stage(sum_by_key(items.join(ratings), ["user_id", "hub"], sums))
    agg_exprs = ("min(hub) AS node", "sum(n) AS n", "sum(total) AS total")
    users = Lookup.build(
        user_hubs.groupBy("user_id").agg(*map(F.expr, agg_exprs)), "user_id"
    )
    links = users.select("node").join(user_hubs).selectExpr("node", "hub AS other")
    members = stack(users.table, items.table.withColumnRenamed("hub", "node"))
    return (
        component_roots(links)
        .join(members)
        .groupBy(F.coalesce("root", "node").alias("root"))
        .agg(
            F.expr("min(user_id) AS component_id"),
            F.expr("count(user_id) AS n_users"),
            F.expr("count(item_id) AS n_items"),
            F.expr("sum(n) AS n_ratings"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
        )
        .drop("root")
    )


def component_roots(links: DataFrame) -> Lookup:
    """Map each node in the (`node`, `other`) edge list to its component's representative, `root`.

    Uses randomized contraction: each node takes the label of its minimum-hash neighbor, and nodes
    with the same label are merged. Each round shrinks any graph by a constant factor on average,
    so even a long path needs only logarithmically many rounds (Boegeholz, Brand and Todor, ICDE
    2020). Once the remaining edges fit in one slice, a single task finishes the computation.
    """
    return _label_merged_nodes(links, _union_find_roots)


def _label_merged_nodes(links: DataFrame, label: Callable) -> Lookup:
    """Contract the graph until its edges fit in one slice, then assign `root` using `label`."""
    mappings: list[Lookup] = []
    while True:
        ordered = links.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        links = checkpoint(ordered.filter("node != other").distinct())
        if links.count() <= get_rows_per_slice(links.sparkSession):
            break
        endpoints = links.selectExpr("array(node, other) AS ends").withColumn(
            "node", F.explode("ends")
        )
        neighbors = endpoints.withColumn("name", F.explode("ends"))
        min_hash_label = F.expr(
            f"min_by(name, xxhash64({len(mappings)}, name)) AS name"
        )
        mapping = Lookup.build(neighbors.groupBy("node").agg(min_hash_label), "node")
        mappings.append(mapping)
        relabeled = attach(
            links, mapping, mapping.rename(node="other", name="other_name")
        )
        links = relabeled.selectExpr("name AS node", "other_name AS other")

    roots = Lookup.build(
        links.repartition(1).mapInArrow(label, "node long, root long"), "node"
    )
    for mapping in reversed(mappings):
        resolved = roots.rename(node="name").join(mapping.table)
        roots = Lookup.build(
            resolved.selectExpr("node", "coalesce(root, name) AS root"), "node"
        )
    return roots


def compute_k_core(ratings: DataFrame, min_support: int = 5) -> DataFrame:
    """Return the largest set of distinct pairs in which every node has degree >= `min_support`.

    The output columns are user_id, item_id, user_support and item_support. Removing one node can
    trigger a cascade of any length. Cascades pass through low-support nodes, so they are fully
    propagated on the subgraph of those nodes before support is recounted over all pairs.
    """
    pairs = staged = stage(ratings.select("user_id", "item_id").distinct())
    removed = None
    while True:
        count_jobs = (
            partial(_count_supports, pairs, side, min_support) for side in _SIDES
        )
        supports = run_concurrently(ratings.sparkSession, *count_jobs)
        if not any(support.totals["n_weak"] for support in supports):
            by_item, by_user = supports
            core = attach(pairs, by_item.with_head("item_support"), by_user)
            return core.select("user_id", "item_id", "user_support", "item_support")
        to_remove = _sure_to_fall(pairs, supports, min_support).distinct()
        removed = checkpoint(
            to_remove if removed is None else stack(removed, to_remove)
        )
        users, items = (
            Lookup.of(removed.select(key).dropna(), key) for key in staged.columns
        )
        pairs = users.join(items.join(staged, "left_anti"), "left_anti", probe=staged)
        # Reapply the anti joins on each pass while they can be broadcast; otherwise materialize.
        if not (users.is_small and items.is_small):
            pairs = staged = stage(pairs.select(*staged.columns))
            removed = None


def _count_supports(pairs: DataFrame, side: str, min_support: int) -> Lookup:
    support_col = f"{side}_support"
    counts = pairs.groupBy(f"{side}_id").agg(F.count("*").alias(support_col))
    return Lookup.build(
        counts, f"{side}_id", n_weak=f"count_if({support_col} < {min_support})"
    )


def _sure_to_fall(
    pairs: DataFrame, supports: list[Lookup], min_support: int
) -> DataFrame:
    """Return users and items, one per row, that are below `min_support` now or after a cascade."""
    at_risk, below_min = pairs, []
    for side, support in zip(_SIDES, supports, strict=True):
        below_min.append(
            support.table.filter(f"{side}_support < {min_support}").select(f"{side}_id")
        )
        low_support = support.table.filter(
            f"{side}_support < {_AT_RISK_MULTIPLE * min_support}"
        )
        at_risk = Lookup.of(low_support, f"{side}_id").join(at_risk, "inner")
    return stack(*below_min, *_propagate_removals(checkpoint(at_risk), min_support))


def _propagate_removals(pairs: DataFrame, min_support: int) -> Iterator[DataFrame]:
    """Yield DataFrames of removed nodes. Tasks only sync to continue cross-partition cascades."""
    pairs_per_task = _SLICES_PER_CHAIN_TASK * get_rows_per_slice(pairs.sparkSession)
    peel = partial(_peel_partition, min_support=min_support)
    columns = pairs.columns
    schema = ", ".join([*(f"{name} long" for name in columns), "lost boolean"])
    # Every node here has only a few pairs, so these windows cannot be skewed.
    lost_counts = {
        side: F.count_if("lost").over(Window.partitionBy(f"{side}_id"))
        for side in _SIDES
    }
    supports = {
        f"{side}_support": F.col(f"{side}_support") - n
        for side, n in lost_counts.items()
    }
    while True:
        n_tasks = pairs.count() // pairs_per_task + 1
        peeled = (
            _partition_by_dfs_order(pairs, n_tasks)
            .select(*columns)
            .mapInArrow(peel, schema)
        )
        peeled = checkpoint(peeled.withColumns(supports))
        for side in _SIDES:
            yield peeled.filter(f"{side}_support < {min_support}").select(f"{side}_id")
        if n_tasks == 1 or peeled.filter("lost").isEmpty():
            return
        pairs = peeled.filter("NOT lost")


def _partition_by_dfs_order(pairs: DataFrame, n_tasks: int) -> DataFrame:
    """Range-partition pairs evenly in depth-first order, so few cascades cross partitions."""
    if n_tasks == 1:
        return pairs.repartition(1)
    edges = pairs.selectExpr(
        "*", "xxhash64(0, user_id) AS node", "xxhash64(1, item_id) AS other"
    )
    dfs_order = _label_merged_nodes(edges.select("node", "other"), _number_nodes_dfs)
    return dfs_order.join(edges).repartitionByRange(n_tasks, "root", "node")


def _peel_partition(
    batches: Iterator[pa.RecordBatch], min_support: int
) -> Iterator[pa.RecordBatch]:
    """Flag the pairs of nodes below `min_support` as `lost`, repeating until convergence.

    A task sees only its own partition, but it starts from the global support counts, so it never
    removes a pair that belongs to the k-core.
    """
    if not (batches := list(batches)):
        return
    pairs = pa.Table.from_batches(batches)
    sides = []
    for side in _SIDES:
        _, first_idx, node_idx = np.unique(
            pairs[f"{side}_id"], return_index=True, return_inverse=True
        )
        pairs_by_node = np.split(np.argsort(node_idx), np.cumsum(np.bincount(node_idx)))
        sides.append(
            (node_idx, pairs[f"{side}_support"].to_numpy()[first_idx], pairs_by_node)
        )
    is_lost = np.any(
        [support[node_idx] < min_support for node_idx, support, _ in sides], axis=0
    )
    frontier = np.flatnonzero(is_lost)
    while len(frontier):
        candidates = [frontier]
        for node_idx, support, pairs_by_node in sides:
            affected, n_lost = np.unique(node_idx[frontier], return_counts=True)
            support[affected] -= n_lost
            candidates += [
                pairs_by_node[x] for x in affected[support[affected] < min_support]
            ]
        candidates = np.unique(np.concatenate(candidates))
        frontier = candidates[~is_lost[candidates]]
        is_lost[frontier] = True
    yield from pairs.append_column("lost", [is_lost]).to_batches()


def _number_nodes_dfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the nodes in depth-first traversal order."""
    neighbors, visit_order = defaultdict(list), {}
    for batch in batches:
        for node, other in zip(*batch.to_pydict().values(), strict=True):
            neighbors[node].append(other)
            neighbors[other].append(node)
    pending = list(neighbors)
    while pending:
        if (node := pending.pop()) not in visit_order:
            visit_order[node] = len(visit_order)
            pending += neighbors[node]
    if visit_order:
        yield pa.record_batch(
            {"node": list(visit_order), "root": list(visit_order.values())}
        )


def _union_find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find component roots with union-find, attaching the larger root ID to the smaller one."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique([links["node"], links["other"]], return_inverse=True)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[endpoints.reshape(2, -1)])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
