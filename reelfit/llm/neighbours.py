"""Approximate maximum inner product search with learned partitions.

Follows Dong, Indyk, Razenshteyn and Wagner (ICLR 2020). The nearest-neighbour graph of a sample is
split into balanced partitions, and a small classifier (the router) learns which partitions contain
a vector's neighbours. Each vector is assigned to its most probable partition. Oversized partitions
are split recursively, so a table of any size ends up in the small leaves of a tree of routers.

A query traverses the tree by beam search, and the candidates in its most probable partitions are
ranked by exact inner product. The number of partitions to probe depends on the data, so it is
tuned by measuring recall against a brute-force search.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.arrays import fingerprint, flatten, numbers, concat_ranges, find_runs
from reelfit.llm.corpus import deduplicate_by_key
from reelfit.llm.partitioning import Router, partition_graph
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import top_per_group
from reelfit.operators.skew import group_for_expensive_udf
from reelfit.sources.scratch import checkpoint

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_PATHS_SCHEMA = "vec_id long, part long, log_p double"
_ROUTERS_SCHEMA = "part long, weights array<double>, intercepts array<double>"

# Hash-based key between 0 and 1 that gives the vectors a deterministic pseudo-random order.
_SAMPLE_KEY_EXPR = "shiftrightunsigned(xxhash64(vec_id, 'sample'), 11) / pow(2, 53)"

_GRAPH_DEGREE = 10
_MAX_BRANCHES = 128
_SAMPLES_PER_BRANCH = range(32, 513)

# Split a partition that exceeds the target size by this factor, unless it retained at least this
# fraction of its parent's rows, as happens with many duplicate vectors.
_MAX_OVERSIZE_FACTOR = 2
_UNSPLITTABLE_FRACTION = 0.9

_INITIAL_BEAM_WIDTH = 32
_BLOCK_ROWS = 16_384
_PRODUCTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class LearnedIndex:
    """Index of `vectors` (vec_id, embedding, part), with sizes in `parts` and per-level `routers`.

    `recall[n]` is the measured fraction of true neighbours in a query's n + 1 most probable
    partitions, minus two standard errors. Probing `n_probes` partitions met the target recall.
    """

    vectors: DataFrame
    parts: Lookup
    routers: tuple[Lookup, ...]
    recall: np.ndarray
    n_probes: int

    def search(
        self, queries: DataFrame, k: int = 20, block_rows: int = _BLOCK_ROWS
    ) -> DataFrame:
        """Return the top `k` matches (query_id, rank, vec_id, score) for each query.

        `queries` (vec_id, embedding) are validated as in `build_index`. A query never matches its
        own id, and ties go to the lower vec_id. Each task compares about `block_rows` queries with
        as many vectors, regardless of partition size or query skew.
        """
        queries = checkpoint(_select_valid_vectors(queries))
        probes_df = self._probes(queries, k)
        tile_exprs = (
            f"count DIV {block_rows} + 1 AS n_lanes",
            f"size DIV {block_rows} + 1 AS n_slices",
        )
        tiles_df = (
            probes_df.groupBy("part", "size").count().selectExpr("part", *tile_exprs)
        )
        routed_df = probes_df.select("vec_id", "part").join(
            queries.drop("part"), "vec_id"
        )
        matches_df = _cogroup_by_tile(
            routed_df,
            self.vectors,
            tiles_df,
            partial(best_matches, k=k),
            _MATCHES_SCHEMA,
        )
        return _rank_matches(matches_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def probes(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the partitions each query probes (vec_id, part, size), to gauge search cost.

        A query probes its `n_probes` most probable partitions, and more if needed until they
        contain over `k` vectors.
        """
        return self._probes(checkpoint(_select_valid_vectors(queries)), k)

    def _probes(self, queries: DataFrame, k: int) -> DataFrame:
        top_parts_df = self._descend(queries, max(len(self.recall), k + 1))
        preceding_size = F.sum("size").over(
            Window.partitionBy("vec_id").orderBy("place")
        ) - F.col("size")
        candidates_df = self.parts.join(top_parts_df, "inner").withColumn(
            "earlier", preceding_size
        )
        probes_df = candidates_df.filter(f"place <= {self.n_probes} OR earlier <= {k}")
        return checkpoint(probes_df.select("vec_id", "part", "size"))

    def _descend(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Return each query's `beam_width` most probable partitions, ranked from 1 in `place`."""
        paths = queries.selectExpr("vec_id", "part", "0D AS log_p", "1 AS place")
        for routers in self.routers:
            active_df, finished_df = (
                routers.select().join(paths, how) for how in ("left_semi", "left_anti")
            )
            routed_df = active_df.join(queries.drop("part"), "vec_id")
            expand_paths = partial(_select_top_branches, most=beam_width)
            tiles_df = _plan_router_tiles(active_df.groupBy("part").count())
            expanded_df = _cogroup_by_tile(
                routed_df, routers.table, tiles_df, expand_paths, _PATHS_SCHEMA
            )
            combined_df = expanded_df.unionByName(finished_df.drop("place"))
            paths = checkpoint(
                top_per_group(
                    combined_df, ["vec_id"], [F.desc("log_p"), "part"], beam_width
                )
            )
        return paths


def build_index(
    embeddings: DataFrame,
    n_parts: int | None = None,
    part_rows: int = 1024,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 16_384,
    trial_queries: int = 500,
) -> LearnedIndex:
    """Build an index over `embeddings` (vec_id, embedding) with about `n_parts` partitions.

    By default the target partition size is `part_rows` or four times the square root of the row
    count, whichever is smaller. Each split is fitted in a single task on a random sample of at
    most `sample_rows` vectors from the partition. `recall` at `k` is measured against a brute-force
    search of all rows, using at most `trial_queries` vectors held out from fitting.

    Vectors that are null, all zero, or contain a null or non-finite value are dropped. Each vector
    dimension gets its own tree, since inner products across dimensions are undefined. Rows are
    deduplicated by id, keeping the greatest vector, and rows with a null id are dropped. Other
    columns are ignored. An index built from an empty table returns no matches.
    """
    if min(n_parts or 1, part_rows, k) < 1 or sample_rows < 2 * _SAMPLES_PER_BRANCH[0]:
        raise ValueError(
            "Sizes must be positive, and a sample must be enough for two parts."
        )
    vectors = _select_valid_vectors(embeddings)
    n_rows = vectors.count()
    part_rows = max(
        n_rows / n_parts if n_parts else min(part_rows, 4 * math.sqrt(n_rows)), 1
    )
    n_holdout = min(trial_queries, n_rows // 4)
    oversampled_df = vectors.filter(f"{_SAMPLE_KEY_EXPR} * {n_rows} < {2 * n_holdout}")
    holdout_df = oversampled_df.orderBy(F.expr(_SAMPLE_KEY_EXPR)).limit(n_holdout)
    holdout = Lookup.build(
        holdout_df, "vec_id", last_ticket=f"coalesce(max({_SAMPLE_KEY_EXPR}), 0)"
    )
    vectors, routers = _build_tree(
        vectors, part_rows, sample_rows, holdout.totals["last_ticket"]
    )
    parts = Lookup.build(
        vectors.groupBy("part").agg(F.count("*").alias("size")), "part"
    )
    exhaustive_index = LearnedIndex(vectors, parts, routers, np.ones(1), parts.n_rows)
    return (
        _tune_probes(exhaustive_index, holdout.table, k, recall)
        if routers
        else exhaustive_index
    )


def best_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top `k` candidates by inner product, excluding self-matches.

    A matrix product selects a shortlist. Its rounding depends on row position, so shortlisted
    scores are recomputed in component order to give identical vectors identical scores.
    """
    query_ids = numbers(queries["vec_id"])
    candidate_ids = numbers(candidates["vec_id"])
    results = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    if len(queries) and len(candidates):
        query_matrix = _to_matrix(queries["embedding"])
        candidate_matrix = _to_matrix(candidates["embedding"])
        retained_idx = _limit_duplicates(candidate_matrix, candidate_ids, k + 1)
        candidate_matrix = candidate_matrix[retained_idx]
        candidate_ids = candidate_ids[retained_idx]
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        n_blocks = len(query_matrix) * len(candidate_matrix) // _PRODUCTS_PER_BATCH + 1
        for block in np.array_split(np.arange(len(query_matrix)), n_blocks):
            products = np.nan_to_num(
                query_matrix[block] @ candidate_matrix.T, copy=False
            )
            kth = max(len(candidate_matrix) - k - 1, 0)
            threshold = np.partition(products, kth, axis=1)[:, kth] - tolerance[block]
            query_idx, match_idx = np.nonzero(
                (products >= threshold[:, None])
                & (query_ids[block, None] != candidate_ids)
            )
            query_idx = block[query_idx]
            scores = np.zeros(len(match_idx))
            for query_component, candidate_component in zip(
                query_matrix.T, candidate_matrix.T, strict=True
            ):
                scores += query_component[query_idx] * candidate_component[match_idx]
            order = np.lexsort((candidate_ids[match_idx], -scores, query_idx))
            top_idx = order[concat_ranges(0, find_runs(query_idx[order])[1]) < k]
            results.append(
                (
                    query_ids[query_idx[top_idx]],
                    candidate_ids[match_idx[top_idx]],
                    scores[top_idx],
                )
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _limit_duplicates(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Return row indices that keep up to `most` copies of each vector, preferring lower ids."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    return order[concat_ranges(0, find_runs(group_ids[order])[1]) < most]


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Filter and deduplicate vectors, using the dimension as the root partition id (`part`)."""
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = rows.selectExpr(
        "bigint(vec_id)", f"CAST(embedding AS array<{element_type}>)"
    ).filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    root_part = F.size("embedding").cast("long")
    return deduplicate_by_key(vectors, "vec_id", "embedding").withColumn(
        "part", root_part
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten(vectors)[0].astype(float).reshape(len(vectors), -1)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    top_df = top_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_df.withColumnRenamed("place", "rank")


def _plan_router_tiles(counts_df: DataFrame) -> DataFrame:
    """Plan the tiles that cogroup the `count` rows of each `part` with its single router."""
    return counts_df.selectExpr(
        "part", f"count DIV {_BLOCK_ROWS} + 1 AS n_lanes", "1L AS n_slices"
    )


def _cogroup_by_tile(
    left_df: DataFrame,
    right_df: DataFrame,
    tiles_df: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to all pairs of `n_lanes` left and `n_slices` right buckets per `part`."""
    tile_shapes = Lookup.build(
        tiles_df, "part", n_tiles="coalesce(sum(n_lanes * n_slices), 0)"
    )
    grouped_sides = []
    for df, salt_col, replica_col in (
        (left_df, "lane", "slice"),
        (right_df, "slice", "lane"),
    ):
        hash_expr = "xxhash64(vec_id)" if "vec_id" in df.columns else "0"
        salted_df = tile_shapes.join(df, "inner").selectExpr(
            *df.columns,
            f"pmod({hash_expr}, n_{salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, n_{replica_col}s - 1)) AS {replica_col}",
        )
        grouped_sides.append(
            group_for_expensive_udf(
                salted_df, ("part", "lane", "slice"), tile_shapes.totals["n_tiles"]
            )
        )

    def apply_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_func(left, right) if len(left) and len(right) else pa.table({})

    return (
        grouped_sides[0]
        .cogroup(grouped_sides[1])
        .applyInArrow(apply_if_nonempty, schema)
    )


def _build_tree(
    vectors: DataFrame, part_rows: float, sample_rows: int, min_sample_key: float
) -> tuple[DataFrame, tuple[Lookup, ...]]:
    """Split oversized partitions level by level. Return the assigned vectors and the routers."""
    schema = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, part long, parent long"
    sizes_df = vectors.groupBy("part").count().withColumn("share", F.lit(0))
    leaf_dfs, router_levels = [], []
    with Workspace(vectors.sparkSession) as workspace:
        while True:
            needs_split = f"count > {_MAX_OVERSIZE_FACTOR * part_rows} AND share < {_UNSPLITTABLE_FRACTION}"
            oversized = Lookup.build(
                sizes_df.filter(needs_split).select("part", "count"), "part"
            )
            if not oversized.n_rows:
                return workspace.keep(*leaf_dfs, vectors), tuple(router_levels)
            router_levels.append(
                _fit_routers(vectors, oversized, part_rows, sample_rows, min_sample_key)
            )
            routed_df = _cogroup_by_tile(
                vectors,
                router_levels[-1].table,
                _plan_router_tiles(oversized.table),
                _route_vectors,
                schema,
            )
            leaf_dfs.append(
                router_levels[-1]
                .select()
                .join(vectors, "left_anti")
                .select(vectors.columns)
            )
            vectors = (routed_df := workspace.stage(routed_df)).drop("parent")
            parent_fraction = F.col("count") / F.sum("count").over(
                Window.partitionBy("parent")
            )
            sizes_df = (
                routed_df.groupBy("parent", "part")
                .count()
                .withColumn("share", parent_fraction)
            )


def _fit_routers(
    vectors: DataFrame,
    oversized: Lookup,
    part_rows: float,
    sample_rows: int,
    min_sample_key: float,
) -> Lookup:
    """Fit a router per oversized partition, keeping the fan-out roughly equal across levels."""
    max_branches = min(sample_rows // _SAMPLES_PER_BRANCH[0], _MAX_BRANCHES)
    n_leaves = f"round(count / {float(part_rows)}D)"
    n_branches = f"round(pow({n_leaves}, 1 / ceil(log({max_branches}, {n_leaves}))))"
    # Oversample slightly, because sampling at a fixed rate returns a variable number of rows.
    sample_rate = (
        f"1.1 * least({_SAMPLES_PER_BRANCH[-1]} * {n_branches}, {sample_rows}) / count"
    )
    sampled_df = oversized.select(
        f"int({n_branches}) AS n_branches", f"{sample_rate} AS rate"
    ).join(vectors)
    sampled_df = sampled_df.filter(
        f"{_SAMPLE_KEY_EXPR} > {min_sample_key}D AND {_SAMPLE_KEY_EXPR} <= {min_sample_key}D + rate"
    )

    def fit_partition(sample: pa.Table) -> pa.Table:
        return _fit_router(sample.sort_by("ticket").slice(0, sample_rows))

    by_part = group_for_expensive_udf(
        sampled_df.withColumn("ticket", F.expr(_SAMPLE_KEY_EXPR)),
        ["part"],
        oversized.n_rows,
    )
    routers_df = Workspace(vectors.sparkSession).keep(
        by_part.applyInArrow(fit_partition, _ROUTERS_SCHEMA)
    )
    return Lookup.of(routers_df, "part")


def _fit_router(sample: pa.Table) -> pa.Table:
    """Partition a sample's exact k-NN graph and fit a router on soft neighbourhood labels."""
    n_parts = min(
        sample["n_branches"][0].as_py(), len(sample) // _SAMPLES_PER_BRANCH[0]
    )
    if n_parts < 2:
        return pa.table({})
    nodes = pa.table(
        {"vec_id": np.arange(len(sample)), "embedding": sample["embedding"]}
    )
    edges = best_matches(nodes, nodes, _GRAPH_DEGREE)
    neighbours = numbers(edges["vec_id"]).reshape(len(nodes), -1)
    parts = partition_graph(
        vectors := _to_matrix(sample["embedding"]), neighbours, n_parts
    )
    label_bins = (
        np.column_stack([parts, parts[neighbours]])
        + n_parts * np.arange(len(parts))[:, None]
    )
    targets = (
        np.bincount(label_bins.ravel(), minlength=len(parts) * n_parts)
        / label_bins.shape[1]
    )
    router = Router.fit(vectors, targets.reshape(len(parts), n_parts)).without_unused(
        vectors
    )
    router_columns = {
        "weights": [router.weights.ravel()],
        "intercepts": [router.intercepts],
    }
    return pa.table({"part": sample["part"][:1], **router_columns})


def _score_branches(
    rows: pa.Table, router_row: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stored router's child partition ids and each row's log probabilities over them."""
    (weights, _), (intercepts, _) = flatten(router_row["weights"]), flatten(
        router_row["intercepts"]
    )
    router = Router(weights.reshape(-1, len(intercepts)), intercepts)
    n_branches = len(intercepts)
    parts = fingerprint(
        np.full(n_branches, router_row["part"][0].as_py()), np.arange(n_branches)
    )
    return parts, router.log_probabilities(_to_matrix(rows["embedding"]))


def _route_vectors(rows: pa.Table, router: pa.Table) -> pa.Table:
    parts, log_p = _score_branches(rows, router)
    columns = [
        rows["vec_id"],
        rows["embedding"],
        parts[log_p.argmax(axis=1)],
        rows["part"],
    ]
    return pa.table(columns, ["vec_id", "embedding", "part", "parent"])


def _select_top_branches(paths: pa.Table, router: pa.Table, most: int) -> pa.Table:
    parts, log_p = _score_branches(paths, router)
    top_idx = np.argsort(-log_p, kind="stable")[:, :most]
    log_p = (
        np.take_along_axis(log_p, top_idx, axis=1) + np.asarray(paths["log_p"])[:, None]
    )
    ids = np.repeat(numbers(paths["vec_id"]), top_idx.shape[1])
    return pa.table(
        {"vec_id": ids, "part": parts[top_idx].ravel(), "log_p": log_p.ravel()}
    )


def _tune_probes(
    index: LearnedIndex, holdout_df: DataFrame, k: int, target_recall: float
) -> LearnedIndex:
    """Tune `n_probes` by widening the beam until the holdout queries reach `target_recall`."""
    ground_truth_df = checkpoint(
        _find_exact_neighbours(index.vectors, holdout_df.toArrow(), k)
    )
    beam_width = _INITIAL_BEAM_WIDTH
    while True:
        beam_width = min(beam_width, index.parts.n_rows)
        probed_df = index._descend(holdout_df, beam_width).selectExpr(
            "vec_id AS query_id", "part", "place"
        )
        probe_ranks = (
            ground_truth_df.join(probed_df, ["query_id", "part"], "left")
            .fillna(beam_width + 1)
            .toArrow()
        )
        recall = _recall_by_probes(
            numbers(probe_ranks["query_id"]), numbers(probe_ranks["place"]), beam_width
        )
        if beam_width == index.parts.n_rows:
            recall[-1] = 1
        if recall[-1] >= min(target_recall, 1):
            return replace(
                index,
                recall=recall,
                n_probes=int(np.searchsorted(recall, target_recall)) + 1,
            )
        beam_width *= 4


def _find_exact_neighbours(vectors: DataFrame, holdout: pa.Table, k: int) -> DataFrame:
    """Return (query_id, part) for each holdout query's top `k` matches, found by brute force."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims = pc.list_value_length(holdout["embedding"])
        for batch in batches:
            parts = pa.table(batch.select(["vec_id", "part"]))
            for dim in dims.unique():
                candidates = batch.filter(
                    pc.equal(pc.list_value_length(batch["embedding"]), dim)
                )
                matches = best_matches(
                    holdout.filter(pc.equal(dims, dim)), candidates, k
                )
                yield from matches.join(parts, "vec_id", use_threads=False).to_batches()

    matches_df = vectors.mapInArrow(search_batches, f"{_MATCHES_SCHEMA}, part long")
    return _rank_matches(matches_df, k).select("query_id", "part")


def _recall_by_probes(
    query_ids: np.ndarray, probe_ranks: np.ndarray, beam_width: int
) -> np.ndarray:
    """Estimate recall at 1 to `beam_width` probes from each true neighbour's partition rank."""
    unique_ids, query_idx = np.unique(query_ids, return_inverse=True)
    if not len(unique_ids):
        return np.zeros(beam_width)
    hits = np.zeros((len(unique_ids), beam_width + 1))
    np.add.at(hits, (query_idx, probe_ranks - 1), 1)
    recalls = hits.cumsum(axis=1)[:, :beam_width] / hits.sum(axis=1, keepdims=True)
    return np.maximum.accumulate(
        recalls.mean(axis=0) - 2 * recalls.std(axis=0) / len(unique_ids) ** 0.5
    )
