"""Exact top-k recommendations from latent factors, without scoring every user-movie pair.

A score is bounded by the product of the L2 norms of the user and movie factors (Teflioudi, Gemulla
and Mykytiuk, SIGMOD 2015). Movies are split into blocks by descending norm. Every user is scored
against the first block, and then only against blocks that could still beat their k-th best score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import sql_double
from reelfit.models.factors import Factors
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import top_per_group, with_position
from reelfit.operators.skew import group_for_expensive_udf
from reelfit.session import get_shuffle_partitions
from reelfit.sources.scratch import stage

_USERS_PER_SHARD = 8192
_USERS_PER_MATMUL = 256


def top_unseen_by_factors(
    factors: Factors,
    candidates: DataFrame,
    seen: DataFrame,
    k: int,
    block_items: int = 1024,
) -> DataFrame:
    """Return each user's top `k` unseen candidates by affinity: user_id, place, item_id, score.

    Each task multiplies a shard of users by a block of items and keeps `k` per user, so the full
    set of scored pairs is never materialised as rows and neither side has to fit in memory.
    """
    candidate_factors = factors.items.table.join(candidates, "item_id", "left_semi")
    with_norms = candidate_factors.selectExpr(
        "*", f"{_l2_norm_sql('item', factors.rank)} AS length"
    )
    order = [F.desc("length"), "item_id"]
    indexed = with_position(with_norms, [], order, at_most=factors.items.n_rows)
    items = Lookup.build(
        indexed.selectExpr("*", f"position DIV {block_items} AS block"), "item_id"
    )
    seen_in_block = (
        items.select("block").join(seen, "inner").groupBy("user_id", "block")
    )
    seen_in_block = stage(seen_in_block.agg(F.collect_set("item_id").alias("seen")))

    def score_blocks(user_blocks: DataFrame) -> DataFrame:
        return _top_k_per_block(
            user_blocks, seen_in_block, items.table, factors.rank, k
        )

    first_block_exprs = ("double(NULL) AS bar", "explode(array(0L)) AS block")
    first_top_k = stage(
        score_blocks(factors.users.table.selectExpr("*", *first_block_exprs))
    )
    scored = first_top_k.union(
        score_blocks(
            stage(select_remaining_blocks(factors, items.table, first_top_k, k))
        )
    )
    ranked = top_per_group(scored, ["user_id"], [F.desc("score"), "item_id"], k)
    return ranked.select("user_id", "place", "item_id", "score")


def select_remaining_blocks(
    factors: Factors, items: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    """Return each user's factors once per later `block` of `items` that may improve their `top_k`.

    Blocks are pruned in tiers of doubling size, so even a large catalogue needs few bounds.
    `bar` is the threshold an item must reach: the user's k-th best score, or null if there is none.
    """
    tiers = (
        items.filter("bit_count(block) = 1")
        .groupBy("block")
        .agg(F.max("length"))
        .collect()
    )
    thresholds = top_k.groupBy("user_id").agg(
        F.expr(f"if(count(*) = {k}, min(score), NULL) AS bar")
    )
    bounds = (
        f"{_l2_norm_sql('user', factors.rank)} * {sql_double(max_norm)}"
        for _, max_norm in tiers
    )
    n_tiers = " + ".join(
        ["0", *(f"int(bar IS NULL OR {bound} > bar)" for bound in bounds)]
    )
    users = factors.users.table
    user_tiers = users.join(thresholds, "user_id", "left").withColumn(
        "n_tiers", F.expr(n_tiers)
    )
    blocks = "explode(sequence(1L, (1L << n_tiers) - 1)) AS block"
    return user_tiers.filter("n_tiers > 0").selectExpr(*users.columns, "bar", blocks)


def _l2_norm_sql(side: str, rank: int) -> str:
    return f"sqrt({' + '.join(f'{side}_{j} * {side}_{j}' for j in range(rank))})"


def _top_k_per_block(
    user_blocks: DataFrame,
    seen_in_block: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
) -> DataFrame:
    """Return the top `k` unseen items per user and block, replicating blocks per user shard."""
    shard_counts = user_blocks.groupBy("block").agg(
        F.expr(f"ceil(count(*) / {_USERS_PER_SHARD}) AS n_shards")
    )
    shards = Lookup.build(shard_counts, "block", n_shards="coalesce(sum(n_shards), 0)")
    users = shards.join(user_blocks).join(seen_in_block, ["user_id", "block"], "left")
    repartitioned = items.repartition(
        get_shuffle_partitions(items.sparkSession), "item_id"
    )
    sides = (
        users.selectExpr("*", "pmod(xxhash64(user_id), n_shards) AS shard"),
        shards.join(repartitioned, "inner").selectExpr(
            "*", "explode(sequence(0L, n_shards - 1)) shard"
        ),
    )
    user_groups, item_groups = (
        group_for_expensive_udf(side, ["block", "shard"], shards.totals["n_shards"])
        for side in sides
    )
    return user_groups.cogroup(item_groups).applyInArrow(
        lambda shard, block: _score_block(shard, block, rank, k),
        "user_id long, item_id long, score double",
    )


def _score_block(users: pa.Table, items: pa.Table, rank: int, k: int) -> pa.Table:
    items = items.sort_by("item_id")
    item_ids = items["item_id"].to_numpy()
    item_factors = np.vstack([items[f"item_{j}"].to_numpy() for j in range(rank)])
    results = [_build_score_table(item_ids[:0], item_ids[:0], np.empty(0))]
    for batch in users.to_batches(_USERS_PER_MATMUL) if len(items) else []:
        user_factors = np.column_stack(
            [batch[f"user_{j}"].to_numpy() for j in range(rank)]
        )
        scores = user_factors @ item_factors
        seen_indices = np.searchsorted(item_ids, batch["seen"].flatten().to_numpy())
        scores[batch["seen"].value_parent_indices().to_numpy(), seen_indices] = -np.inf
        top_indices = np.argpartition(scores, -min(k, len(items)), axis=1)[:, -k:]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        thresholds = batch["bar"].fill_null(-np.inf).to_numpy()
        mask = np.isfinite(top_scores) & (top_scores >= thresholds[:, None])
        user_ids = np.repeat(batch["user_id"].to_numpy(), mask.sum(axis=1))
        results.append(
            _build_score_table(user_ids, item_ids[top_indices[mask]], top_scores[mask])
        )
    return pa.concat_tables(results)


def _build_score_table(
    user_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"user_id": user_ids, "item_id": item_ids, "score": scores})
