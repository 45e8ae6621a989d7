"""Top-k movie lists: overall, per genre, and per user from a single global ranking."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.numbers import LIKE_THRESHOLD, quantize_score
from reelfit.functions.texts import genre_names
from reelfit.models.effects import ITEM, EffectModel
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import (
    Order,
    order_by_score_desc,
    top_per_group,
    with_position,
)
from reelfit.operators.sums import stack
from reelfit.session import run_concurrently
from reelfit.sources.scratch import checkpoint

LIST_LENGTH = 10

# The global ranking is split into pages, each a 64-bit mask with one bit per position.
_PAGE_SIZE = 64


def best_and_worst_items(model: EffectModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return the `k` best and worst items per shrinkage: lam, side, place, item_id, n and score."""
    scores = ", ".join(
        f"struct({lam}D AS lam, '{side}' AS side, {model.prediction(lam)} AS score)"
        for lam in model.lams
        for side in ("best", "worst")
    )
    candidates = model.terms[ITEM].lookup.table.selectExpr(
        "item_id", f"{ITEM.n} AS n", f"inline(array({scores}))"
    )
    sort_key = quantize_score(F.expr("if(side = 'best', -score, score)"))
    return top_per_group(candidates, ["lam", "side"], [sort_key, "item_id"], k)


def top_per_genre(
    model: EffectModel, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `k` movies per individual genre: genre, place, item_id, title, n and score."""
    scored = movies.join(model.table(ITEM, score=model.prediction()), "item_id")
    candidates = scored.withColumn("genre", F.explode(genre_names(F.col("genres"))))
    top_k = top_per_group(candidates, ["genre"], order_by_score_desc("score"), k)
    return top_k.select("genre", "place", "item_id", "title", "n", "score")


def top_unseen_items(
    users: Lookup, seen: DataFrame, items: DataFrame, order: Order, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `k` items by `order`, excluding the user-item pairs in `seen`.

    The result has the columns of `users` and `items`, plus `place`. To avoid a cross join with the
    catalogue, seen items are encoded as bitmasks over ranking positions and recommendations are
    read from the unset bits. The first page is enough for almost all users. Further pages are built
    only for users who have seen most of the first one.
    """
    ranking = Lookup.build(
        with_position(items, [], order).drop("group_size"), "item_id"
    )
    unseen = _first_unseen_positions(_build_seen_bitmasks(users, seen, ranking, k), k)
    return ranking.keyed_by("position").join(unseen, "inner").drop("position")


def evaluate_rankers(
    train: DataFrame,
    held_out: DataFrame,
    items: DataFrame,
    rankers: Mapping[str, Order],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return n_users and the mean precision, recall and NDCG at `k` for each ranker of `items`.

    A recommended movie is a hit if the user liked it in `held_out` and did not rate it in `train`.
    Only users with at least one such like are evaluated, whether or not they appear in `train`.
    """
    likes = _get_held_out_likes(train, held_out)
    like_counts = likes.table.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    users = Lookup.build(like_counts, "user_id")
    seen = users.select().join(train, "left_semi")
    ideal_dcg = f"aggregate(sequence(1, least(n_liked, {k})), 0D, (sum, at) -> sum + 1 / log2(at + 1))"
    gain_per_hit = {
        "precision": f"1 / {k}",
        "recall": "1 / n_liked",
        "ndcg": f"1 / log2(place + 1) / {ideal_dcg}",
    }
    metric_exprs = [
        f"try_divide(coalesce(sum({gain}), 0), {users.n_rows}) AS {name}_at_{k}"
        for name, gain in gain_per_hit.items()
    ]

    def evaluate(ranker: str) -> DataFrame:
        hits = likes.join(
            top_unseen_items(users, seen, items, rankers[ranker], k), "left_semi"
        )
        metrics = hits.selectExpr(f"{users.n_rows}L AS n_users", *metric_exprs)
        return metrics.select(F.lit(ranker).alias("ranker"), "*")

    return stack(
        *run_concurrently(
            train.sparkSession, *(partial(evaluate, name) for name in rankers)
        )
    )


def _get_held_out_likes(train: DataFrame, held_out: DataFrame) -> Lookup:
    """Return the user-item pairs that are liked in `held_out` and absent from `train`."""
    join_keys = ["user_id", "item_id"]
    liked_pairs = held_out.filter(F.col("rating") >= LIKE_THRESHOLD).select(*join_keys)
    likes = Lookup.build(liked_pairs.distinct(), *join_keys)
    seen_pairs = likes.join(train.select(*join_keys), "left_semi").distinct()
    return Lookup.build(
        likes.table.join(seen_pairs, join_keys, "left_anti"), *join_keys
    )


def _build_seen_bitmasks(
    users: Lookup, seen: DataFrame, ranking: Lookup, k: int
) -> DataFrame:
    """Return user rows with a `page` and its `mask` of seen positions. Every user has page 0."""
    positions = ranking.select(
        f"position DIV {_PAGE_SIZE} AS page",
        f"shiftleft(1L, int(position % {_PAGE_SIZE})) AS mask",
    )
    seen_bits = positions.join(seen.select("user_id", "item_id"), "inner")
    mask_agg = F.bit_or("mask").alias("mask")
    first_masks = seen_bits.filter("page = 0").groupBy("user_id").agg(mask_agg)
    first_page = checkpoint(
        users.table.join(first_masks, "user_id", "left").fillna({"mask": 0})
    )
    pages = first_page.withColumn("page", F.lit(0).cast("long"))
    overflow_users = Lookup.of(
        first_page.filter(f"bit_count(mask) > {_PAGE_SIZE - k}").drop("mask"), "user_id"
    )
    if not overflow_users.n_rows:
        return pages
    overflow_bits = overflow_users.join(
        seen_bits.filter("page > 0"), "inner", probe=seen
    )
    return pages.unionByName(
        overflow_bits.groupBy(*users.table.columns, "page").agg(mask_agg)
    )


def _first_unseen_positions(pages: DataFrame, k: int) -> DataFrame:
    """Replace `page` and `mask` with `place` and `position` of each user's top `k` unseen items."""
    # Each page spans all positions up to the user's next page, as missing pages have no seen items.
    page_window = Window.partitionBy("user_id").orderBy("page")
    n_seen = F.bit_count("mask")
    page_start = F.col("page") * _PAGE_SIZE
    spans = pages.withColumns(
        {
            "gaps_before": page_start - F.sum(n_seen).over(page_window) + n_seen,
            "span": F.lead(page_start).over(page_window) - page_start,
        }
    )
    offsets = f"sequence(0L, least(span, bit_count(mask) + {k}) - 1)"
    unseen_offsets = f"filter({offsets}, at -> if(at < {_PAGE_SIZE}, getbit(mask, int(at)) = 0, true))"
    return (
        spans.filter(f"gaps_before < {k}")
        .selectExpr("*", f"posexplode({unseen_offsets}) AS (nth, at)")
        .selectExpr(
            *pages.drop("page", "mask").columns,
            "int(gaps_before + nth + 1) AS place",
            f"page * {_PAGE_SIZE} + at AS position",
        )
        .filter(f"place <= {k}")
    )
