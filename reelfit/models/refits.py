"""Alternative estimators for item and user effects: joint least squares and medians."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import double, sql_double
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    USER,
    EffectModel,
    FittedTerm,
    fit_effects,
    shrunk_mean,
    union_term_tables,
)
from reelfit.operators.buckets import bucket_by_user
from reelfit.operators.lookup import Lookup
from reelfit.operators.quantiles import exact_quantiles
from reelfit.operators.sums import sum_by_key
from reelfit.sources.scratch import checkpoint, stage


def fit_jointly(
    train: DataFrame, lam: float = DEFAULT_LAM, tolerance: float = 5e-4
) -> EffectModel:
    """Fit item and user effects that minimise squared error with an L2 penalty of `lam`.

    Runs alternating least squares until another iteration would change no effect by more than
    `tolerance`. Nesterov momentum speeds up convergence on tightly connected clusters, where plain
    alternation needs hundreds of iterations. The ratings are shuffled once, and each iteration
    moves only the effect tables.
    """
    buckets, train = bucket_by_user(train.select("user_id", "item_id", "rating"))
    model = fit_effects(train, [ITEM], [lam], buckets=buckets)
    initial = model.effect(ITEM)
    items = model.terms[ITEM].lookup.select(
        "item_n", f"{initial} AS current", f"{initial} AS earlier"
    )
    for iteration in count():
        fitted = FittedTerm(items, {lam: "current"})
        model = model.with_term(ITEM, fitted).only(ITEM).extend(train, USER)
        user_model = model.only(USER)
        residual = f"rating - {user_model.prediction()}"
        sums = sum_by_key(user_model.attach(train), ITEM.keys, {"rest": residual})
        refit = F.expr(shrunk_mean("rest", "item_n", lam))
        refitted = sums.join(items.table, "item_id").withColumn("refit", refit)
        items = Lookup.build(refitted, "item_id", change="max(abs(refit - current))")
        if not (items.totals["change"] or 0) > tolerance:
            return replace(model, buckets=None)
        lookahead = (
            f"refit + {sql_double(iteration / (iteration + 3))} * (refit - earlier)"
        )
        items = items.with_head("item_n")
        items = items.select("item_n", f"{lookahead} AS current", "refit AS earlier")


def fit_medians(train: DataFrame) -> DataFrame:
    """Fit item and user effects as exact medians, returning term, key_id, n, effect and center.

    Unlike means, medians are robust to outliers. Values are pre-aggregated into counts before
    ranking, which reduces a hot key to a few rows.
    """
    rating_counts = checkpoint(sum_by_key(train, ["item_id", "rating"], {"n": "1"}))
    ((_, center),) = exact_quantiles(
        rating_counts, [], "rating", {"center": 0.5}
    ).collect()
    centred = F.col("rating") - double(center)

    item_counts = rating_counts.select("item_id", centred.alias("rest"), "n")
    item_medians = exact_quantiles(item_counts, ITEM.keys, "rest", {"effect": 0.5})
    items = Lookup.build(item_medians, "item_id").with_head("n")
    residuals = items.join(train).withColumn("rest", centred - F.col("effect"))
    user_counts = stage(sum_by_key(residuals, ["user_id", "rest"], {"n": "1"}))
    users = exact_quantiles(user_counts, USER.keys, "rest", {"effect": 0.5})
    return union_term_tables({ITEM: items.table, USER: users}).withColumn(
        "center", double(center)
    )
