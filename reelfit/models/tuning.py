"""Tune the shrinkage and minimum support of effects using held-out error."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import sql_double
from reelfit.models.effects import (
    ITEM,
    USER,
    EffectModel,
    SqlExpr,
    Term,
    fit_effects,
    shrunk_mean,
)
from reelfit.models.scoring import (
    Candidate,
    ErrorCurve,
    choose_best,
    error_curve,
    rmse,
    score,
)
from reelfit.operators.buckets import UserBuckets
from reelfit.operators.lookup import attach
from reelfit.operators.skew import HotKeys
from reelfit.operators.sums import collect_aggregates, stack
from reelfit.session import run_concurrently

# Shrinkage values to search: 0, 0.25, ..., 10.
LAMBDA_GRID = tuple(step / 4 for step in range(41))

# The error curve is flat near its minimum, so this many held-out rows give a near-optimal value.
SAMPLE_ROWS = 25_000


class TuningResult(NamedTuple):
    """A model at its best shrinkage, and the error curve used to select it."""

    model: EffectModel
    curve: ErrorCurve


def tune(
    train: DataFrame,
    held_out: DataFrame,
    terms: Sequence[Term] = (ITEM, USER),
    grid: Sequence[float] = LAMBDA_GRID,
    mu: float | None = None,
    buckets: UserBuckets | None = None,
) -> TuningResult:
    """Grid-search one shrinkage shared by all `terms` and keep the best model without refitting."""
    model = fit_effects(train, terms, grid, mu, buckets)
    curve = error_curve(model, held_out)
    return TuningResult(model.at(curve.best.lam), curve)


def tune_separately(
    train: DataFrame, held_out: DataFrame, grid: Sequence[float] = LAMBDA_GRID
) -> ErrorCurve:
    """Compute the error for every combination of `lam_item` and `lam_user` in the grid.

    With e the error after the item effect and s the user's residual sum, a row's squared error is
    e*e - 2*e*s/(n + lam_user) + s*s/(n + lam_user)**2. Three sums per `lam_item` and user rating
    count n therefore cover every `lam_user`, which avoids scoring each rating once per combination.
    """
    model = fit_effects(train, [ITEM, USER], grid)
    errors = [f"(rating - {model.only(ITEM).prediction(lam)})" for lam in grid]
    user_sums = [model.residual_sum(USER, lam) for lam in grid]
    lams = f"array({', '.join(map(sql_double, grid))})"

    def sum_products(left: Sequence[SqlExpr], right: Sequence[SqlExpr]) -> str:
        return f"array({', '.join(f'sum({a} * {b})' for a, b in zip(left, right, strict=True))})"

    is_known = "item_n > 0 AND user_n > 0"
    user_counts = model.terms[USER].lookup.select(USER.n)
    overall = (
        attach(held_out, model.terms[ITEM].lookup, user_counts)
        .filter(is_known)
        .selectExpr(
            "count(*) AS n",
            f"arrays_zip({lams}, {sum_products(errors, errors)}) AS sums",
        )
        .selectExpr("n", "inline(sums) AS (lam_item, ee)")
    )
    product_sums = f"arrays_zip({lams}, {sum_products(errors, user_sums)}, {sum_products(user_sums, user_sums)})"
    by_user_count = (
        model.attach(held_out)
        .filter(is_known)
        .groupBy("user_n")
        .agg(F.expr(f"{product_sums} AS sums"))
        .selectExpr("user_n", "inline(sums) AS (lam_item, es, ss)")
    )
    user_contribution = (
        "sum(ss / pow(user_n + lam_user, 2) - 2 * es / (user_n + lam_user))"
    )
    error_surface = (
        stack(overall, by_user_count)
        .withColumn("lam_user", F.expr(f"explode({lams})"))
        .groupBy("lam_item", "lam_user")
        .agg(
            F.expr("sum(n) AS n_scored"),
            F.expr(f"sqrt(abs(sum(ee) + {user_contribution}) / sum(n)) AS rmse"),
        )
    )
    return choose_best(error_surface, "lam_item", "lam_user")


def tune_on_sample(
    train: DataFrame,
    held_out: DataFrame,
    grid: Sequence[float] = LAMBDA_GRID,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 1,
) -> EffectModel:
    """Tune the shrinkage on about `sample_rows` held-out rows, then fit on all of `train`.

    Row-level sampling would reduce each user's rating count and shift the optimal shrinkage, so
    whole users are sampled and item effects use all rows. Only hot users, for whom shrinkage is
    negligible, are sampled by row, so that none of them dominates the sample or is left out of it.
    """
    item_model, n_held_out, hot_keys = run_concurrently(
        train.sparkSession,
        partial(fit_effects, train, [ITEM], grid),
        held_out.count,
        partial(HotKeys.of, train, USER.keys),
    )
    fraction = sample_rows / max(n_held_out, 1)
    sample_hash = (
        f"if(is_hot, xxhash64({seed}, user_id, item_id, ts), xxhash64({seed}, user_id))"
    )
    in_sample = f"{sample_hash} / pow(2, 64) + 0.5 <= {sql_double(fraction)}"
    train_sample, held_out_sample = (
        hot_keys.flag(df, "is_hot").filter(in_sample) for df in (train, held_out)
    )
    lam = error_curve(item_model.extend(train_sample, USER), held_out_sample).best.lam
    return item_model.at(lam).extend(train, USER)


def last_term_support_errors(
    model: EffectModel, held_out: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Score each minimum support `min_n` for the last term. `n_keys` counts the qualifying keys."""
    *earlier_terms, last_term = model.terms
    count_exprs = (f"count_if(n >= {min_n})" for min_n in thresholds)
    key_counts = collect_aggregates(model.table(last_term), *count_exprs)
    candidates = [
        Candidate(
            {"min_n": min_n, "n_keys": F.lit(n_keys).cast("long")},
            f"{model.only(*earlier_terms).prediction()} + {model.effect(last_term, min_n=min_n)}",
        )
        for min_n, n_keys in zip(thresholds, key_counts, strict=True)
    ]
    return score(model.attach(held_out), candidates)


def min_support_errors(
    train: DataFrame,
    held_out: DataFrame,
    genre_term: Term,
    user_mins: Sequence[int],
    genre_mins: Sequence[int],
) -> DataFrame:
    """Score unregularised item, user and genre effects for each pair of minimum supports.

    Keys that are unseen or below their minimum support have no effect. This changes the residuals
    for the genre term, so it gets one residual sum per user threshold.
    """
    model = fit_effects(train, [ITEM, USER])
    item_prediction = model.only(ITEM).prediction()
    base_predictions = {
        min_n: f"{item_prediction} + {model.effect(USER, min_n=min_n)}"
        for min_n in user_mins
    }
    residuals = {
        f"left_over_{min_n}": f"rating - ({sql})"
        for min_n, sql in base_predictions.items()
    }
    model = model.extend(train, genre_term, **residuals)
    candidates = [
        Candidate(
            {"user_min": user_min, "genre_min": genre_min},
            f"{base_predictions[user_min]}"
            f" + if({genre_term.n} >= {genre_min}, left_over_{user_min} / {genre_term.n}, 0D)",
        )
        for user_min, genre_min in product(user_mins, genre_mins)
    ]
    return score(model.attach(held_out), candidates)


def added_term_errors(
    model: EffectModel,
    term: Term,
    train: DataFrame,
    held_out: DataFrame,
    lams: Sequence[float],
) -> DataFrame:
    """Return n_scored, rmse and rmse_baseline (without `term`) for each `lam` of an added term.

    Unseen keys have no effect. Existing terms stay fixed, so one residual sum covers every `lam`.
    """
    baseline = model.prediction(unseen_as_zero=True)
    extended = model.extend(train, term, left_over=f"rating - {baseline}")
    predictions = {
        lam: f"{baseline} + coalesce({shrunk_mean('left_over', term.n, lam)}, 0)"
        for lam in lams
    }
    candidates = [
        Candidate({"lam": lam, "rmse_baseline": rmse(baseline)}, sql)
        for lam, sql in predictions.items()
    ]
    errors = score(extended.attach(held_out), candidates)
    return errors.selectExpr("lam", "n_rows AS n_scored", "rmse", "rmse_baseline")
