"""Cross-validation, backtesting and bootstrap error estimates that shuffle the input only once."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import double, sql_double
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    USER,
    EffectModel,
    fit_effects,
    aggregate_ratings,
    shrunk_mean,
)
from reelfit.models.scoring import ErrorCurve, choose_best, error_curve
from reelfit.models.tuning import LAMBDA_GRID
from reelfit.operators.buckets import bucket_by_user
from reelfit.operators.lookup import Lookup
from reelfit.operators.skew import group_for_expensive_udf
from reelfit.operators.sums import add_up, collect_aggregates, stack, sum_by_key
from reelfit.session import run_concurrently
from reelfit.sources.scratch import checkpoint
from reelfit.sources.tables import filter_rated

_ROWS_PER_BOOTSTRAP_BUCKET = 10_000


def cross_validate(
    ratings: DataFrame, folds: int = 5, grid: Sequence[float] = LAMBDA_GRID
) -> ErrorCurve:
    """Return the k-fold cross-validation error curve for item and user effects.

    Folds are assigned by timestamp modulo `folds`, so duplicate rows never leak across folds.
    """
    fold_expr = f"int(coalesce(pmod(ts, {folds}), 0)) AS fold"
    buckets, bucketed = bucket_by_user(
        ratings.selectExpr("user_id", "item_id", "rating", fold_expr)
    )

    def evaluate_fold(fold: int) -> DataFrame:
        train = bucketed.filter(f"fold != {fold}")
        held_out = bucketed.filter(f"fold = {fold}")
        model = fit_effects(train, [ITEM, USER], grid, buckets=buckets)
        return error_curve(model, held_out, unseen_as_zero=True).table

    curves = run_concurrently(
        bucketed.sparkSession, *(partial(evaluate_fold, n) for n in range(folds))
    )
    pooled = (
        stack(*curves)
        .groupBy("lam")
        .agg(
            F.expr("sum(n_scored) AS n_rows"),
            F.expr("sum(n_scored) AS n_scored"),
            F.expr("sqrt(sum(n_scored * rmse * rmse) / sum(n_scored)) AS rmse"),
        )
    )
    return choose_best(pooled, "lam")


def backtest(ratings: DataFrame, period: Column, lam: float = DEFAULT_LAM) -> DataFrame:
    """Evaluate each `period` (a small integer such as a year) after training on all earlier ones.

    Returns period, n_train, n_scored, n_cold and rmse. A user's effect is refitted only for the
    periods in which that user has rows to predict.
    """
    dated = filter_rated(ratings).select(
        "user_id", "item_id", "rating", period.alias("period")
    )
    buckets, bucketed = bucket_by_user(dated.filter("period IS NOT NULL"))
    item_model, train_sizes, mean = _fit_prior_item_effects(bucketed, lam)
    active_periods = bucketed.select("user_id", "period").distinct()
    user_periods = active_periods.groupBy("user_id").agg(
        F.collect_list("period").alias("periods")
    )
    exploded = (
        buckets.join(Lookup.build(user_periods, "user_id"), bucketed, "inner")
        .withColumn("target", F.explode("periods"))
        .drop("periods")
        .withColumn("rating", F.col("rating") - mean)
        .filter("period <= target AND rating IS NOT NULL")
    )
    error = F.expr(f"rating - {item_model.prediction(unseen_as_zero=True)}")
    errors = (
        replace(item_model, buckets=buckets).attach(exploded).withColumn("error", error)
    )
    sums = {
        "n_past": "int(period < target)",
        "past": "if(period < target, error, 0D)",
        "n": "int(period = target)",
        "n_new_items": "int(period = target AND item_n IS NULL)",
        "total": "if(period = target, error, 0D)",
        "squares": "if(period = target, error * error, 0D)",
    }
    # A user's effect shifts all their errors in a period equally, so the sum of squared errors
    # decomposes into the variation around their mean error and that mean's offset from the effect.
    bias = f"total / n - {shrunk_mean('past', 'greatest(n_past, 1)', lam)}"
    sse = f"greatest(squares - total * total / n, 0D) + n * pow({bias}, 2)"
    scores = (
        buckets.sum_by_user(errors, sums, within=["target"])
        .groupBy("target")
        .agg(
            F.expr("sum(n) AS n_scored"),
            F.expr("sum(if(n_past = 0, n, n_new_items)) AS n_cold"),
            F.expr(f"sqrt(sum({sse}) / sum(n)) AS rmse"),
        )
    )
    n_train = _lookup_by_period("target", train_sizes).cast("long").alias("n_train")
    return scores.select(
        F.col("target").alias("period"), n_train, "n_scored", "n_cold", "rmse"
    )


def _fit_prior_item_effects(
    df: DataFrame, lam: float
) -> tuple[EffectModel, dict[int, int], Column]:
    """Return the item effects, row count and mean rating of the data before each `target` period.

    The model's keys include `target`. It expects ratings centred on the mean for their target.
    """
    item_totals = checkpoint(aggregate_ratings(df, "period", "item_id"))
    periods = sorted(
        period for (period,) in item_totals.select("period").distinct().collect()
    )
    exploded = item_totals.withColumn(
        "target", F.explode(F.lit(periods).cast("array<int>"))
    )
    exploded = exploded.filter("period < target")
    target_totals = sum_by_key(
        exploded, ["target"], {"n": "n", "total": "total"}
    ).collect()
    mean = _lookup_by_period(
        "target", {target: total / n for target, n, total in target_totals}
    )
    term = ITEM.within("target")
    centred = exploded.withColumn("total", F.col("total") - F.col("n") * mean)
    totals = sum_by_key(centred, term.keys, {"n": "n", "total": "total"})
    item_model = EffectModel.from_totals(term, totals, [lam], mu=0.0)
    return item_model, {target: n for target, n, _ in target_totals}, mean


def _lookup_by_period(period_col: str, values: Mapping[int, float]) -> Column:
    """Look up the row's period in `values`, returning null if it is missing."""
    first = min(values, default=0)
    last = max(values, default=0)
    literals = ", ".join(
        sql_double(values.get(period)) for period in range(first, last + 1)
    )
    return F.expr(f"get(array({literals}), {period_col} - ({first}))")


def bootstrap_rmse(
    predictions: DataFrame,
    resamples: int = 250,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return `n`, `rmse` and its percentile confidence interval (`low`, `high`) for `pred`.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so tasks can
    sample independently. Equal errors are sampled together, and each hash bucket of errors has its
    own random generator, so the result does not depend on partitioning.
    """
    # Round the errors so that floating-point summation order in the model cannot affect grouping.
    errors = predictions.selectExpr("rint(abs(rating - pred) * 1e7) AS level", "*")
    levels = checkpoint(
        sum_by_key(errors, ["level"], {"n": "1", "total": "pow(rating - pred, 2)"})
    )
    n_levels, n, mse = collect_aggregates(
        levels, "count(*)", "sum(n)", "sum(total) / sum(n)"
    )
    n_buckets = n_levels // _ROWS_PER_BOOTSTRAP_BUCKET + 1
    bucketed = levels.dropna().withColumn(
        "bucket", F.pmod(F.xxhash64("level"), F.lit(n_buckets))
    )
    partial_sums = group_for_expensive_udf(
        bucketed, ["bucket"], n_buckets
    ).applyInArrow(
        lambda bucket: _resample_bucket(bucket, resamples, seed),
        "resample long, n long, total double",
    )
    resampled = add_up(partial_sums, ["resample"]).filter("n > 0")
    rmse_percentile = partial(F.percentile, F.expr("sqrt(total / n)"))
    return resampled.agg(
        F.lit(n or 0).cast("long").alias("n"),
        F.sqrt(double(mse)).alias("rmse"),
        rmse_percentile((1 - confidence) / 2).alias("low"),
        rmse_percentile((1 + confidence) / 2).alias("high"),
    )


def _resample_bucket(bucket: pa.Table, resamples: int, seed: int) -> pa.Table:
    bucket = bucket.sort_by("level")
    counts = bucket["n"].to_numpy()
    rng = np.random.default_rng([seed, bucket["bucket"][0].as_py()])
    weights = rng.poisson(counts, (resamples, len(counts)))
    total = weights @ (bucket["total"].to_numpy() / counts)
    return pa.table(
        {"resample": np.arange(resamples), "n": weights.sum(axis=1), "total": total}
    )
