"""Compute the RMSE of multiple predictions on held-out data in a single pass."""

from collections.abc import Mapping, Sequence
from math import isnan
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelfit.functions.numbers import sql_double
from reelfit.models.effects import EffectModel, SqlExpr
from reelfit.sources.scratch import checkpoint
from reelfit.sources.tables import filter_rated

# Differences this small come from floating-point summation order and count as ties.
TIE_TOLERANCE = 1e-12


class Candidate(NamedTuple):
    """A prediction expression to score, with the label columns that identify it in the result."""

    labels: Mapping[str, Any]
    prediction: SqlExpr


class ErrorCurve(NamedTuple):
    """The errors over a hyperparameter grid, with an `is_best` column, and the best row."""

    table: DataFrame
    best: Row


def rmse(prediction: SqlExpr) -> Column:
    """Return an aggregate column for the RMSE over rows with a non-null prediction."""
    return F.expr(f"sqrt(avg({squared_error(prediction)}))")


def squared_error(prediction: SqlExpr) -> SqlExpr:
    """Return the SQL expression for a row's squared error."""
    return f"pow(rating - ({prediction}), 2)"


def score(df: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """Return one row per candidate with its labels, `n_rows`, `n_scored` and `rmse`.

    Rows with a null prediction are not scored. Both counts are returned to make this visible.
    """
    results = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in labels.items()),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count({prediction}) AS n_scored"),
            rmse(prediction).alias("rmse"),
        )
        for labels, prediction in candidates
    ]
    return (
        filter_rated(df)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def mean_baseline_error(df: DataFrame) -> DataFrame:
    """Return `n`, the mean rating `mu` and the in-sample `rmse` of always predicting `mu`."""
    return filter_rated(df).selectExpr(
        "count(*) AS n", "avg(rating) AS mu", "stddev_pop(rating) AS rmse"
    )


def error_curve(
    model: EffectModel, held_out: DataFrame, *, unseen_as_zero: bool = False
) -> ErrorCurve:
    """Compute `n_rows`, `n_scored` and `rmse` for each `lam` of the model."""
    predictions = [
        model.prediction(lam, unseen_as_zero=unseen_as_zero) for lam in model.lams
    ]
    # Every `lam` scores the same rows. Sharing the count keeps the aggregate narrow enough
    # for whole-stage code generation.
    points = ", ".join(
        f"struct({sql_double(lam)} AS lam, sum({squared_error(prediction)}) AS total)"
        for lam, prediction in zip(model.lams, predictions, strict=True)
    )
    totals = model.attach(filter_rated(held_out)).selectExpr(
        "count(*) AS n_rows",
        f"count({predictions[0]}) AS n_scored",
        f"array({points}) AS points",
    )
    errors = totals.selectExpr("*", "inline(points)").selectExpr(
        "lam", "n_rows", "n_scored", "sqrt(total / n_scored) AS rmse"
    )
    return choose_best(errors, "lam")


def choose_best(errors: DataFrame, *param_cols: str) -> ErrorCurve:
    """Select the row with the lowest `rmse`, using the lowest parameters on ties or no scores."""
    errors = checkpoint(errors)
    points = sorted(
        errors.collect(), key=lambda point: [point[name] for name in param_cols]
    )
    scored = [
        point for point in points if point.rmse is not None and not isnan(point.rmse)
    ]
    min_rmse = min((point.rmse for point in scored), default=None)
    best = next(
        (point for point in scored if point.rmse <= min_rmse + TIE_TOLERANCE), points[0]
    )
    is_best = " AND ".join(f"{name} = {sql_double(best[name])}" for name in param_cols)
    return ErrorCurve(errors.withColumn("is_best", F.expr(is_best)), best)
