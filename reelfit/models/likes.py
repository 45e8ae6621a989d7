"""Logistic regression for the probability that a user likes a movie, based on baseline effects."""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelfit.functions.numbers import LIKE_THRESHOLD, sql_double
from reelfit.models.effects import (
    ITEM,
    USER,
    EffectModel,
    SqlExpr,
    fit_baseline,
    shrunk_mean,
)
from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import stage

_FEATURES = ("1D", "item_effect", "user_effect")
_PENALTY = 1.0

# The fit has converged when the next step would reduce the loss by less than this fraction.
_TOLERANCE = 1e-8

# Keeps probabilities strictly between 0 and 1 in floating point.
_MIN_PROBABILITY = 1e-12


class LikeModel(NamedTuple):
    """Logistic model whose `weights` are the intercept and the item and user effect coefficients."""

    baseline: EffectModel
    weights: np.ndarray
    base_rate: float | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `base_rate` (the training like rate) and `p_like` (the predicted probability)."""
        probability = _sigmoid_sql(_log_odds_sql(self.weights))
        return self.baseline.predict(df).selectExpr(
            *df.columns,
            f"{sql_double(self.base_rate)} AS base_rate",
            f"least(greatest({probability}, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY}) AS p_like",
        )


def fit_likes(train: DataFrame) -> LikeModel:
    """Fit the baseline model, then fit the logistic weights on the same rows.

    Training features are leave-one-out item and user effects, which matches prediction time.
    Otherwise each row's rating would leak into its features and make the model overconfident.
    """
    baseline = fit_baseline(train)
    centred = f"rating - {sql_double(baseline.mu)}"
    effects = (
        shrunk_mean(
            f"{baseline.residual_sum(term)} - ({residual})",
            f"{term.n} - 1",
            baseline.lam,
        )
        + f" AS {term.name}_effect"
        for term, residual in (
            (ITEM, centred),
            (USER, f"{centred} - {baseline.effect(ITEM)}"),
        )
    )
    label = f"int(rating >= {LIKE_THRESHOLD}D) AS liked"
    examples = stage(baseline.attach(train).selectExpr(*effects, label))
    return LikeModel(
        baseline,
        _fit_logistic_weights(examples),
        *collect_aggregates(examples, "avg(liked)"),
    )


def _fit_logistic_weights(examples: DataFrame) -> np.ndarray:
    """Run Newton's method with one aggregation per step, halving steps that increase the loss."""
    weights = np.zeros(len(_FEATURES))
    step = np.zeros(len(_FEATURES))
    best_loss = np.inf
    while True:
        loss, gradient, hessian = _loss_and_derivatives(examples, weights + step)
        if loss > best_loss:
            step /= 2
            continue
        weights = weights + step
        step = -np.linalg.solve(hessian, gradient)
        best_loss = loss
        if not -gradient @ step > _TOLERANCE * loss:
            return weights + step


def _loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularised log loss over all examples, with its gradient and Hessian."""
    log_odds = _log_odds_sql(weights)
    scored = examples.selectExpr(
        "*", f"{log_odds} AS z", f"{_sigmoid_sql(log_odds)} AS p"
    )
    terms = [
        "greatest(z, 0) - z * liked + log1p(exp(-abs(z)))",
        *(f"(p - liked) * {x}" for x in _FEATURES),
        *(f"p * (1 - p) * {x} * {y}" for x, y in product(_FEATURES, repeat=2)),
    ]
    sums = np.array(
        collect_aggregates(scored, *(f"coalesce(sum({term}), 0)" for term in terms))
    )
    (loss,), gradient, hessian = np.split(sums, [1, 1 + len(weights)])
    return (
        loss + _PENALTY * weights @ weights / 2,
        gradient + _PENALTY * weights,
        hessian.reshape(len(weights), -1) + _PENALTY * np.eye(len(weights)),
    )


def _log_odds_sql(weights: np.ndarray) -> SqlExpr:
    return " + ".join(
        f"{sql_double(w)} * {x}" for w, x in zip(weights, _FEATURES, strict=True)
    )


def _sigmoid_sql(log_odds: SqlExpr) -> SqlExpr:
    return f"1 / (1 + exp(-({log_odds})))"
