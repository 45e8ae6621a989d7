"""Empirical Bayes estimate of the shrinkage: noise variance divided by effect variance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import double
from reelfit.sources.scratch import checkpoint

_WARMUP_ITERATIONS = 200
_SEARCH_STEP = 1.05
_NEGLIGIBLE_RATIO = 1e-15
_BISECTION_STEPS = 40


class _Variances(NamedTuple):
    noise: float
    effect: float


def estimate_item_shrinkage(train: DataFrame) -> DataFrame:
    """Return one row with n_rows, n_items, noise_var, effect_var and the variance ratio lam.

    The variances are the expectation-maximisation (EM) estimates for a random item effect around
    the mean, and are null if either converges to 0. Items with the same rating count can be pooled
    in the updates, and N ratings have fewer than sqrt(2N) distinct counts, so one pass produces a
    table small enough to iterate over on the driver.
    """
    item_stats = train.groupBy("item_id").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(rating) AS mean"),
        F.expr("var_pop(rating) AS var"),
    )
    agg_exprs = ("count(*) AS items", "avg(mean)", "var_pop(mean)", "sum(n * var)")
    by_count = checkpoint(item_stats.groupBy("n").agg(*map(F.expr, agg_exprs)))
    collected = by_count.collect()
    variances = (
        _ItemsByCount.of(np.array(collected, dtype=float)).limit()
        if collected
        else None
    )
    noise, effect = variances or (None, None)
    return by_count.agg(
        F.expr("coalesce(sum(n * items), 0) AS n_rows"),
        F.expr("coalesce(sum(items), 0) AS n_items"),
        double(noise).alias("noise_var"),
        double(effect).alias("effect_var"),
        (double(noise) / double(effect)).alias("lam"),
    )


@dataclass(frozen=True)
class _ItemsByCount:
    """Statistics per rating count `n`: number of `items`, sum of `squares` of (item mean - mu)."""

    n: np.ndarray
    items: np.ndarray
    squares: np.ndarray
    within_items: float

    @classmethod
    def of(cls, rows: np.ndarray) -> "_ItemsByCount":
        n, items, mean, variance, within_ss = rows.T
        offset = mean - mean[0]
        offset -= np.average(offset, weights=n * items)
        return cls(n, items, items * (variance + offset**2), within_ss.sum())

    def limit(self) -> _Variances | None:
        """Return the variances that EM converges to, or None if either converges to 0.

        EM converges slowly near 0, so after a warm-up the likelihood is maximised directly by
        bracketing and bisecting the ratio of effect variance to noise variance.
        """
        initial_var = self._noise_at(0) / 2
        if not initial_var > 0:
            return None
        current = _Variances(initial_var, initial_var)
        if self.n.max() == 1:
            return current
        for _ in range(_WARMUP_ITERATIONS):
            current = self._update(current)
            if min(current) < _NEGLIGIBLE_RATIO * max(current):
                return None
        near = far = current.effect / current.noise
        increasing = self._rises_at(near)
        while self._rises_at(far) == increasing:
            near = far
            far = far * _SEARCH_STEP if increasing else far / _SEARCH_STEP
            if not _NEGLIGIBLE_RATIO < far < 1 / _NEGLIGIBLE_RATIO:
                return None
        for _ in range(_BISECTION_STEPS):
            midpoint = (near + far) / 2
            near, far = (
                (midpoint, far)
                if self._rises_at(midpoint) == increasing
                else (near, midpoint)
            )
        noise = float(self._noise_at(near))
        return _Variances(noise, noise * float(near))

    def _update(self, current: _Variances) -> _Variances:
        lam = current.noise / current.effect
        shrink_factor = self.n / (self.n + lam)
        posterior_var = self.items * current.noise / (self.n + lam)
        residual_ss = self.within_items + self.n @ (
            (1 - shrink_factor) ** 2 * self.squares + posterior_var
        )
        effect_ss = (shrink_factor**2 * self.squares + posterior_var).sum()
        return _Variances(
            residual_ss / (self.n @ self.items), effect_ss / self.items.sum()
        )

    def _noise_at(self, ratio: float) -> float:
        """Return the maximum-likelihood noise variance for an effect-to-noise variance `ratio`."""
        weight = self.n / (1 + self.n * ratio)
        return (self.within_items + weight @ self.squares) / (self.n @ self.items)

    def _rises_at(self, ratio: float) -> bool:
        weight = self.n / (1 + self.n * ratio)
        return weight**2 @ self.squares > self._noise_at(ratio) * (weight @ self.items)
