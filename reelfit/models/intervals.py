"""Prediction intervals that contain the true rating with a chosen coverage probability.

Each pair gets an estimated standard deviation (`spread`), which is larger for users and movies
with large errors or few ratings. Held-out errors are divided by it, and their quantiles set the
interval bounds (normalised split conformal prediction; Lei et al., 2018). Errors are truncated near
the ends of the rating scale, so quantiles come from held-out rows with a similar prediction.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import MAX_STARS, MIN_STARS, VARIANCE_EPSILON, sql_double
from reelfit.models.effects import EffectModel, Term
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sums import sum_by_key
from reelfit.sources.scratch import stage
from reelfit.sources.tables import filter_rated

# Pseudo-count: with this many ratings, a key's variance has the same weight as the global one.
_VARIANCE_LAM = 25

# Errors are binned on this grid, so the histogram has a fixed size regardless of the row count.
_BINS_PER_STAR = 20
_N_BINS = int((MAX_STARS - MIN_STARS) * _BINS_PER_STAR) + 1
_STEPS_PER_STDDEV = 100
_MAX_STEPS = 10 * _STEPS_PER_STDDEV


@dataclass(frozen=True)
class IntervalModel:
    """A `model`, its terms' relative error `variances` and per-bin bounds (`ends`) in stddevs."""

    model: EffectModel
    variances: tuple[Lookup, ...]
    ends: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unclipped `pred` and clipped `low` and `high`; all null if the model is empty."""
        bounds = (
            F.lit(bin_bounds.tolist())[F.col("band")] for bin_bounds in self.ends.T
        )
        low, high = (
            _clip_to_rating_scale(F.col("centre") + bound * F.col("spread"))
            for bound in bounds
        )
        scored = _with_stddev(df, self.model, self.variances)
        return scored.select(*df.columns, "pred", low.alias("low"), high.alias("high"))


def fit_intervals(
    model: EffectModel,
    train: DataFrame,
    held_out: DataFrame,
    coverage: float = 0.9,
    rows_per_quantile: int = 1000,
) -> IntervalModel:
    """Calibrate prediction intervals for a `model` fitted on `train` and not on `held_out`.

    Quantiles come from the `rows_per_quantile` or more held-out rows with the nearest predictions.
    If there are too few rows to guarantee `coverage`, the interval is the whole rating scale.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1.")
    # Correct for leverage: each row influences its own effects, so training errors are biased low.
    leverage_correction = " * ".join(
        f"(1 - {_effect_variance_sql(model, term)})" for term in model.terms
    )
    squared_error = F.try_divide(
        (_clip_to_rating_scale("rating") - _clip_to_rating_scale("pred")) ** 2,
        F.expr(leverage_correction),
    )
    keys = [key for term in model.terms for key in term.keys]
    errors = stage(
        model.predict(filter_rated(train)).select(*keys, squared_error.alias("square"))
    )
    variances = tuple(_relative_variances(errors, term) for term in model.terms)

    normalised_error = (_clip_to_rating_scale("rating") - F.col("centre")) / F.col(
        "spread"
    )
    step = _clip(
        F.rint(_STEPS_PER_STDDEV * normalised_error), -_MAX_STEPS, _MAX_STEPS
    ).cast("int")
    scored = _with_stddev(filter_rated(held_out), model, variances).select(
        "band", step.alias("step")
    )
    band, step, n = scored.dropna().groupBy("band", "step").count().toArrow().columns
    counts = np.zeros((_N_BINS, 2 * _MAX_STEPS + 1), np.int64)
    counts[np.asarray(band), np.asarray(step) + _MAX_STEPS] = n
    pooled = (
        _pool_neighboring_bins(counts, bin_index, rows_per_quantile)
        for bin_index in range(_N_BINS)
    )
    return IntervalModel(
        model,
        variances,
        np.array([_interval_bounds(histogram, coverage) for histogram in pooled]),
    )


def _clip(value: Column, least: float, most: float) -> Column:
    return F.when(value < least, least).when(value > most, most).otherwise(value)


def _clip_to_rating_scale(stars: Column | str) -> Column:
    return _clip(
        F.col(stars) if isinstance(stars, str) else stars, MIN_STARS, MAX_STARS
    )


def _effect_variance_sql(model: EffectModel, term: Term) -> str:
    """Return the SQL for a fitted effect's variance, relative to that of a single rating."""
    return f"(1 / greatest(nvl({term.n}, 0) + {sql_double(model.lam)}, 1))"


def _relative_variances(errors: DataFrame, term: Term) -> Lookup:
    """Return each key's mean squared error relative to the global one, shrunk towards 1."""
    totals = sum_by_key(
        errors.dropna(subset="square"), term.keys, {"n": "1", "squares": "square"}
    )
    lookup = Lookup.build(totals, *term.keys, mean="sum(squares) / sum(n)")
    global_mse = max(lookup.totals["mean"] or 0, VARIANCE_EPSILON)
    relative = f"(squares / {sql_double(global_mse)} + {_VARIANCE_LAM}) / (n + {_VARIANCE_LAM})"
    return lookup.select(f"{relative} AS {term.name}_variance")


def _with_stddev(
    df: DataFrame, model: EffectModel, variances: tuple[Lookup, ...]
) -> DataFrame:
    noise_variance = " * ".join(f"nvl({term.name}_variance, 1)" for term in model.terms)
    effect_variance = " + ".join(
        _effect_variance_sql(model, term) for term in model.terms
    )
    columns = {
        "centre": _clip_to_rating_scale("pred"),
        "band": F.rint(
            (_clip_to_rating_scale("pred") - MIN_STARS) * _BINS_PER_STAR
        ).cast("int"),
        "spread": F.expr(f"sqrt({noise_variance} + {effect_variance})"),
    }
    return attach(model.predict(df), *variances, probe=df).withColumns(columns)


def _pool_neighboring_bins(
    counts: np.ndarray, bin_index: int, min_rows: int
) -> np.ndarray:
    """Sum the error histograms nearest `bin_index` until they total `min_rows` or none remain."""
    distances = np.abs(np.arange(len(counts)) - bin_index)
    radius = np.searchsorted(
        np.bincount(distances, counts.sum(axis=1)).cumsum(), min_rows
    )
    return counts[distances <= radius].sum(axis=0)


def _interval_bounds(counts: np.ndarray, coverage: float) -> np.ndarray:
    """Return the error bounds, in stddevs, that contain a new row with probability `coverage`."""
    cumulative = counts.cumsum()
    if not (rank := int((cumulative[-1] + 1) * (1 - coverage) / 2)):
        return np.array([-np.inf, np.inf])
    steps = np.searchsorted(cumulative, [rank, cumulative[-1] + 1 - rank]) - _MAX_STEPS
    return steps / _STEPS_PER_STDDEV
