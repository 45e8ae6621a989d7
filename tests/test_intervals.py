"""Tests that prediction intervals meet nominal coverage and are narrower when variance is low."""

import random

import numpy as np
import pandas as pd
import pytest

from reelfit.models.effects import fit_baseline
from reelfit.models.intervals import fit_intervals
from tests.support import make_df


def loss(low, high, rating):
    return (high - low + 20 * (rating - rating.clip(low, high)).abs()).mean()


def test_low_variance_users_get_narrower_intervals_with_equal_coverage(
    spark, at_any_size
):
    rng = random.Random(1)
    train_df, calibration_df, test_df = (
        make_df(
            spark,
            [(n % 10, n % 7, rng.gauss(3, (0.3, 0.9)[n % 2]), 0) for n in range(6000)],
        )
        for _ in range(3)
    )
    intervals_pdf = (
        fit_intervals(fit_baseline(train_df), train_df, calibration_df, 0.8)
        .predict(test_df)
        .toPandas()
    )
    is_high_variance = intervals_pdf.user_id % 2 == 1
    low_variance_width, high_variance_width = (
        (intervals_pdf.high - intervals_pdf.low).groupby(is_high_variance).mean()
    )
    assert 2.5 < high_variance_width / low_variance_width < 3.2
    coverage = (
        intervals_pdf.rating.between(intervals_pdf.low, intervals_pdf.high)
        .groupby(is_high_variance)
        .mean()
    )
    assert coverage.tolist() == pytest.approx([0.8, 0.8], abs=0.04)
