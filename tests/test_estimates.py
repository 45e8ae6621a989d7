"""Tests that sketch and resampling estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.models.resampling import bootstrap_rmse
from reelfit.plans.common_sql import model
from tests.support import make_df


def assert_matches_normal_interval(interval, squared_errors):
    rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std(ddof=1) / (2 * rmse * math.sqrt(len(squared_errors)))
    assert (interval.n, interval.rmse) == pytest.approx(
        (len(squared_errors), rmse), abs=1e-9
    )
    assert (interval.low, interval.high) == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error
    )


def test_bootstrap_samples_duplicates_independently_and_ignores_partitioning(spark):
    errors = np.concatenate(
        [np.random.default_rng(1).normal(size=24_000), np.full(12_000, 2.0)]
    )
    predictions_df = make_df(
        spark, [(error, 0.0) for error in errors], "rating double, pred double"
    )
    interval = bootstrap_rmse(predictions_df).first()
    assert_matches_normal_interval(interval, errors**2)
    repartitioned_df = predictions_df.repartition(3).sortWithinPartitions(
        F.desc("rating")
    )
    assert tuple(bootstrap_rmse(repartitioned_df).first()) == pytest.approx(
        tuple(interval), abs=1e-12
    )
