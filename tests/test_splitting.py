"""Tests for sampling and splits: exact sizes, unbiasedness, reproducibility and coverage."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from reelfit.plans.splits import stratified_holdout, three_way_split
from reelfit.sources.tables import RATING_COLUMNS, read_rated
from tests.support import assert_same_rows, count_jobs


def assign_strata(ratings):
    bin_edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return np.searchsorted(bin_edges[1:-1], ratings, side="left")


def assert_exact_stratified_sample(pdf, sampled_col, fraction=Fraction(1, 10)):
    for _, stratum in pdf.groupby(assign_strata(pdf.rating)):
        assert stratum[sampled_col].sum() == math.ceil(fraction * len(stratum))


def assert_split_after_coverage_repair(pdf, sampled_col, split):
    assert_exact_stratified_sample(pdf, sampled_col)
    unsampled_pdf = pdf[~pdf[sampled_col]]
    is_covered = pdf.user_id.isin(unsampled_pdf.user_id) & pdf.item_id.isin(
        unsampled_pdf.item_id
    )
    assert ((pdf.split == split) == (pdf[sampled_col] & is_covered)).all()


def test_holdout_has_exact_size_in_every_stratum(spark, odd_dir, at_any_size):
    labelled_df = stratified_holdout(spark, odd_dir)
    assert_same_rows(labelled_df.select(*RATING_COLUMNS), read_rated(spark, odd_dir))
    pdf = labelled_df.toPandas()
    assert (pdf.stratum == assign_strata(pdf.rating)).all()
    assert_exact_stratified_sample(pdf, "drawn")


def test_three_way_split_samples_twice_with_coverage_repair(
    spark, odd_dir, tmp_path, at_any_size
):
    labelled_df = three_way_split(spark, odd_dir, str(tmp_path))
    assert_same_rows(labelled_df.select(*RATING_COLUMNS), read_rated(spark, odd_dir))
    pdf = labelled_df.toPandas()
    assert_split_after_coverage_repair(pdf, "drawn_outer", "validation")
    assert_split_after_coverage_repair(
        pdf[pdf.split != "validation"], "drawn_inner", "test"
    )
    assert not pdf[pdf.split == "validation"].drawn_inner.any()
    (test_dir,) = tmp_path.glob("ratings/*/split=test")
    assert spark.read.parquet(str(test_dir)).count() == (pdf.split == "test").sum()


def test_validating_and_writing_split_stays_within_job_limit(spark, odd_dir):
    assert count_jobs(spark, lambda: three_way_split(spark, odd_dir)) <= 32


def test_split_handles_empty_input(spark, empty_dir):
    assert three_way_split(spark, empty_dir).count() == 0
