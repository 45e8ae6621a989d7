"""Tests for effect fitting and tuning, using cases small enough to verify by hand."""

import math

import numpy as np
import pytest

from reelfit.models.diagnostics import blend_weights
from reelfit.models.effects import GENRES, ITEM, USER, fit_baseline, fit_effects
from reelfit.models.refits import fit_jointly
from reelfit.models.scoring import Candidate, choose_best, score
from reelfit.models.tuning import LAMBDA_GRID, SAMPLE_ROWS, tune, tune_on_sample
from reelfit.models.variance import estimate_item_shrinkage
from reelfit.plans.effects import joint_effects_fit
from reelfit.plans.inputs import TEST, TRAIN, read_rated_tables
from reelfit.plans.sweeps import estimate_lambda, sampled_lambda_search
from reelfit.sources.tables import read_rated
from tests.support import count_jobs, make_df

RATINGS_WITH_GENRES_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, genres string"
)


@pytest.fixture
def train(spark):
    rows = [(1, 10, 5.0, "A|B"), (1, 20, 3.0, "C"), (2, 10, 4.0, "A|B")]
    rows += [(2, 30, 2.0, None), (3, 20, 4.0, "C"), (3, 10, 3.0, "A|B")]
    return make_df(spark, rows, RATINGS_WITH_GENRES_SCHEMA)


@pytest.fixture
def held_out(spark):
    return make_df(
        spark,
        [(1, 30, 3.0, None), (2, 20, 3.5, "C"), (9, 10, 1.0, "A|B")],
        RATINGS_WITH_GENRES_SCHEMA,
    )


def collect_effects(model, term, lam=None):
    return dict(model.table(term, lam).select(*term.keys, "effect").collect())


def test_effects_are_fitted_sequentially_on_residuals(train):
    model = fit_effects(train, [ITEM, USER, GENRES], [0, 1])
    assert (model.mu, model.n_rows) == (3.5, 6)
    assert collect_effects(model, ITEM, 0) == {10: 1 / 2, 20: 0, 30: -3 / 2}
    assert collect_effects(model, USER, 0) == {1: 1 / 4, 2: 0, 3: -1 / 4}
    assert collect_effects(model, GENRES, 0) == {"A|B": 0, "C": 0, None: 0}
    assert collect_effects(model, ITEM, 1) == {10: 3 / 8, 20: 0, 30: -3 / 4}
    assert collect_effects(model, USER, 1) == pytest.approx(
        {1: 5 / 24, 2: -5 / 24, 3: -1 / 8}
    )
    expected_genre_effects = {"A|B": 1 / 8, "C": -1 / 36, None: -13 / 48}
    assert collect_effects(model.at(1), GENRES) == pytest.approx(expected_genre_effects)


def test_unseen_keys_yield_null_prediction_or_zero_effect(train, held_out):
    model = fit_effects(train, [ITEM, USER, GENRES], [1])
    strict_preds, zero_filled_preds = (
        dict(
            model.predict(held_out, unseen_as_zero=flag)
            .select("user_id", "pred")
            .collect()
        )
        for flag in (False, True)
    )
    assert strict_preds == pytest.approx({1: 43 / 16, 2: 235 / 72, 9: None})
    assert zero_filled_preds == pytest.approx(strict_preds | {9: 4.0})
    (metrics,) = score(
        model.attach(held_out), [Candidate({}, model.prediction())]
    ).collect()
    assert tuple(metrics) == pytest.approx((3, 2, 0.276952), abs=1e-6)


def test_fit_effects_uses_provided_global_mean(train):
    assert collect_effects(fit_effects(train, [ITEM], [1], mu=3.0), ITEM) == {
        10: 3 / 4,
        20: 1 / 3,
        30: -1 / 2,
    }


def test_rejects_negative_or_ambiguous_lambda(train):
    with pytest.raises(ValueError, match="at least 0"):
        fit_effects(train, [ITEM], [-1])
    with pytest.raises(ValueError, match="say which one"):
        fit_effects(train, [ITEM], [0, 1]).prediction()


def test_tuning_job_count_is_independent_of_grid_size(spark, odd_dir):
    splits = read_rated_tables(spark, odd_dir, TRAIN, TEST)
    assert count_jobs(spark, lambda: tune(*splits)) == count_jobs(
        spark, lambda: tune(*splits, grid=[0, 1])
    )


@pytest.mark.parametrize(
    ("points", "best"),
    [
        ([(0.0, None), (2.0, 1.0), (1.0, 1.0), (3.0, math.nan)], 1.0),
        ([(2.0, 1.0), (1.0, 1.0 + 1e-15), (0.0, 1.1)], 1.0),
        ([(1.0, None), (0.5, None)], 0.5),
    ],
)
def test_choose_best_breaks_ties_by_lowest_lambda(spark, points, best):
    curve = choose_best(make_df(spark, points, "lam double, rmse double"), "lam")
    assert curve.best.lam == best
    assert [row.lam for row in curve.table.where("is_best").collect()] == [best]


def test_sampled_tuning_finds_near_optimal_lambda(spark, medium_dir):
    splits = read_rated_tables(spark, medium_dir, TRAIN, TEST)
    _, curve = tune(*splits)
    rmse_by_lambda = dict(curve.table.select("lam", "rmse").collect())
    model = tune_on_sample(*splits, sample_rows=4000)
    assert rmse_by_lambda[model.lam] <= 1.001 * curve.best.rmse
    (metrics,) = score(
        model.attach(splits[1]), [Candidate({}, model.prediction())]
    ).collect()
    assert metrics.rmse == pytest.approx(rmse_by_lambda[model.lam], abs=1e-12)
    search_result = sampled_lambda_search(spark, medium_dir).first()
    assert tuple(search_result) == pytest.approx(
        (curve.best.lam, curve.best.n_scored, curve.best.rmse)
    )


def test_default_sample_size_is_sufficient_for_large_table(spark, large_dir):
    best = tune(*read_rated_tables(spark, large_dir, TRAIN, TEST)).curve.best
    assert best.n_rows > 3 * SAMPLE_ROWS
    search_result = sampled_lambda_search(spark, large_dir).first()
    assert search_result.n_scored == best.n_scored
    assert search_result.rmse <= 1.001 * best.rmse


def test_sampled_tuning_handles_user_skew(spark, odd_dir, as_if_large):
    model = tune_on_sample(
        *read_rated_tables(spark, odd_dir, TRAIN, TEST), sample_rows=200
    )
    assert model.lam in LAMBDA_GRID
    assert sum(row.n for row in model.table(USER).collect()) == model.n_rows


def assert_jointly_optimal(ratings_pdf, effects_pdf):
    effects = {
        term: term_pdf.set_index("key_id").effect
        for term, term_pdf in effects_pdf.groupby("term")
    }
    for refit_term, fixed_term in (("item", "user"), ("user", "item")):
        residuals = (
            ratings_pdf.rating
            - ratings_pdf.rating.mean()
            - ratings_pdf[f"{fixed_term}_id"].map(effects[fixed_term])
        )
        groups = residuals.groupby(ratings_pdf[f"{refit_term}_id"])
        delta = groups.sum() / (groups.size() + 3) - effects[refit_term]
        assert delta.abs().max(skipna=False) < 0.001


def test_joint_effects_converge_to_fixed_point(spark, odd_dir, at_any_size):
    effects_pdf = joint_effects_fit(spark, odd_dir).toPandas()
    assert_jointly_optimal(read_rated(spark, odd_dir).toPandas(), effects_pdf)


def test_joint_effects_converge_for_disconnected_components(spark):
    rows = [
        (component * 20 + user, component * 20 + item, 2.0 + 2 * component, 0)
        for component in (0, 1)
        for user in range(15)
        for item in range(15)
    ]
    ratings_df = make_df(spark, rows).coalesce(1)
    assert_jointly_optimal(
        ratings_df.toPandas(), fit_jointly(ratings_df).listing().toPandas()
    )


def compute_iterative_estimates(ratings_pdf, n_iterations=3000):
    centered = (ratings_pdf.rating - ratings_pdf.rating.mean()).to_numpy()
    item_idx = ratings_pdf.item_id.factorize()[0]
    counts = np.bincount(item_idx)
    sums = np.bincount(item_idx, centered)
    noise_var = effect_var = centered.var() / 2
    for _ in range(n_iterations):
        post_mean = sums / (counts + noise_var / effect_var)
        post_var = noise_var / (counts + noise_var / effect_var)
        effect_var = np.mean(post_mean**2 + post_var)
        noise_var = np.mean((centered - post_mean[item_idx]) ** 2 + post_var[item_idx])
    return noise_var, effect_var


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_estimated_shrinkage_matches_converged_em_estimate(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ratings_pdf = read_rated(spark, folder).toPandas()
    noise_var, effect_var = compute_iterative_estimates(ratings_pdf)
    expected = (
        len(ratings_pdf),
        ratings_pdf.item_id.nunique(),
        noise_var,
        effect_var,
        noise_var / effect_var,
    )
    assert tuple(estimate_lambda(spark, folder).first()) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    ("items", "lam"),
    [
        ([], None),
        ([[3.7] * 3, [3.7] * 7], None),
        ([[1.0, 5.0], [2.0, 4.5], [3.0]], None),
        ([[1.0, 1.0], [5.0, 5.0, 5.0], [2.0]], None),
        ([[1.0], [2.0], [4.0]], 1.0),
    ],
    ids=["no rows", "no variance", "only noise", "no noise", "single ratings"],
)
def test_estimated_shrinkage_edge_cases(spark, items, lam):
    rows = [
        (1, item, rating, 0) for item, ratings in enumerate(items) for rating in ratings
    ]
    (estimate,) = estimate_item_shrinkage(make_df(spark, rows)).collect()
    assert (estimate.n_rows, estimate.n_items, estimate.lam) == (
        len(rows),
        len(items),
        lam,
    )


def test_blend_weights_are_null_when_underdetermined(train, held_out):
    model = fit_baseline(train)
    predictions_df = model.predict(held_out.where("user_id < 9"))
    blend = blend_weights(predictions_df, predictions_df).first()
    assert (blend.intercept, blend.item_weight, blend.rmse_blend, blend.n) == (
        None,
        None,
        None,
        2,
    )
