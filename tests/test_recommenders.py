"""Tests for recommendations and trained models, using brute-force results or holdout accuracy."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from reelfit.models.content import genre_profiles, segment_profiles
from reelfit.models.effects import fit_baseline
from reelfit.models.factor_lists import select_remaining_blocks, top_unseen_by_factors
from reelfit.models.factors import Factors, fit_implicit_factors, fit_rating_factors
from reelfit.models.likes import fit_likes
from reelfit.models.recommend import top_unseen_items
from reelfit.operators.lookup import Lookup
from reelfit.sources.tables import MOVIES_SCHEMA, read_rated, read_table
from tests.support import to_multiset, make_df

PAIR_KEYS = ["user_id", "item_id"]


def parse_genres(text):
    return set((text or "").split("|")) - {""}


def test_recommendations_are_exact_for_users_with_few_unseen_items(spark, at_any_size):
    rng, all_items = random.Random(1), set(range(300))
    seen_by_user = {
        0: set(),
        1: all_items,
        2: all_items - {63, 64, 299},
        3: set(range(128)),
        4: set(range(60)) | set(range(192, 256)),
        5: set(range(54)),
        6: set(range(9, 70)),
    } | {user: set(rng.sample(range(300), 280 + user)) for user in range(7, 15)}
    recs_df = top_unseen_items(
        Lookup.of(
            make_df(spark, [(user,) for user in seen_by_user], "user_id bigint"),
            "user_id",
        ),
        make_df(
            spark,
            [(u, i) for u in seen_by_user for i in [*seen_by_user[u], 777]] * 2,
            "user_id bigint, item_id bigint",
        ),
        spark.range(300).toDF("item_id"),
        ["item_id"],
    )
    assert to_multiset(recs_df, "user_id", "place", "item_id") == {
        (user, rank, item): 1
        for user, seen_items in seen_by_user.items()
        for rank, item in enumerate(sorted(all_items - seen_items)[:10], start=1)
    }


def test_factor_training_stops_when_regularized_loss_converges(spark, odd_dir):
    train_df = read_rated(spark, odd_dir)
    baseline = fit_baseline(train_df)
    factors = fit_rating_factors(
        baseline, train_df, rank=2, penalty=2.0, tolerance=0.02
    )
    relative_improvements = -np.diff(factors.losses) / factors.losses[:-1]
    assert min(relative_improvements[:-1]) > 0.02 >= relative_improvements[-1] >= 0
    predictions_pdf = factors.with_affinity(baseline.predict(train_df)).toPandas()
    squared_norm = sum(
        (lookup.table.toPandas().iloc[:, 1:] ** 2).sum().sum() for lookup in factors[:2]
    )
    expected_loss = (
        (predictions_pdf.rating - predictions_pdf.pred - predictions_pdf.affinity) ** 2
    ).sum() + 2 * squared_norm
    assert factors.losses[-1] == pytest.approx(expected_loss)


def test_item_factors_match_ridge_regression_solution(spark, odd_dir, as_if_large):
    train_df = read_rated(spark, odd_dir)
    baseline = fit_baseline(train_df)
    factors = fit_rating_factors(baseline, train_df, rank=4, penalty=2.0, tolerance=1.0)
    user_factors = factors.users.table.toPandas().set_index("user_id")
    item_factors = factors.items.table.toPandas().set_index("item_id")
    for item_id, item_pdf in baseline.predict(train_df).toPandas().groupby("item_id"):
        x = user_factors.loc[item_pdf.user_id].to_numpy()
        solution = np.linalg.solve(
            x.T @ x + 2 * np.eye(4), x.T @ (item_pdf.rating - item_pdf.pred)
        )
        assert item_factors.loc[item_id].to_numpy() == pytest.approx(solution)


def test_factor_recommendations_match_brute_force_scoring(spark, odd_dir):
    train_df = read_rated(spark, odd_dir)
    movies_df = read_table(spark, odd_dir, "movies")
    factors = fit_implicit_factors(train_df, rank=3, penalty=1.0, tolerance=1.0)
    recs_pdf = top_unseen_by_factors(
        factors, movies_df, train_df, k=10, block_items=16
    ).toPandas()
    user_factors = factors.users.table.toPandas().set_index("user_id")
    item_factors = (
        factors.items.table.join(movies_df, "item_id", "left_semi")
        .toPandas()
        .set_index("item_id")
    )
    scores = (user_factors @ item_factors.T.set_axis(user_factors.columns)).stack()
    unseen_scores = scores.drop(
        pd.MultiIndex.from_frame(train_df.select(PAIR_KEYS).toPandas()), errors="ignore"
    )
    expected = unseen_scores.groupby("user_id").nlargest(10)
    recs_pdf = recs_pdf.sort_values(["user_id", "place"])
    assert recs_pdf.score.to_numpy() == pytest.approx(expected.to_numpy())
    assert recs_pdf.score.to_numpy() == pytest.approx(
        unseen_scores[pd.MultiIndex.from_frame(recs_pdf[PAIR_KEYS])].to_numpy()
    )


def test_prunes_item_blocks_that_cannot_improve_top_k(spark):
    user_factors_df = make_df(
        spark, [(user, 2.0) for user in range(4)], "user_id bigint, user_0 double"
    )
    item_norms_df = spark.range(8).selectExpr("id AS block", "1 / (id + 1) AS length")
    recs_df = make_df(
        spark, [(0, 1.5), (1, 0.7), (2, 0.5)], "user_id bigint, score double"
    )
    remaining_blocks_df = select_remaining_blocks(
        Factors(Lookup.of(user_factors_df, "user_id"), None, 1),
        item_norms_df,
        recs_df,
        k=1,
    )
    assert to_multiset(remaining_blocks_df, "user_id") == {(1,): 1, (2,): 3, (3,): 7}


def test_like_weights_are_optimal_for_exact_leave_one_out_effects(spark, odd_dir):
    ratings_pdf = read_rated(spark, odd_dir).toPandas()
    features, residuals = [
        np.ones(len(ratings_pdf))
    ], ratings_pdf.rating - ratings_pdf.rating.mean()
    for key in (ratings_pdf.item_id, ratings_pdf.user_id):
        total, n = (residuals.groupby(key).transform(agg) for agg in ("sum", "size"))
        features.append((total - residuals) / (n - 1 + 3))
        residuals = residuals - total / (n + 3)
    x = np.column_stack(features)
    weights = fit_likes(read_rated(spark, odd_dir)).weights
    errors = (ratings_pdf.rating >= 4) - 1 / (1 + np.exp(-x @ weights))
    assert x.T @ errors == pytest.approx(weights, abs=1e-4)


@pytest.mark.parametrize("ratings", [[], [5.0] * 50, [1e6, -1e6]])
def test_like_probabilities_are_strictly_between_zero_and_one(spark, ratings):
    model = fit_likes(
        make_df(spark, [(i, i, rating, 0) for i, rating in enumerate(ratings)])
    )
    requests_df = make_df(
        spark, [(0, 0), (1, 1), (-1, -1)], "user_id bigint, item_id bigint"
    )
    assert all(0 < row.p_like < 1 for row in model.predict(requests_df).collect())


def test_segmentation_converges_to_nearest_centroid_assignments(spark):
    points = np.random.default_rng(1).random((600, 2))
    profiles_df = make_df(
        spark, enumerate(points.tolist()), "user_id bigint, profile array<double>"
    )
    assignments_pdf = (
        segment_profiles(profiles_df, nearest_share=1.0)
        .toPandas()
        .sort_values("user_id")
    )
    centroids = (
        pd.DataFrame(points)
        .groupby(assignments_pdf.segment.to_numpy())
        .mean()
        .to_numpy()
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == assignments_pdf.segment
    ).all()


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    ratings_df = make_df(spark, [(1, 1, 3.0, 0), (2, 1, 3.0, 0), (3, 2, 3.0, 0)])
    profiles_df = genre_profiles(
        ratings_df, make_df(spark, [(1, "", "A|B"), (2, "", "|")], MOVIES_SCHEMA)
    )
    assert to_multiset(segment_profiles(profiles_df)) == {
        (1, 1, 0, 0.0): 1,
        (2, 1, 0, 0.0): 1,
    }
