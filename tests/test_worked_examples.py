"""End-to-end query tests on small tables with hand-calculated expected results."""

import math
from datetime import UTC, datetime

import pytest

from reelfit.plans import models, splits, sweeps
from tests.support import write_tables


def march_timestamp(year):
    return int(datetime(year, 3, 1, tzinfo=UTC).timestamp())


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **tables)
    ).collect()


# Mean 3, movie effects +1 and -1, user effects +0.5 and -0.5, and zero residuals. Movie 1 is a
# drama that was rated in 2001, and movie 2 a comedy that was rated in 2002.
ADDITIVE_RATINGS = [
    (1, 1, 4.5, march_timestamp(2001)),
    (2, 1, 3.5, march_timestamp(2001)),
    (1, 2, 2.5, march_timestamp(2002)),
    (2, 2, 1.5, march_timestamp(2002)),
]
MOVIES = [(1, "One (2000)", "Drama"), (2, "Two (2010)", "Comedy")]


@pytest.mark.parametrize("query", [models.model_genre_tuned, models.model_year_tuned])
def test_original_refit_double_counts_movie_effect(run, query):
    rows = run(
        query, ratings=ADDITIVE_RATINGS, test_ratings=ADDITIVE_RATINGS, movies=MOVIES
    )
    assert sorted(rows) == [("consistent", 0, 4, 0), ("original", 0, 4, 1)]


def test_original_year_model_predicts_with_unregularized_movie_effect(run):
    # The test rating equals the mean, so the largest lambda (10) is selected. The effects are 2 / 12
    # (movie 1), 1 / 12 (user 1) and 2 / 12 (refitted third term). The unregularized movie effect is 1.
    tables = {
        "ratings": ADDITIVE_RATINGS,
        "test_ratings": [(1, 1, 3.0, march_timestamp(2001))],
        "movies": MOVIES,
    }
    for query, expected_rmse in (
        (models.model_genre_tuned, 5 / 12),
        (models.model_year_tuned, 15 / 12),
    ):
        assert max(run(query, **tables)) == (
            "original",
            10,
            1,
            pytest.approx(expected_rmse),
        )


def test_original_validation_reuses_training_mean(run):
    # The dev set has mean 3. With the training mean of 2, lambda 2 predicts 2 + 2 / 4 + 1 / 4.
    rating_by_table = {"ratings": 2.0, "test_ratings": 4.0, "validation_ratings": 2.75}
    rows = run(
        models.model_validation,
        **{name: [(1, 1, x, 0)] for name, x in rating_by_table.items()}
    )
    assert sorted(rows) == [("clean", 3, 0, 1, 1, 0.25), ("original", 2, 2, 1, 1, 0)]


def test_movie_age_explains_residuals_after_movie_and_user_effects(run):
    rating_by_year = {2000: 5.0, 2010: 1.0, 1990: 3.0, 1995: 3.0}
    ratings = [
        (1, 1, rating, march_timestamp(year)) for year, rating in rating_by_year.items()
    ]
    rows = run(
        models.model_movie_age, ratings=ratings, test_ratings=ratings[:2], movies=MOVIES
    )
    assert {row[:3] for row in rows} == {(0, 1, 2), (10, 1, -2), (None, 2, 0)}
    assert {(row.lam, row.n_scored, row.rmse, row.rmse_without) for row in rows} == {
        (0, 2, 0, 2)
    }


def test_unscorable_ratings_report_unknown_user_or_item(run):
    test_ratings = [
        (1, 2, 3.0, 0),
        (9, 1, 3.0, 0),
        (1, 9, 3.0, 0),
        (9, 9, 3.0, 0),
        (8, 8, None, 0),
    ]
    rows = run(
        splits.unscorable_ratings, ratings=ADDITIVE_RATINGS, test_ratings=test_ratings
    )
    actual = sorted((row.user_id, row.item_id, row.unknown) for row in rows)
    assert actual == [(1, 9, "item"), (9, 1, "user"), (9, 9, "both")]


def test_backtest_predicts_each_year_from_prior_years(run):
    # After 2001 the mean is 4 and the user effects are +-0.5 / 4; movie 2 is unseen. After 2002 the
    # mean is 3, and the effects are 2 / 5 for movie 1 and 1 / 5 for user 1.
    rows = run(
        sweeps.yearly_backtest,
        ratings=[*ADDITIVE_RATINGS, (1, 1, 5.0, march_timestamp(2003))],
    )
    expected_rmse = math.sqrt(((2.5 - 4.125) ** 2 + (1.5 - 3.875) ** 2) / 2)
    assert sorted(rows) == [
        (2002, 2, 2, 2, pytest.approx(expected_rmse)),
        (2003, 4, 1, 0, pytest.approx(5 - 3.6)),
    ]
