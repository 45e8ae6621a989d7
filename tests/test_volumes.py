"""Tests for read, shuffle and storage volume when users span partitions and cannot be broadcast."""

from datetime import UTC, datetime

import pytest

from reelfit.jobs.promotion import run_weekly_promotion
from reelfit.models.content import genre_profiles
from reelfit.models.effects import ITEM, USER, fit_baseline, fit_effects
from reelfit.models.factor_lists import top_unseen_by_factors
from reelfit.models.factors import Factors, fit_implicit_factors, fit_rating_factors
from reelfit.models.refits import fit_jointly
from reelfit.models.resampling import backtest, cross_validate
from reelfit.models.scoring import error_curve
from reelfit.operators.buckets import bucket_by_user
from reelfit.operators.lookup import Lookup
from reelfit.plans.effects import variance_by_effect
from reelfit.plans.splits import three_way_split
from reelfit.session import BROADCAST_BYTES_KEY, SLICE_ROWS_KEY, temporary_settings
from reelfit.sources.scratch import stage
from reelfit.sources.tables import MOVIES_SCHEMA, SCHEMAS
from tests.support import assert_same_rows, make_df, recorded_tasks, write_tables

N_ROWS, N_USERS, N_ITEMS = 24_000, 1_500, 40
MOVIE_ROWS = [
    (item, f"Movie {item} (1990)", "ABC"[item % 3]) for item in range(N_ITEMS)
]


@pytest.fixture
def ratings(spark):
    """Yield one rating per user per partition. Only item tables fit the broadcast threshold."""
    settings = {
        BROADCAST_BYTES_KEY: "40000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield spark.range(0, N_ROWS, 1, N_ROWS // N_USERS).selectExpr(
            f"id % {N_USERS} AS user_id",
            f"pmod(xxhash64(id), {N_ITEMS}) AS item_id",
            "double(1 + pmod(hash(id), 5)) AS rating",
            "id * 4001 AS ts",
        )


@pytest.fixture
def data_dir(ratings, tmp_path):
    rows = ratings.collect()
    holdout_tables = {"test_ratings": rows[:200], "validation_ratings": rows[200:400]}
    return write_tables(
        tmp_path / "data", ratings=rows, movies=MOVIE_ROWS, **holdout_tables
    )


def measure_shuffle_amplification(spark, action):
    """Return the ratio of rows shuffled by `action` to the number of ratings."""
    with recorded_tasks(spark) as tasks:
        action()
    assert tasks
    return sum(task["shuffled"] for task in tasks) / N_ROWS


def measure_read_amplification(spark, action):
    """Return the ratio of rows read by `action` to the number of ratings."""
    with recorded_tasks(spark) as tasks:
        action()
    assert tasks
    return sum(task["read"] for task in tasks) / N_ROWS


@pytest.mark.parametrize("kept", ["true", "false"])
def test_stored_user_effects_preserve_errors_on_edge_case_or_empty_input(
    spark, ratings, kept
):
    edge_case_df = ratings.union(ratings.filter("ts % 5 = 0")).selectExpr(
        "CASE ts % 7 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE user_id END AS user_id",
        "if(ts % 11 = 0, NULL, item_id) AS item_id",
        "if(ts % 17 = 0, NULL, rating) AS rating",
        "ts % 13 = 0 OR user_id = 5 AS is_held_out",
    )

    def compute_errors(buckets, df):
        model = fit_effects(
            df.filter("NOT is_held_out"), [ITEM, USER], [0, 3], buckets=buckets
        )
        return error_curve(model.with_stored_users(), df.filter("is_held_out")).table

    with temporary_settings(spark, {SLICE_ROWS_KEY: "1000"}):
        bucketed = bucket_by_user(edge_case_df.filter(kept), sort_by=["is_held_out"])
        assert_same_rows(
            compute_errors(*bucketed), compute_errors(None, edge_case_df.filter(kept))
        )


@pytest.mark.parametrize("lams", [[3.0], [0.0, 3.0]])
def test_bucketing_preserves_errors_with_skewed_and_null_users_and_rare_items(
    spark, ratings, lams
):
    edge_case_df = ratings.selectExpr(
        "CASE ts % 7 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE user_id END AS user_id",
        "if(ts % 11 = 0, 100 + ts % 997, item_id) AS item_id",
        "rating",
        "ts % 13 = 0 AS is_held_out",
    )

    def compute_errors(buckets, df):
        model = fit_effects(
            df.filter("NOT is_held_out"), [ITEM, USER], lams, buckets=buckets
        )
        assert model.terms[ITEM].lookup.head is not None
        return error_curve(model, df.filter("is_held_out")).table

    with temporary_settings(spark, {SLICE_ROWS_KEY: "1000"}):
        assert_same_rows(
            compute_errors(*bucket_by_user(edge_case_df)),
            compute_errors(None, edge_case_df),
        )


def test_rating_factor_iterations_do_not_reshuffle_ratings(spark, ratings):
    model = fit_baseline(ratings)
    assert (
        measure_shuffle_amplification(
            spark, lambda: fit_rating_factors(model, ratings, 2, tolerance=1.0)
        )
        < 2
    )


def test_joint_fit_iterations_do_not_reshuffle_ratings(spark, ratings):
    assert measure_shuffle_amplification(spark, lambda: fit_jointly(ratings)) < 2


def test_backtest_shuffles_ratings_once(spark, ratings):
    period = (ratings.ts % 4).cast("int")
    assert (
        measure_shuffle_amplification(
            spark, lambda: backtest(ratings, period).collect()
        )
        < 2
    )


def test_terms_after_user_effect_do_not_reshuffle_ratings(spark, data_dir):
    assert (
        measure_shuffle_amplification(
            spark, lambda: variance_by_effect(spark, data_dir).collect()
        )
        < 1.5
    )


def test_genre_profiles_bound_shuffle_read_per_task(spark, ratings):
    with temporary_settings(spark, {SLICE_ROWS_KEY: "500"}), recorded_tasks(
        spark
    ) as tasks:
        assert (
            len(
                genre_profiles(
                    ratings, make_df(spark, MOVIE_ROWS, MOVIES_SCHEMA)
                ).collect()
            )
            == N_USERS
        )
    assert max(task["fetched"] for task in tasks) < N_ROWS / 4


def test_implicit_factor_iterations_do_not_reshuffle_ratings(spark, ratings):
    assert (
        measure_shuffle_amplification(
            spark, lambda: fit_implicit_factors(ratings, 2, tolerance=1.0)
        )
        < 2
    )


def test_scores_outside_top_k_are_pruned_before_shuffle(spark):
    # Later blocks have similar norms to the first, so all are scanned, but their scores are negative.
    users_df = spark.range(N_USERS).selectExpr(
        "id AS user_id", "1D AS user_0", "0.1D AS user_1"
    )
    first_factor_expr = "if(id < 10, 1, -1) * (1 - id / 1e6) AS item_0"
    items_df = spark.range(N_ITEMS).selectExpr(
        "id AS item_id", first_factor_expr, "0D AS item_1"
    )
    factors = Factors(Lookup.of(users_df, "user_id"), Lookup.of(items_df, "item_id"), 2)
    recommendations_df = top_unseen_by_factors(
        factors, items_df, make_df(spark, []), k=10, block_items=10
    )
    with recorded_tasks(spark) as tasks:
        assert {row.item_id for row in recommendations_df.collect()} == set(range(10))
    assert sum(task["shuffled"] for task in tasks) < 2 * 10 * N_USERS


def test_all_weekly_candidates_share_one_history_shuffle(spark, ratings, tmp_path):
    events = [
        (day, 1, 1, "rate", 3.0, 0, datetime(2024, 1, day, tzinfo=UTC))
        for day in (1, 8)
    ]
    input_dfs = (
        ratings,
        ratings.filter("ts < 100000"),
        make_df(spark, events, SCHEMAS["rating_events"]),
    )
    assert (
        measure_shuffle_amplification(
            spark, lambda: run_weekly_promotion(*input_dfs, str(tmp_path))
        )
        < 1.5
    )


def test_all_folds_share_one_shuffle(spark, ratings):
    assert (
        measure_shuffle_amplification(
            spark, lambda: cross_validate(ratings, grid=[0.0, 3.0])
        )
        < 1.5
    )


def test_split_bounds_shuffle_read_per_task(spark, data_dir):
    with temporary_settings(spark, {SLICE_ROWS_KEY: "500"}), recorded_tasks(
        spark
    ) as tasks:
        assert three_way_split(spark, data_dir).count() == N_ROWS
    assert max(task["fetched"] for task in tasks) < N_ROWS / 2
