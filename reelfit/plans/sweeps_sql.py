"""DuckDB reference SQL for the queries in `sweeps` that have an exact result."""

from collections.abc import Sequence

from reelfit.plans.common_sql import (
    BASELINE_CTES,
    LAMBDA_GRID_SQL,
    ITEM,
    ITEM_USER,
    ITEM_USER_GENRES,
    ITEM_USER_YEAR,
    SPLIT_CTES,
    model,
    rmse,
)


def _build_sweep_sql(keys: Sequence[str]) -> str:
    return f"WITH {SPLIT_CTES}, {model('fit', keys, LAMBDA_GRID_SQL)} SELECT * EXCLUDE (n_rows) FROM fit_curve"


def _build_refit_ctes(period_expr: str, train_filter_op: str, lambdas_sql: str) -> str:
    """Build CTEs ending in `scored`, where each row is predicted by a full refit for its period."""
    return f"""
    grid AS (SELECT unnest({lambdas_sql})::DOUBLE AS lam),
    rated AS (SELECT *, {period_expr} AS period FROM ratings WHERE rating IS NOT NULL),
    learning AS (
        SELECT *, avg(rating) OVER (PARTITION BY target) AS mu
        FROM rated, (SELECT DISTINCT period AS target FROM rated)
        WHERE period {train_filter_op} target),
    means AS (SELECT target, count(*) AS n_train, avg(rating) AS mu FROM learning GROUP BY target),
    items AS (
        SELECT target, lam, item_id, sum(rating - mu) / (count(*) + lam) AS b1
        FROM learning, grid GROUP BY target, lam, item_id),
    users AS (
        SELECT target, lam, user_id, sum(rating - mu - b1) / (count(*) + lam) AS b2
        FROM learning JOIN items USING (target, item_id) GROUP BY target, lam, user_id),
    scored AS (
        SELECT *, mu + coalesce(b1, 0) + coalesce(b2, 0) AS pred
        FROM (FROM rated JOIN means ON period = target, grid)
        LEFT JOIN items USING (target, lam, item_id)
        LEFT JOIN users USING (target, lam, user_id))"""


SWEEP_ITEM = _build_sweep_sql(ITEM)

SWEEP_ITEM_USER = _build_sweep_sql(ITEM_USER)

SWEEP_GENRE = _build_sweep_sql(ITEM_USER_GENRES)

SWEEP_YEAR = _build_sweep_sql(ITEM_USER_YEAR)

SWEEP_SEPARATE_LAMBDAS = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM, LAMBDA_GRID_SQL)},
users AS (SELECT lam, user_id, count(*) AS n, sum(residual) AS total FROM fit_left_1 GROUP BY ALL),
known AS (SELECT lam, rating, pred, n, total FROM fit JOIN users USING (lam, user_id)),
errors AS (
    SELECT lam AS lam_item, lam_user, count(pred) AS n_scored,
        {rmse("pred + total / (n + lam_user)")} AS rmse
    FROM fit_grid LEFT JOIN known USING (lam), (SELECT lam AS lam_user FROM fit_grid)
    GROUP BY lam, lam_user)
SELECT *, row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, lam_item, lam_user) = 1 AS is_best
FROM errors"""

SWEEP_MIN_SUPPORT = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER, "[0]")},
user_mins AS (SELECT unnest([1, 5, 20, 101]) AS user_min),
genre_mins AS (SELECT unnest([1, 100, 1000, 10000]) AS genre_min),
genre_effects AS (
    SELECT user_min, genres, count(*) AS n3, avg(residual - if(n >= user_min, effect, 0)) AS b3
    FROM plain_left_1 JOIN plain_user_id USING (user_id), user_mins GROUP BY user_min, genres),
scored AS (
    SELECT t.user_min, genre_min, rating,
        mu + b1 + if(n2 >= t.user_min, b2, 0) + if(n3 >= genre_min, b3, 0) AS pred
    FROM (FROM plain, user_mins, genre_mins) t
    LEFT JOIN genre_effects g ON g.user_min = t.user_min AND g.genres IS NOT DISTINCT FROM t.genres)
SELECT user_min, genre_min, count(pred) AS n_scored, {rmse()} AS rmse
FROM (FROM user_mins, genre_mins) LEFT JOIN scored USING (user_min, genre_min) GROUP BY ALL"""

SWEEP_ITEM_DRIFT = f"""
WITH {BASELINE_CTES},
grid AS (SELECT unnest([0, 3, 10, 30, 100, 300])::DOUBLE AS lam),
drift AS (
    SELECT item_id, rating_year, count(*) AS n, sum(residual) AS total
    FROM base_left_2 GROUP BY ALL),
scored AS (
    SELECT rating, pred0, n, total FROM base t
    LEFT JOIN drift d ON d.item_id = t.item_id AND d.rating_year IS NOT DISTINCT FROM t.rating_year)
SELECT lam, count(rating) AS n_scored, {rmse("pred0 + coalesce(total / (n + lam), 0)")} AS rmse,
    {rmse("pred0")} AS rmse_baseline
FROM grid LEFT JOIN scored ON true GROUP BY lam"""

KFOLD_CROSS_VALIDATION = f"""
WITH {_build_refit_ctes("coalesce(ts % 5, 0)", "<>", LAMBDA_GRID_SQL)}
SELECT lam, count(pred) AS n_scored, {rmse()} AS rmse,
    row_number() OVER (ORDER BY round({rmse()}, 12) NULLS LAST, lam) = 1 AS is_best
FROM grid LEFT JOIN scored USING (lam) GROUP BY lam"""

YEARLY_BACKTEST = f"""
WITH {_build_refit_ctes("year(make_timestamp(ts * 1000000))", "<", "[3]")}
SELECT target AS calendar_year, n_train, count(*) AS n_scored,
    count(*) FILTER (b1 IS NULL OR b2 IS NULL) AS n_cold, {rmse()} AS rmse
FROM scored GROUP BY target, n_train"""
