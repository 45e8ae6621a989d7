"""DuckDB reference SQL for the queries in `models`."""

from reelfit.plans.common_sql import (
    PCT_VS_TARGET,
    LAMBDA_GRID_SQL,
    ITEM,
    ITEM_USER,
    ITEM_USER_GENRES,
    SPLIT_CTES,
    best_lam,
    model,
    rmse,
)


def _format_significant_figures(value: str, sig_figs: int) -> str:
    scientific = f"printf('%.{sig_figs - 1}e', {value})"
    decimals = f"greatest({sig_figs - 1} - split_part({scientific}, 'e', 2)::INT, 0)"
    return f"printf('%.' || {decimals} || 'f', {scientific}::DOUBLE)"


def original_refit_ctes(name: str, key: str, item_effect: str) -> str:
    """Build CTEs for a tuned third effect. Requires an unregularized model named `plain`.

    `<name>` contains the test rows with the tuned prediction in `pred` and the original refit's
    prediction in `original`.
    """
    return f"""
    {model(f"{name}_tuning", (*ITEM_USER, key), LAMBDA_GRID_SQL)},
    {name}_sums AS (
        SELECT t.{key}, count(*) AS n, sum(rating - u.mu - u.effect) AS total
        FROM train t JOIN plain_user_id u USING (user_id) GROUP BY t.{key}),
    {name} AS (
        SELECT t.*, t.mu + {item_effect} + b2 + s.total / (s.n + t.lam) AS original
        FROM {name}_tuning t
        LEFT JOIN {name}_sums s ON s.{key} IS NOT DISTINCT FROM t.{key}
        LEFT JOIN plain_item_id USING (item_id)
        WHERE t.lam = {best_lam(f"{name}_tuning")}[1])"""


def _compare_variants_sql(key: str, item_effect: str) -> str:
    lam = f"{best_lam('fit_tuning')}[1]"
    return f"""
    WITH {SPLIT_CTES}, {model("plain", ITEM_USER, "[0]")}, {original_refit_ctes("fit", key, item_effect)}
    SELECT 'consistent' AS variant, {lam} AS lam, count(pred) AS n_scored, {rmse()} AS rmse FROM fit
    UNION ALL SELECT 'original', {lam}, count(original), {rmse("original")} FROM fit"""


def _min_support_sql(min_n: int, table: str, count_alias: str, prediction: str) -> str:
    prediction = prediction.format(min_n=min_n)
    return f"""
    SELECT {min_n} AS min_n, (SELECT count(*) FROM {table} WHERE n >= {min_n}) AS {count_alias},
        count(*) AS n_rows, count({prediction}) AS n_scored, {rmse(prediction)} AS rmse
    FROM plain"""


MODEL_MEAN = f"""
WITH {SPLIT_CTES},
scored AS (
    SELECT count(*) AS n, avg(rating) AS mu, {rmse("SELECT avg(rating) FROM train")} AS rmse
    FROM train)
SELECT *, {PCT_VS_TARGET}, {_format_significant_figures("rmse", 5)} AS rmse_text, {_format_significant_figures("pct_vs_target", 3)} AS pct_text
FROM scored"""

MODEL_ITEM = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM, LAMBDA_GRID_SQL)}
SELECT 'plain' AS variant, * EXCLUDE (is_best) FROM fit_curve WHERE lam = 0
UNION ALL SELECT 'fixed', * EXCLUDE (is_best) FROM fit_curve WHERE lam = 3
UNION ALL SELECT 'tuned', * EXCLUDE (is_best) FROM fit_curve WHERE is_best"""

MODEL_ITEM_USER = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER, "[0]")}
SELECT mu, n_rows, n_scored, rmse, {PCT_VS_TARGET} FROM plain_curve JOIN plain_grid USING (lam)"""

_SUPERUSER_ARGS = ("plain_user_id", "n_users", "mu + b1 + if(n2 >= {min_n}, b2, 0)")
MODEL_SUPERUSER = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER, "[0]")}
{_min_support_sql(1, *_SUPERUSER_ARGS)} UNION ALL {_min_support_sql(101, *_SUPERUSER_ARGS)}"""

_COMMON_GENRES_ARGS = (
    "plain_genres",
    "n_groups",
    "mu + b1 + b2 + if(n3 >= {min_n}, b3, 0)",
)
MODEL_GENRE = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER_GENRES, "[0]")}
{_min_support_sql(1, *_COMMON_GENRES_ARGS)} UNION ALL {_min_support_sql(1000, *_COMMON_GENRES_ARGS)}"""

MODEL_ITEM_USER_TUNED = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM_USER, LAMBDA_GRID_SQL)}
SELECT lam, n_rows, n_scored, rmse, {PCT_VS_TARGET} FROM fit_curve WHERE is_best"""

MODEL_VALIDATION = f"""
WITH {SPLIT_CTES},
{model("original", ITEM_USER, LAMBDA_GRID_SQL, "dev", "validation", mean_of="train")},
{model("tuning", ITEM_USER, LAMBDA_GRID_SQL)},
{model("clean", ITEM_USER, best_lam("tuning"), "dev", "validation")}
SELECT 'original' AS variant, mu, lam, n_rows, n_scored, rmse
FROM original_curve JOIN original_grid USING (lam) WHERE is_best
UNION ALL
SELECT 'clean', mu, lam, n_rows, n_scored, rmse FROM clean_curve JOIN clean_grid USING (lam)"""

MODEL_GENRE_TUNED = _compare_variants_sql("genres", "b1")

MODEL_YEAR_TUNED = _compare_variants_sql("rating_year", "plain_item_id.effect")

MODEL_RELEASE_YEAR = f"""
WITH {SPLIT_CTES}, {model("fit", (*ITEM_USER, "release_year"), LAMBDA_GRID_SQL)}
SELECT lam, (SELECT count(*) FROM fit_release_year WHERE lam = 0) AS n_groups, n_scored, rmse,
    (SELECT {rmse("mu + b1 + b2")} FROM fit WHERE pred IS NOT NULL AND lam = c.lam) AS rmse_without
FROM fit_curve c WHERE is_best"""

MODEL_WEEKDAY = f"""
WITH {SPLIT_CTES}, {model("fit", (*ITEM_USER, "weekday"), LAMBDA_GRID_SQL)}
SELECT weekday, n, effect, lam, n_scored, rmse
FROM fit_weekday JOIN fit_curve USING (lam) WHERE is_best"""

MODEL_MOVIE_AGE = f"""
WITH {SPLIT_CTES}, {model("fit", (*ITEM_USER, "age"), LAMBDA_GRID_SQL)}
SELECT age, n, effect, lam, n_scored, rmse,
    (SELECT {rmse("mu + b1 + b2")} FROM fit WHERE pred IS NOT NULL AND lam = c.lam) AS rmse_without
FROM fit_age JOIN fit_curve c USING (lam) WHERE is_best"""
