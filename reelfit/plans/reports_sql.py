"""DuckDB reference SQL for the queries in `reports` that have an exact result."""

from reelfit.plans.common_sql import (
    BASELINE_CTES,
    ITEM_USER,
    ITEM_USER_GENRES,
    SPLIT_CTES,
    model,
    rmse,
)

GENRE_YEAR_ROLLUP = f"""
WITH {SPLIT_CTES}
SELECT ['genres_year', 'genres', 'year', 'all'][grouping(genres, rating_year) + 1] AS level,
    genres, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS std_error
FROM train GROUP BY CUBE (genres, rating_year) HAVING count(*) > 0"""

SHARED_ACCOUNT_INFLUENCE = f"""
WITH {SPLIT_CTES},
marked AS (
    SELECT item_id, rating - avg(rating) OVER () AS residual,
        count(*) OVER (PARTITION BY user_id) >= 0.005 * count(*) OVER () AS is_shared
    FROM train)
SELECT item_id, count(*) AS n, count(*) FILTER (is_shared) AS n_shared,
    sum(residual) / (n + 3) AS effect,
    sum(if(is_shared, 0, residual)) / (n - n_shared + 3) AS effect_without,
    effect - effect_without AS shift
FROM marked GROUP BY item_id HAVING n_shared > 0"""

ERROR_BY_SUPPORT = f"""
WITH {BASELINE_CTES}
SELECT coalesce(length(n1::VARCHAR), 0) AS item_band, coalesce(length(n2::VARCHAR), 0) AS user_band,
    count(*) AS n, avg(rating - pred0) AS bias, avg(abs(rating - pred0)) AS mae,
    {rmse("pred0")} AS rmse
FROM base GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {BASELINE_CTES},
limited AS (
    SELECT *, CASE WHEN pred0 < 0.5 THEN 0.5 WHEN pred0 > 5 THEN 5 ELSE pred0 END AS clipped
    FROM base)
SELECT floor(clipped * 2 + 0.5) / 2 AS stars, count(*) AS n,
    count(*) FILTER (clipped <> pred0) AS n_clipped, avg(pred0) AS mean_pred,
    avg(rating) AS mean_rating, {rmse("pred0")} AS rmse, {rmse("clipped")} AS rmse_clipped
FROM limited GROUP BY ALL"""

PAIRED_MODEL_COMPARISON = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM_USER_GENRES, "[3]", held_out="validation")},
errors AS (
    SELECT rating - mu AS e0, e0 - coalesce(b1, 0) AS e1, e1 - coalesce(b2, 0) AS e2,
        e2 - coalesce(b3, 0) AS e3
    FROM fit),
gains AS (
    SELECT 'item' AS term, e0 ^ 2 - e1 ^ 2 AS gain FROM errors
    UNION ALL SELECT 'user', e1 ^ 2 - e2 ^ 2 FROM errors
    UNION ALL SELECT 'genres', e2 ^ 2 - e3 ^ 2 FROM errors)
SELECT term, count(gain) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(n) AS std_error,
    mean_gain > 1.96 * std_error AS is_significant
FROM (SELECT unnest(['item', 'user', 'genres']) AS term) LEFT JOIN gains USING (term)
GROUP BY term"""

BLEND_EFFECT_WEIGHTS = f"""
WITH {BASELINE_CTES}, {model("checked", ITEM_USER, "[3]", held_out="validation")},
moments AS (
    SELECT var_pop(i) AS ii, var_pop(u) AS uu, covar_pop(i, u) AS iu, covar_pop(i, rating) AS ir,
        covar_pop(u, rating) AS ur, avg(i) AS mean_i, avg(u) AS mean_u, avg(rating) AS mean_rating
    FROM (SELECT rating, coalesce(b1, 0) AS i, coalesce(b2, 0) AS u FROM base)),
weights AS (
    SELECT CASE WHEN least(ii, uu) > 1e-20 AND 1 - iu * iu / (ii * uu) > 1e-12
            THEN ii * uu - iu * iu END AS determinant,
        (uu * ir - iu * ur) / determinant AS item_weight,
        (ii * ur - iu * ir) / determinant AS user_weight,
        mean_rating - item_weight * mean_i - user_weight * mean_u AS intercept
    FROM moments)
SELECT intercept, item_weight, user_weight, count(rating) AS n, {rmse("pred0")} AS rmse_baseline,
    {rmse("intercept + item_weight * coalesce(b1, 0) + user_weight * coalesce(b2, 0)")}
        AS rmse_blend
FROM weights LEFT JOIN checked ON true GROUP BY ALL"""
