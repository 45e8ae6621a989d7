"""DuckDB reference SQL for the queries in `effects` that have a closed-form solution."""

from reelfit.plans.common_sql import (
    BASELINE_CTES,
    ITEM_USER,
    ITEM_USER_GENRES,
    SPLIT_CTES,
    genre_list,
    model,
)

ITEM_EFFECTS = f"""
WITH {SPLIT_CTES}
SELECT item_id, count(*) AS n, fsum(rating - (SELECT avg(rating) FROM train)) AS residual_sum,
    residual_sum / n AS effect, residual_sum / (n + 3) AS shrunk_effect
FROM train GROUP BY item_id"""

USER_EFFECTS = f"""
WITH {BASELINE_CTES}, {model("plain", ITEM_USER, "[0]")}
SELECT user_id, p.n, p.effect, b.effect AS shrunk_effect, p.n > 100 AS is_superuser
FROM plain_user_id p JOIN base_user_id b USING (user_id)"""

GENRE_EFFECTS = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER_GENRES, "[0]")}
SELECT genres, n, effect, n >= 1000 AS is_supported FROM plain_genres"""

YEAR_EFFECTS = f"""
WITH {SPLIT_CTES}, {model("plain", ITEM_USER, "[0]")}
SELECT rating_year, count(*) AS n, avg(rating) AS mean_rating, avg(residual) AS effect
FROM plain_left_2 GROUP BY rating_year"""

PREDICT_RATINGS = f"""
WITH {SPLIT_CTES},
asked AS (SELECT t.*, genres FROM test_ratings t LEFT JOIN movies USING (item_id)),
{model("fit", ITEM_USER_GENRES, "[3]", held_out="asked")}
SELECT user_id, item_id, rating, ts, b1 AS item_effect, b2 AS user_effect, b3 AS genre_effect, pred
FROM fit"""

USER_GENRE_AFFINITY = f"""
WITH {BASELINE_CTES}
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 3) AS affinity
FROM (SELECT *, unnest({genre_list("genres")}) AS genre FROM base_left_2) GROUP BY user_id, genre"""

MEDIAN_EFFECTS = f"""
WITH {SPLIT_CTES},
centred AS (SELECT *, (SELECT median(rating) FROM train) AS center FROM train),
items AS (
    SELECT item_id, count(*) AS n, median(rating - center) AS effect, center
    FROM centred GROUP BY ALL)
SELECT 'item' AS term, item_id AS key_id, n, effect, center FROM items
UNION ALL
SELECT 'user', user_id, count(*), median(rating - center - effect), center
FROM centred JOIN items USING (item_id, center) GROUP BY user_id, center"""

VARIANCE_BY_EFFECT = f"""
WITH {SPLIT_CTES}, {model("plain", (*ITEM_USER_GENRES, "rating_year"), "[0]")},
steps(step, term, n_keys, residual_variance) AS (
    SELECT 0, 'mean', 1, avg(residual ^ 2) FROM plain_left_0
    UNION ALL SELECT 1, 'item', (SELECT count(*) FROM plain_item_id), avg(residual ^ 2)
    FROM plain_left_1
    UNION ALL SELECT 2, 'user', (SELECT count(*) FROM plain_user_id), avg(residual ^ 2)
    FROM plain_left_2
    UNION ALL SELECT 3, 'genres', (SELECT count(*) FROM plain_genres), avg(residual ^ 2)
    FROM plain_left_3
    UNION ALL SELECT 4, 'rating_year', (SELECT count(*) FROM plain_rating_year), avg(residual ^ 2)
    FROM plain_left_4)
SELECT *, (lag(residual_variance) OVER in_order - residual_variance)
    / nullif(first(residual_variance) OVER in_order, 0) AS share
FROM steps WINDOW in_order AS (ORDER BY step)"""
