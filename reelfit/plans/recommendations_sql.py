"""DuckDB reference SQL for the queries in `recommendations` that have an exact result."""

from reelfit.plans.common_sql import (
    BASELINE_CTES,
    ITEM,
    ITEM_USER,
    SPLIT_CTES,
    genre_list,
    model,
)

BEST_AND_WORST_MOVIES = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM, "[0, 3]")}
SELECT lam, side,
    row_number() OVER (
        PARTITION BY lam, side ORDER BY sign * round(mu + effect, 9), item_id) AS place,
    item_id, title, n, mu + effect AS score
FROM fit_item_id LEFT JOIN movies USING (item_id), (VALUES ('best', -1), ('worst', 1)) s(side, sign)
QUALIFY place <= 10"""

TOP_MOVIES_PER_GENRE = f"""
WITH {BASELINE_CTES},
entries AS (
    SELECT *, mu + effect AS score, unnest({genre_list("genres")}) AS genre
    FROM base_item_id JOIN movies USING (item_id))
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id) AS place,
    item_id, title, n, score
FROM entries QUALIFY place <= 10"""

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {BASELINE_CTES},
offers AS (
    SELECT user_id, item_id, i.effect, i.mu + i.effect + u.effect AS pred
    FROM base_user_id u, base_item_id i WHERE item_id IN (SELECT item_id FROM movies))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(effect, 9) DESC, item_id) AS place,
    item_id, pred
FROM offers ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10"""

RECOMMENDATION_QUALITY = f"""
WITH {BASELINE_CTES},
rankers AS (SELECT unnest(['score', 'popularity']) AS ranker),
liked AS (
    SELECT DISTINCT user_id, item_id FROM test ANTI JOIN train USING (user_id, item_id)
    WHERE rating >= 4),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
lists AS (
    SELECT ranker, user_id, item_id, row_number() OVER (
        PARTITION BY ranker, user_id
        ORDER BY if(ranker = 'score', round(mu + effect, 9), n) DESC, item_id) AS place
    FROM (FROM rankers, users, base_item_id) ANTI JOIN train USING (user_id, item_id)
    QUALIFY place <= 10),
per_user AS (
    SELECT ranker, user_id, n_liked, count(place) AS hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain,
        list_sum(list_transform(range(least(n_liked, 10)), lambda i: 1 / log2(i + 2))) AS ideal
    FROM (FROM rankers, users)
    LEFT JOIN (FROM lists SEMI JOIN liked USING (user_id, item_id)) USING (ranker, user_id)
    GROUP BY ranker, user_id, n_liked)
SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10, avg(gain / ideal) AS ndcg_at_10
FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker"""

_SIMILARITY_CTES = """
residuals AS (SELECT user_id, item_id, avg(residual) AS r FROM base_left_2 GROUP BY ALL),
similarities AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
        n_common / (n_common + 100)
            * sum(a.r * b.r) / nullif(sqrt(sum(a.r ^ 2) * sum(b.r ^ 2)), 0) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id HAVING n_common >= 5 AND round(similarity, 9) > 0)"""

SIMILAR_MOVIES = f"""
WITH {BASELINE_CTES}, {_SIMILARITY_CTES}
SELECT item_id,
    row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS place,
    neighbor_id, n_common, similarity
FROM similarities QUALIFY place <= 10"""

NEIGHBOR_PREDICTIONS = f"""
WITH {SPLIT_CTES},
pairs AS (SELECT DISTINCT user_id, item_id FROM test_ratings),
{model("base", ITEM_USER, "[3]", held_out="pairs")}, {_SIMILARITY_CTES},
nearest AS (
    SELECT p.user_id, p.item_id, similarity, r
    FROM pairs p JOIN residuals o USING (user_id)
    JOIN similarities s ON s.item_id = p.item_id AND s.neighbor_id = o.item_id
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY p.user_id, p.item_id ORDER BY round(similarity, 9) DESC, neighbor_id))
SELECT user_id, item_id, count(similarity) AS n_neighbors,
    pred0 + coalesce(sum(similarity * r) / (1 + sum(similarity)), 0) AS pred
FROM base LEFT JOIN nearest USING (user_id, item_id) GROUP BY user_id, item_id, pred0"""

RECOMMEND_WITH_REASONS = f"""
WITH neighbors AS ({SIMILAR_MOVIES}),
offers AS (
    SELECT user_id, neighbor_id AS item_id, item_id AS because_id, similarity
    FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4)
    JOIN neighbors USING (item_id)),
scored AS (
    SELECT user_id, item_id, sum(similarity) OVER (PARTITION BY user_id, item_id) AS score,
        because_id, similarity AS because_similarity
    FROM offers SEMI JOIN movies USING (item_id)
    ANTI JOIN (FROM ratings WHERE rating IS NOT NULL) USING (user_id, item_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY round(similarity, 9) DESC, because_id))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS place,
    item_id, score, because_id, because_similarity
FROM scored QUALIFY place <= 10"""
