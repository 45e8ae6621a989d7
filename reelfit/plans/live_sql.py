"""DuckDB reference SQL for the final results of the streaming queries in `live`."""

from reelfit.plans.common_sql import (
    ITEM,
    ITEM_USER,
    NEW_RATINGS,
    PARSED_LINES,
    SPLIT_CTES,
    model,
    nearest_new_year,
    rmse,
)

_TIMED = f"{NEW_RATINGS}, timed AS (FROM new_ratings WHERE ts IS NOT NULL)"

_EVERYTHING = f"""{NEW_RATINGS},
everything AS (
    SELECT user_id, item_id, rating, false AS is_new FROM train
    UNION ALL SELECT user_id, item_id, rating, true FROM new_ratings)"""

STREAM_INGEST_RATING_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, user_id, item_id, rating, ts, genres, {nearest_new_year("ts")} AS rating_year
FROM parsed LEFT JOIN movies USING (item_id) WHERE status = 'ok'"""

STREAM_CURRENT_RATINGS = """
SELECT user_id, item_id, event_id, rating, ts FROM rating_events
WHERE kind = 'retract' OR (kind = 'rate' AND rating IS NOT NULL)
QUALIFY kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC)"""

STREAM_ITEM_EFFECTS = f"""
WITH {SPLIT_CTES}, {_EVERYTHING}
SELECT item_id, count(*) AS n, count(*) FILTER (is_new) AS n_new,
    sum(rating - mu) / (count(*) + 3) AS effect, mu
FROM everything, (SELECT avg(rating) AS mu FROM everything) GROUP BY item_id, mu"""

STREAM_USER_EFFECTS = f"""
WITH {SPLIT_CTES}, {_EVERYTHING}, {model("frozen", ITEM, "[3]", held_out="everything")}
SELECT user_id, count(*) AS n, count(*) FILTER (is_new) AS n_new,
    sum(rating - pred0) / (count(*) + 3) AS effect
FROM frozen GROUP BY user_id HAVING n_new > 0"""

STREAM_DAILY_RMSE = f"""
WITH {SPLIT_CTES}, {_TIMED}, {model("frozen", ITEM_USER, "[3]", held_out="timed")}
SELECT rated_on, count(*) AS n, count(*) FILTER (pred IS NULL) AS n_cold,
    avg(rating - pred0) AS bias, {rmse("pred0")} AS rmse, rmse < 0.8649 AS meets_target
FROM frozen GROUP BY rated_on"""

STREAM_TEST_THEN_TRAIN = f"""
WITH {SPLIT_CTES}, {NEW_RATINGS},
received AS (
    SELECT item_id, rating, make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM new_ratings),
{model("frozen", ITEM, "[3]", held_out="received")},
days AS (SELECT DISTINCT received_on FROM received),
known AS (
    SELECT received_on, item_id, rating FROM days, train
    UNION ALL
    SELECT d.received_on, item_id, rating
    FROM days d JOIN received r ON r.received_on < d.received_on),
means AS (SELECT received_on, avg(rating) AS live_mu FROM known GROUP BY received_on),
live AS (
    SELECT received_on, item_id, sum(rating - live_mu) / (count(*) + 3) AS effect
    FROM known JOIN means USING (received_on) GROUP BY received_on, item_id)
SELECT received_on, count(*) AS n, {rmse("pred0")} AS rmse_frozen,
    {rmse("live_mu + coalesce(effect, 0)")} AS rmse_live
FROM frozen LEFT JOIN means USING (received_on) LEFT JOIN live USING (received_on, item_id)
GROUP BY received_on"""

STREAM_RATING_BURSTS = f"""
WITH {SPLIT_CTES}, {_TIMED}, {model("frozen", ITEM, "[3]", held_out="timed")}
SELECT item_id, rated_on, count(*) AS n, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, pred0 AS expected
FROM frozen GROUP BY item_id, rated_on, pred0
HAVING n_users >= 5 AND abs(mean_rating - expected) > 1"""

STREAM_TRENDING_MOVIES = f"""
WITH {_TIMED},
weeks AS (
    SELECT rated_on - days_before::INT AS week_start, item_id, count(*) AS n,
        avg(rating) AS mean_rating
    FROM timed, range(7) r(days_before) GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, item_id) AS place,
    item_id, n, mean_rating
FROM weeks QUALIFY place <= 10"""

STREAM_RATING_SESSIONS = f"""
WITH {_TIMED},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
    count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {_TIMED}
SELECT request_id, r.user_id, r.item_id, event_id, rating, e.ts - r.ts AS wait_seconds
FROM score_requests r LEFT JOIN timed e
    ON e.user_id = r.user_id AND e.item_id = r.item_id AND e.ts BETWEEN r.ts AND r.ts + 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1"""
