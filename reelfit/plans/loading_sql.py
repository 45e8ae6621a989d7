"""DuckDB reference SQL for the queries in `loading`."""

from reelfit.plans.common_sql import NEW_RATINGS, PARSED_LINES, nearest_new_year

INGEST_RATING_LINES = f"""
WITH {PARSED_LINES} SELECT line_id, status, user_id, item_id, rating, ts FROM parsed"""

INGEST_MOVIE_LINES = r"""
WITH cut AS (
    SELECT line_id, string_split(raw_line, '::') AS p, trim(p[1], ' ') AS id FROM movie_lines),
read AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(id AS DECIMAL(38, 18)) END AS number
    FROM cut)
SELECT line_id, CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS item_id,
    coalesce(p[2], '') AS title, coalesce(array_to_string(p[3:], '::'), '') AS genres
FROM read"""

RATING_DELIVERY_REPORT = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status <> 'ok') AS n_bad,
    count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
    count(ts) - count(DISTINCT (user_id, item_id, rating, ts)) FILTER (status = 'ok') AS n_repeats,
    count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed GROUP BY file_name"""

ENRICH_RATINGS = f"""
SELECT r.*, title, genres, {nearest_new_year("ts")} AS rating_year
FROM ratings r LEFT JOIN movies USING (item_id)"""

CSV_SAVE_AND_RELOAD = f"""
SELECT r.*, nullif(title, 'NA') AS title, nullif(genres, 'NA') AS genres,
    {nearest_new_year("ts")} AS rating_year
FROM (
    SELECT 'train' AS split, * FROM ratings
    UNION ALL SELECT 'test', * FROM test_ratings
    UNION ALL SELECT 'validation', * FROM validation_ratings) r
LEFT JOIN movies USING (item_id)"""

PUBLISH_PLAIN_SPLITS = f"""
WITH {NEW_RATINGS},
records(first_release, sets, user_id, item_id, rating) AS (
    SELECT 1, ['train', 'dev'], user_id, item_id, rating FROM ratings
    UNION ALL SELECT 1, ['test', 'dev'], user_id, item_id, rating FROM test_ratings
    UNION ALL SELECT 1, ['validation'], user_id, item_id, rating FROM validation_ratings
    UNION ALL SELECT 2, ['train', 'dev'], user_id, item_id, rating FROM new_ratings),
folders AS (
    FROM (SELECT unnest([1, 2]) AS release_no),
        (SELECT unnest(['train', 'test', 'validation', 'dev']) AS split))
SELECT release_no, split, count(user_id) AS n_rows, count(rating) AS n_rated,
    count(*) FILTER (title NOT IN ('', 'NA')) AS n_titled, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM folders LEFT JOIN records ON first_release <= release_no AND list_contains(sets, split)
LEFT JOIN movies USING (item_id) GROUP BY release_no, split"""

MERGE_RATING_EVENTS = """
WITH candidates AS (
    SELECT user_id, item_id, rating, ts, 'history' AS origin, 'rate' AS kind, NULL AS event_id
    FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, item_id, rating, ts, 'event', kind, event_id
    FROM rating_events WHERE kind = 'retract' OR (kind = 'rate' AND rating IS NOT NULL))
SELECT user_id, item_id, rating, ts, origin FROM candidates
QUALIFY kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY ts DESC NULLS LAST, origin, event_id DESC, rating DESC)"""

MERGE_MOVIE_CHANGES = """
WITH latest AS (
    FROM movie_changes WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT item_id, title, genres, 'unchanged' AS status FROM movies ANTI JOIN latest USING (item_id)
UNION ALL
SELECT c.item_id, c.title, c.genres, CASE
    WHEN m.item_id IS NULL THEN 'inserted'
    WHEN c.title IS DISTINCT FROM m.title OR c.genres IS DISTINCT FROM m.genres THEN 'updated'
    ELSE 'unchanged' END
FROM latest c LEFT JOIN movies m ON m.item_id = c.item_id WHERE kind = 'upsert'"""
