"""DuckDB reference SQL for the queries in `splits` that do not use random sampling."""

from reelfit.plans.common_sql import SPLIT_CTES

COVERAGE_REPAIR = f"""
WITH {SPLIT_CTES}
SELECT user_id, item_id, rating, ts, 'train' AS split, false AS moved FROM train
UNION ALL
SELECT user_id, item_id, rating, ts, if(known, 'test', 'train'), NOT known
FROM (
    SELECT *,
        user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train) AS known
    FROM test)"""

UNSCORABLE_RATINGS = f"""
WITH {SPLIT_CTES},
covered AS (FROM test SEMI JOIN train USING (item_id) SEMI JOIN train again USING (user_id))
SELECT user_id, item_id, rating, ts, CASE
    WHEN item_id IN (SELECT item_id FROM train) THEN 'user'
    WHEN user_id IN (SELECT user_id FROM train) THEN 'item' ELSE 'both' END AS unknown
FROM test ANTI JOIN covered USING (user_id, item_id)"""

LATEST_RATINGS_HOLDOUT = """
WITH marked AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
        n >= 2 AND n - ceil(n / 10) < row_number() OVER (
            PARTITION BY user_id ORDER BY ts NULLS FIRST, item_id, rating) AS drawn
    FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, item_id, rating, ts,
    if(drawn AND item_id IN (SELECT item_id FROM marked WHERE NOT drawn), 'test', 'train') AS split
FROM marked"""


def _build_split_audit_sql(
    split: str, source_table: str, reference_split: str | None
) -> str:
    def join_count_sql(join_type: str, join_keys: str) -> str:
        subquery = f"(SELECT count(*) FROM {split} {join_type} JOIN {reference_split} USING ({join_keys}))"
        return subquery if reference_split else "0"

    return f"""
    SELECT '{split}' AS split, (SELECT count(*) FROM {source_table} WHERE rating IS NULL) AS n_unrated,
        count(*) AS n_rows, count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS n_repeats,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        avg(rating) AS mean_rating,
        {join_count_sql("ANTI", "user_id")} AS n_cold_user,
        {join_count_sql("ANTI", "item_id")} AS n_cold_item,
        {join_count_sql("SEMI", "user_id, item_id")} AS n_leaked
    FROM {split}"""


SPLIT_AUDIT = f"""
WITH {SPLIT_CTES}
{_build_split_audit_sql("train", "ratings", None)}
UNION ALL {_build_split_audit_sql("test", "test_ratings", "train")}
UNION ALL {_build_split_audit_sql("validation", "validation_ratings", "dev")}"""

RATINGS_IN_COMMON_GENRES = f"""
WITH {SPLIT_CTES}
SELECT user_id, item_id, rating, ts, genres, count(*) OVER (PARTITION BY genres) AS n_ratings
FROM train QUALIFY n_ratings >= 1000"""

MIN_SUPPORT_CORE = """
WITH RECURSIVE trimmed AS (
    SELECT DISTINCT user_id, item_id, 0::BIGINT AS user_support, 0::BIGINT AS item_support,
        false AS is_final
    FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT *, min(least(by_user, by_item)) OVER () >= 5
    FROM (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS by_user,
            count(*) OVER (PARTITION BY item_id) AS by_item
        FROM trimmed WHERE NOT is_final)
    QUALIFY least(by_user, by_item) >= 5)
SELECT * EXCLUDE (is_final) FROM trimmed WHERE is_final"""

RATING_GRAPH_COMPONENTS = """
WITH RECURSIVE rated AS (FROM ratings WHERE rating IS NOT NULL),
labels AS (
    SELECT DISTINCT user_id, user_id AS label, false AS is_final FROM rated
    UNION ALL
    SELECT user_id, min(of_item), bool_and(min(of_item) = min(label)) OVER ()
    FROM (
        SELECT user_id, label, min(label) OVER (PARTITION BY item_id) AS of_item
        FROM labels JOIN rated USING (user_id) WHERE NOT is_final)
    GROUP BY user_id)
SELECT label AS component_id, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM rated JOIN labels USING (user_id) WHERE is_final GROUP BY label"""
