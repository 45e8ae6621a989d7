"""DuckDB reference SQL for the queries in `end_to_end` that do not read zip files."""

from reelfit.plans.common_sql import (
    PCT_VS_TARGET,
    LAMBDA_GRID_SQL,
    ITEM,
    ITEM_USER,
    ITEM_USER_GENRES,
    NEW_RATINGS,
    PARSED_LINES,
    SPLIT_CTES,
    best_lam,
    listing,
    model,
    rmse,
)
from reelfit.plans.models_sql import original_refit_ctes


def _holdout_ctes(source: str, salt: str, held_out: str, remainder: str) -> str:
    """Build CTEs that split `source` into a stratified 10% holdout and the remainder.

    Sampled rows whose user or item is missing from the remainder are moved back into it.
    """
    return f"""
    {source}_breaks AS (
        SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS breaks,
            min(rating) AS least
        FROM {source}),
    {source}_strata AS (
        SELECT {source}.*, len(list_filter(breaks, lambda b: b > least AND b < rating)) AS stratum
        FROM {source}, {source}_breaks),
    {source}_drawn AS MATERIALIZED (
        SELECT *, ceil(count(*) OVER (PARTITION BY stratum) / 10) >= row_number() OVER (
            PARTITION BY stratum
            ORDER BY md5(concat('{salt}:', user_id, ':', item_id, ':', ts)), rating) AS drawn
        FROM {source}_strata),
    {source}_held AS (
        SELECT *, drawn
            AND user_id IN (SELECT user_id FROM {source}_drawn WHERE NOT drawn)
            AND item_id IN (SELECT item_id FROM {source}_drawn WHERE NOT drawn) AS is_held
        FROM {source}_drawn),
    {held_out} AS (SELECT user_id, item_id, rating, ts FROM {source}_held WHERE is_held),
    {remainder} AS (SELECT user_id, item_id, rating, ts FROM {source}_held WHERE NOT is_held)"""


def _winning_model_ctes(seed: int) -> str:
    """Build CTEs that split the `good` CTE and fit the `tuned` and `validated` models."""
    return f"""
    {_holdout_ctes("good", f"{seed}:outer", "validation", "dev")},
    {_holdout_ctes("dev", f"{seed}:inner", "test", "train")},
    {model("tuned", ITEM_USER, LAMBDA_GRID_SQL)},
    {model("validated", ITEM_USER, LAMBDA_GRID_SQL, "dev", "validation", mean_of="train")}"""


def _seed_trial_sql(seed: int) -> str:
    return f"""(
    WITH {_winning_model_ctes(seed)}
    SELECT {seed} AS seed, (SELECT count(*) FROM train) AS n_train,
        (SELECT count(*) FROM test) AS n_test, (SELECT count(*) FROM validation) AS n_validation,
        if(t.rmse IS NULL, NULL, t.lam) AS test_lam, t.rmse AS test_rmse,
        if(v.rmse IS NULL, NULL, v.lam) AS validation_lam, v.rmse AS validation_rmse
    FROM tuned_curve t, validated_curve v WHERE t.is_best AND v.is_best)"""


LEADERBOARD_FROM_SAVED_SPLITS = f"""
WITH {SPLIT_CTES},
{model("plain", ITEM_USER_GENRES, "[0]")},
{model("items", ITEM, LAMBDA_GRID_SQL)},
{model("users", ITEM_USER, LAMBDA_GRID_SQL)},
{model("validated", ITEM_USER, LAMBDA_GRID_SQL, "dev", "validation", mean_of="train")},
{original_refit_ctes("by_genres", "genres", "b1")},
{original_refit_ctes("by_year", "rating_year", "plain_item_id.effect")},
steps(step, method, rmse) AS (
    SELECT 1, 'Target RMSE', 0.8649::DOUBLE
    UNION ALL SELECT 2, 'Just the average', stddev_pop(rating) FROM train
    UNION ALL SELECT 3, 'Movie effect', {rmse("mu + b1")} FROM plain
    UNION ALL SELECT 4, 'Movie and user effects', {rmse("mu + b1 + b2")} FROM plain
    UNION ALL SELECT 5, 'Movie and user effects, unseen users as 0',
        {rmse("mu + b1 + coalesce(b2, 0)")} FROM plain
    UNION ALL SELECT 6, 'Movie, user and genre effects', {rmse()} FROM plain
    UNION ALL SELECT 7, 'Movie, user and common genre effects',
        {rmse("mu + b1 + b2 + if(n3 >= 1000, b3, 0)")} FROM plain
    UNION ALL SELECT 8, 'Movie effect, guessed shrinkage', rmse FROM items_curve WHERE lam = 3
    UNION ALL SELECT 9, 'Movie effect, tuned shrinkage', min(rmse) FROM items_curve
    UNION ALL SELECT 10, 'Movie and user effects, tuned shrinkage', min(rmse) FROM users_curve
    UNION ALL SELECT 11, 'Above model vs. validation data', min(rmse) FROM validated_curve
    UNION ALL SELECT 12, 'Movie, user and genre effects, tuned shrinkage',
        {rmse("original")} FROM by_genres
    UNION ALL SELECT 13, 'Movie, user and year effects, tuned shrinkage',
        {rmse("original")} FROM by_year)
SELECT *, {PCT_VS_TARGET} FROM steps"""

WINNING_MODEL_END_TO_END = f"""
WITH {PARSED_LINES},
good AS (SELECT user_id, item_id, rating, ts FROM parsed WHERE status = 'ok'),
{_winning_model_ctes(seed=1)},
steps(step, method, lam, n_scored, rmse) AS (
    SELECT 1, 'Target RMSE', NULL::DOUBLE, NULL::BIGINT, 0.8649::DOUBLE
    UNION ALL SELECT 2, 'Just the average', NULL, count(*), stddev_pop(rating) FROM train
    UNION ALL SELECT 3, 'Model', lam, n_scored, rmse FROM tuned_curve WHERE is_best
    UNION ALL SELECT 4, 'Above model vs. validation data', lam, n_scored, rmse
    FROM validated_curve WHERE is_best)
SELECT *, {PCT_VS_TARGET} FROM steps"""

SPLIT_SEED_STABILITY = f"""
WITH good AS (FROM ratings WHERE rating IS NOT NULL)
SELECT *, validation_rmse < 0.8649 AS beats_target, avg(validation_rmse) OVER () AS mean_rmse,
    stddev_samp(validation_rmse) OVER () AS sd_rmse
FROM ({" UNION ALL ".join(map(_seed_trial_sql, range(1, 6)))})"""

TRAIN_AND_PUBLISH_MODEL = f"""
WITH {SPLIT_CTES}, {model("tuning", ITEM_USER, LAMBDA_GRID_SQL)}, {
    model("fit", ITEM_USER, best_lam("tuning"), "dev")
}
FROM {listing("fit")}"""

SCORE_REQUESTS_FROM_SAVED_MODEL = f"""
WITH {SPLIT_CTES}, {model("fit", ITEM_USER, "[3]", held_out="score_requests")}
SELECT request_id, user_id, item_id, pred0 AS pred, CASE
    WHEN n1 > 0 AND n2 > 0 THEN 'both' WHEN n1 > 0 THEN 'item' WHEN n2 > 0 THEN 'user' ELSE 'none'
    END AS basis
FROM fit"""

REFRESH_MODEL_INCREMENTALLY = f"""
WITH {SPLIT_CTES}, {NEW_RATINGS},
everything AS (
    SELECT user_id, item_id, rating FROM train
    UNION ALL SELECT user_id, item_id, rating FROM new_ratings),
{model("fit", ITEM_USER, "[3]", "everything")}
SELECT * EXCLUDE (lam) FROM {listing("fit")}"""

RETRAIN_AND_PROMOTE_MODEL = f"""
WITH RECURSIVE {SPLIT_CTES}, {NEW_RATINGS},
events AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS own_week
    FROM new_ratings),
weeks AS (
    SELECT own_week AS week, count(*) AS n_scored, row_number() OVER (ORDER BY own_week) AS turn
    FROM events GROUP BY own_week),
known AS (
    SELECT week, user_id, item_id, rating FROM weeks, train
    UNION ALL SELECT week, user_id, item_id, rating FROM weeks JOIN events ON own_week < week),
grid AS (
    SELECT week, count(*) AS n_train, avg(rating) AS mu, unnest({LAMBDA_GRID_SQL})::DOUBLE AS lam
    FROM known GROUP BY week),
items AS (
    SELECT week, lam, mu, item_id, fsum(rating - mu) / (count(*) + lam) AS b1
    FROM known JOIN grid USING (week) GROUP BY week, lam, mu, item_id),
users AS (
    SELECT week, lam, user_id, fsum(rating - mu - b1) / (count(*) + lam) AS b2
    FROM known JOIN items USING (week, item_id) GROUP BY week, lam, user_id),
curves AS (
    SELECT week, lam, {rmse("mu + b1 + b2")} AS rmse
    FROM test JOIN items USING (item_id) JOIN users USING (week, lam, user_id) GROUP BY week, lam),
candidates AS (
    SELECT grid.* FROM grid LEFT JOIN curves USING (week, lam)
    QUALIFY row_number() OVER (PARTITION BY week ORDER BY round(rmse, 12) NULLS LAST, lam) = 1),
trials AS MATERIALIZED (
    SELECT week AS fitted, own_week, {rmse("c.mu + coalesce(b1, 0) + coalesce(b2, 0)")} AS rmse
    FROM (FROM candidates, events) c
    LEFT JOIN items USING (week, lam, item_id) LEFT JOIN users USING (week, lam, user_id)
    GROUP BY week, own_week),
decisions(turn, week, candidate_rmse, live_week, live_rmse, promoted) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::DOUBLE, NULL::DATE, NULL::DOUBLE, false
    UNION ALL
    SELECT w.turn, w.week, own.rmse, live.fitted, live.rmse,
        own.rmse IS NOT NULL AND coalesce(own.rmse < live.rmse - 1e-12, true)
    FROM decisions d JOIN weeks w ON w.turn = d.turn + 1
    LEFT JOIN trials own ON own.own_week = w.week AND own.fitted = w.week
    LEFT JOIN trials live
        ON live.own_week = w.week AND live.fitted = if(d.promoted, d.week, d.live_week))
SELECT week AS week_start, coalesce(n_train, 0) AS n_train, n_scored, lam, candidate_rmse,
    live_week, live_rmse, promoted
FROM weeks JOIN decisions USING (week) LEFT JOIN candidates USING (week)"""

_PRECEDING_WINDOW = "ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_TRAINING_TABLE = f"""
WITH examples AS (
    SELECT NULL::BIGINT AS event_id, user_id, item_id, rating, ts * 1000000 AS micros
    FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT DISTINCT event_id, user_id, item_id, rating, epoch_us(received_at)
    FROM rating_events WHERE kind = 'rate' AND rating IS NOT NULL),
by_item AS (
    SELECT *, avg(rating) OVER everything AS mu, count(*) OVER item AS item_n,
        sum(rating) OVER item AS item_total
    FROM examples
    WINDOW everything AS ({_PRECEDING_WINDOW}), item AS (PARTITION BY item_id {_PRECEDING_WINDOW})),
effects AS (
    SELECT *, coalesce((item_total - item_n * mu) / (item_n + 3), 0) AS item_effect FROM by_item),
edits AS (
    SELECT item_id, epoch_us(changed_at) AS since, if(kind = 'upsert', genres, NULL) AS new_genres
    FROM movie_changes WHERE kind IN ('upsert', 'delete')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY item_id, changed_at))
SELECT event_id, user_id, effects.item_id, rating, make_timestamp(micros) AS known_at,
    if(since IS NULL, genres, new_genres) AS genres, mu, item_n, item_effect,
    count(*) OVER own AS user_n,
    coalesce(sum(rating - mu - item_effect) OVER own, 0) / (count(*) OVER own + 3) AS user_effect
FROM effects
ASOF LEFT JOIN edits ON edits.item_id = effects.item_id AND micros > since
LEFT JOIN movies ON movies.item_id = effects.item_id
WINDOW own AS (PARTITION BY user_id {_PRECEDING_WINDOW})"""
