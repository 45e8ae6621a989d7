"""Shared SQL fragments for the DuckDB reference queries used in tests.

The reference queries implement each definition literally, with a full refit per setting, and are
not optimized for performance. They share no code with the Spark implementation.
"""

from collections.abc import Sequence

LAMBDA_GRID_SQL = "list_transform(range(41), lambda step: step / 4)"

PCT_VS_TARGET = "100 * (rmse - 0.8649) / 0.8649 AS pct_vs_target"


def nearest_new_year(ts: str) -> str:
    """Return SQL that rounds epoch seconds to the nearest 1 January, with ties rounding up."""
    year_start = f"date_trunc('year', make_timestamp({ts} * 1000000))::TIMESTAMP"
    next_year = f"({year_start} + INTERVAL 1 YEAR)"
    return f"""CASE WHEN {ts} NOT BETWEEN 0 AND 4102444799 THEN NULL
        WHEN epoch({next_year}) - {ts} <= {ts} - epoch({year_start}) THEN {next_year} ELSE {year_start} END"""


def genre_list(genres: str) -> str:
    """Return SQL that splits a pipe-delimited genre string into distinct, non-empty names."""
    return f"list_filter(list_distinct(string_split({genres}, '|')), lambda name: name <> '')"


def rmse(prediction: str = "pred") -> str:
    """Return SQL for the root mean squared error of a prediction expression."""
    return f"sqrt(avg((rating - ({prediction})) ^ 2))"


def _rated_rows_sql(table: str) -> str:
    return rf"""
    SELECT r.*, m.genres, year({nearest_new_year("ts")}) AS rating_year,
        regexp_extract(coalesce(m.title, ''), '\(([0-9]{{4}})\)$', 1) AS release_year,
        year(make_timestamp(ts * 1000000)) - try_cast(release_year AS INT) AS years_since,
        if(years_since >= 0, years_since, NULL) AS age,
        coalesce(dayofweek(make_timestamp(ts * 1000000)) + 1, 0) AS weekday
    FROM {table} r LEFT JOIN movies m USING (item_id) WHERE rating IS NOT NULL"""


# Rows with a non-null rating in each split, enriched with every key a model can group by.
SPLIT_CTES = f"""
train AS ({_rated_rows_sql("ratings")}),
test AS ({_rated_rows_sql("test_ratings")}),
validation AS ({_rated_rows_sql("validation_ratings")}),
dev AS (FROM train UNION ALL FROM test)"""

# Deduplicated `rate` events with a non-null rating.
NEW_RATINGS = """
new_ratings AS (
    SELECT DISTINCT *, make_timestamp(ts * 1000000)::DATE AS rated_on
    FROM rating_events WHERE kind = 'rate' AND rating IS NOT NULL)"""

# Every raw rating line with its parse status and parsed numeric fields.
PARSED_LINES = r"""
cut AS (
    SELECT *, list_transform(string_split(raw_line, '::'), lambda piece: trim(piece, ' ')) AS p
    FROM rating_lines),
judged AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(p) <> 4 THEN 'field_count'
        WHEN regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?') AND list_bool_and(list_transform(
            [p[1], p[2], p[4]],
            lambda x: regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))
        THEN 'ok' ELSE 'bad_number' END AS status
    FROM cut),
parsed AS (
    SELECT line_id, file_name, status, good[1]::BIGINT AS user_id, good[2]::BIGINT AS item_id,
        good[3]::DOUBLE AS rating, good[4]::BIGINT AS ts
    FROM (SELECT *, CASE WHEN status = 'ok' THEN p END AS good FROM judged))"""


def model(
    name: str,
    keys: Sequence[str],
    lams: str,
    train: str = "train",
    held_out: str = "test",
    mean_of: str | None = None,
) -> str:
    """Build CTEs that fit one effect per key in `keys`, in order, for each lambda in `lams`.

    * `<name>_<key>` contains lam, the key, n and effect.
    * `<name>_left_<i>` contains the training rows with the `residual` after i effects.
    * `<name>` contains the held-out rows with lam, mu, effects b1, b2, ..., counts n1, n2, ...,
      `pred` (null for unseen keys) and `pred0` (which treats their effects as 0).
    * `<name>_curve` contains lam, n_rows, n_scored, rmse and is_best.
    """
    ctes = [
        f"""{name}_grid AS (
            SELECT unnest({lams})::DOUBLE AS lam,
                (SELECT avg(rating) FROM {mean_of or train}) AS mu)""",
        f"{name}_left_0 AS (SELECT *, rating - mu AS residual FROM {train}, {name}_grid)",
    ]
    joins, columns = [], []
    for i, key in enumerate(keys, start=1):
        join = f"""LEFT JOIN {name}_{key} e{i}
            ON e{i}.lam = r.lam AND e{i}.{key} IS NOT DISTINCT FROM r.{key}"""
        ctes.append(f"""{name}_{key} AS (
            SELECT lam, mu, {key}, count(*) AS n, fsum(residual) / (count(*) + lam) AS effect
            FROM {name}_left_{i - 1} GROUP BY lam, mu, {key})""")
        ctes.append(f"""{name}_left_{i} AS (
            SELECT r.* REPLACE (residual - effect AS residual)
            FROM {name}_left_{i - 1} r {join})""")
        joins.append(join)
        columns.append(f"e{i}.effect AS b{i}, e{i}.n AS n{i}")
    effects = [f"b{i + 1}" for i in range(len(keys))]
    ctes.append(f"""{name} AS (
        SELECT r.*, {", ".join(columns)}, r.mu + {" + ".join(effects)} AS pred,
            r.mu + {" + ".join(f"coalesce({effect}, 0)" for effect in effects)} AS pred0
        FROM (FROM {held_out}, {name}_grid) r {" ".join(joins)})""")
    ctes.append(f"""{name}_curve AS (
        SELECT *, row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, lam) = 1 AS is_best
        FROM (
            SELECT lam, count(rating) AS n_rows, count(pred) AS n_scored, {rmse()} AS rmse
            FROM {name}_grid LEFT JOIN {name} USING (lam) GROUP BY lam))""")
    return ",\n".join(ctes)


def best_lam(name: str) -> str:
    """Return a model's best lambda as a one-element SQL list, usable as `lams` in `model`."""
    return f"[(SELECT lam FROM {name}_curve WHERE is_best)]"


def listing(name: str) -> str:
    """Return a subquery that unions the item and user effects of a `model`."""
    return f"""(
        SELECT 'item' AS term, item_id AS key_id, n, effect, mu, lam FROM {name}_item_id
        UNION ALL SELECT 'user', user_id, n, effect, mu, lam FROM {name}_user_id)"""


ITEM = ("item_id",)
ITEM_USER = (*ITEM, "user_id")
ITEM_USER_GENRES = (*ITEM_USER, "genres")
ITEM_USER_YEAR = (*ITEM_USER, "rating_year")

# The split CTEs plus a model named `base` with item and user effects at lambda = 3.
BASELINE_CTES = f"{SPLIT_CTES}, {model('base', ITEM_USER, '[3]')}"
