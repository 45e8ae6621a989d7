"""Build a leakage-free training table with point-in-time features for each rating.

Effects fitted on all ratings leak future data, so a model trained on them scores better offline
than it will in production. Here each row's features use only the ratings known strictly before it,
so data that arrives later never changes them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfit.models.effects import DEFAULT_LAM, shrunk_mean
from reelfit.operators.enrich import build_movie_lookup
from reelfit.operators.merging import IS_RATING
from reelfit.operators.running import Timeline
from reelfit.operators.sums import stack
from reelfit.sources.scratch import stage
from reelfit.sources.store import FileFormat, Store
from reelfit.sources.tables import filter_rated

TRAINING_TABLE_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, known_at timestamp, "
    "genres string, mu double, item_n bigint, item_effect double, user_n bigint, user_effect double"
)

_RATING_COLUMNS = ("user_id", "item_id", "rating")

# The table is mostly timestamps and doubles, which Parquet's default codec compresses poorly.
_ZSTD_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})


def publish_training_table(features: DataFrame, folder: str) -> DataFrame:
    """Overwrite the `training` table in `folder` with the output of `point_in_time_features`."""
    store = Store(features.sparkSession, folder, _ZSTD_PARQUET)
    store.commit(
        replace={"training": features.to(StructType.fromDDL(TRAINING_TABLE_SCHEMA))}
    )
    return store.read("training", TRAINING_TABLE_SCHEMA)


def point_in_time_features(
    history: DataFrame,
    events: DataFrame,
    movies: DataFrame,
    movie_changes: DataFrame,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute point-in-time features for each timestamped rating in `history` and `events`.

    `known_at` is `ts` for a historical rating and `received_at` for an event. `mu` is the mean of
    all earlier ratings, or null if there are none. The item effect is the shrunk mean of the
    movie's earlier ratings, centered on that `mu`. The user effect is the shrunk mean of the
    residuals of the user's earlier ratings, each as of its own timestamp. `genres` comes from the
    latest edit before the row, falling back to `movies`.
    """
    # Union the edits with the ratings so that one pass over each movie's timeline handles both.
    combined = stack(
        _build_examples(history, events), _build_movie_edits(movie_changes)
    )
    timeline = Timeline.of(combined, "micros")
    stored = timeline.store(combined)
    count_expr = "int(rating IS NOT NULL)"
    sums = {"item_n": count_expr, "item_total": "rating"}
    maxima = {"last_edit": "edit"}
    # Roll the per-movie totals up into global totals, so the rows are aggregated only once.
    item_totals = stage(timeline.span_totals(stored, ["item_id"], sums, maxima))
    global_totals = timeline.span_totals(
        item_totals, [], {"n": "item_n", "total": "item_total"}
    )
    global_stats = timeline.with_past(
        stored, [], {"n": count_expr, "total": "rating"}, per_span=global_totals
    )
    with_mean = global_stats.selectExpr(*stored.columns, "try_divide(total, n) AS mu")

    item_stats = filter_rated(
        timeline.with_past(with_mean, ["item_id"], sums, maxima, per_span=item_totals)
    )
    genre_lookup = build_movie_lookup(movies, "genres")
    item_features = genre_lookup.join(item_stats, probe=stored).selectExpr(
        *with_mean.drop("edit").columns,
        "nvl2(last_edit, last_edit.genres, genres) AS genres",
        "item_n",
        f"{shrunk_mean('nvl(item_total - item_n * mu, 0)', 'greatest(item_n, 1)', lam)} AS item_effect",
    )
    if not genre_lookup.leaves_rows_in_place:
        item_features = timeline.store(item_features)

    sums = {"user_n": "1", "user_total": "rating - mu - item_effect"}
    user_stats = timeline.with_past(item_features, ["user_id"], sums)
    derived_columns = {
        "known_at": F.timestamp_micros("micros"),
        "user_effect": F.expr(shrunk_mean("user_total", "greatest(user_n, 1)", lam)),
    }
    return user_stats.withColumns(derived_columns).select(
        StructType.fromDDL(TRAINING_TABLE_SCHEMA).names
    )


def _build_examples(history: DataFrame, events: DataFrame) -> DataFrame:
    history_ratings = filter_rated(history).selectExpr(
        *_RATING_COLUMNS, "ts * 1000000 AS micros"
    )
    event_ratings = events.filter(IS_RATING).selectExpr(
        "event_id", *_RATING_COLUMNS, "unix_micros(received_at) AS micros"
    )
    return stack(stage(event_ratings.distinct()), history_ratings).filter(
        "micros IS NOT NULL"
    )


def _build_movie_edits(changes: DataFrame) -> DataFrame:
    """Convert each movie change to an `edit` struct whose maximum is the latest change."""
    timestamped = changes.withColumn("micros", F.unix_micros("changed_at"))
    edit_expr = (
        "struct(micros, change_id, if(kind = 'upsert', genres, NULL) AS genres) AS edit"
    )
    return timestamped.filter("kind IN ('upsert', 'delete')").selectExpr(
        "item_id", "micros", edit_expr
    )
