"""Merge change logs (CDC) into the stored current ratings and movie catalogue.

Each row stores the timestamp and id of its latest change, and deletes are kept as tombstones, so
late, out-of-order and duplicate changes converge to the same state. The initial load is immutable:
repeating it is a no-op, or raises `ChangedInputError` if the rows differ.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.merging import (
    MergedTable,
    apply_atomically,
    current_ratings_table,
    keep_max_by,
    filter_rating_changes,
)
from reelfit.sources.origins import (
    compute_input_fingerprint,
    require_matching_fingerprint,
)
from reelfit.sources.store import Batch, Store
from reelfit.sources.tables import RATING_COLUMNS, filter_rated

_INITIAL_LOAD_BATCH = Batch("first load")


class CurrentRatings:
    """The current rating for each user and movie, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = current_ratings_table(Store(spark, path))

    def load(self, history: DataFrame) -> None:
        """Load the rating history, unless it is already loaded."""
        initial_df = filter_rated(history).selectExpr(
            *RATING_COLUMNS, "bigint(NULL) AS event_id"
        )
        _ensure_initial_load(self._table, initial_df)

    def apply(self, events: DataFrame) -> None:
        """Apply a batch of events as rating inserts, updates and deletes."""
        self._table.apply(filter_rating_changes(events))

    def read(self) -> DataFrame:
        """Return the current ratings with an `origin` column: 'history' or 'event'."""
        origin = "if(event_id IS NULL, 'history', 'event') AS origin"
        return filter_rated(self._table.read()).selectExpr(*RATING_COLUMNS, origin)


class Catalogue:
    """The movie table, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        keep_latest = keep_max_by("changed_at", "change_id")
        self._table = MergedTable(
            Store(spark, path), "movies", ["item_id"], keep_latest
        )

    def load(self, movies: DataFrame) -> None:
        """Load the initial catalogue, unless it is already loaded."""
        null_change_columns = (
            "bigint(NULL) AS change_id",
            "CAST(NULL AS timestamp) AS changed_at",
        )
        initial_df = movies.selectExpr(
            "item_id", "title", "genres", "'upsert' AS kind", *null_change_columns
        )
        _ensure_initial_load(self._table, initial_df)

    def apply(self, changes: DataFrame) -> None:
        """Apply the upserts and deletes in a change log, ignoring other change types."""
        supported_changes = changes.filter(F.col("kind").isin("upsert", "delete"))
        self._table.apply(
            supported_changes.select(
                "item_id", "title", "genres", "kind", "change_id", "changed_at"
            )
        )

    def read(self) -> DataFrame:
        """Return the current movies."""
        return (
            self._table.read()
            .filter("kind = 'upsert'")
            .select("item_id", "title", "genres")
        )


def compare_catalogues(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add a `status` column to `current`: 'inserted', 'updated' or 'unchanged' since `previous`."""
    before = previous.select("item_id", F.struct("title", "genres").alias("before"))
    status = (
        F.when(F.col("before").isNull(), "inserted")
        .when(
            F.expr("title <=> before.title AND genres <=> before.genres"), "unchanged"
        )
        .otherwise("updated")
    )
    return current.join(before, "item_id", "left").select(
        *current.columns, status.alias("status")
    )


def _ensure_initial_load(table: MergedTable, initial_df: DataFrame) -> None:
    apply_atomically(
        {table: initial_df},
        _INITIAL_LOAD_BATCH,
        fingerprint := compute_input_fingerprint(initial_df),
    )
    require_matching_fingerprint(table.store, fingerprint, "another first load")
