"""Sessionization of each user's streamed ratings by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.times import SECONDS_PER_DAY
from reelfit.operators.lookup import Lookup
from reelfit.operators.merging import MergedTable, apply_atomically
from reelfit.operators.sums import add_up, stack
from reelfit.sources.scratch import checkpoint
from reelfit.sources.store import Batch
from reelfit.streaming.base import StreamingJob, timed, with_day

_CELL_KEYS = ("user_id", "slot", "item_id", "day")
_SESSION_KEYS = ("user_id", "first_ts", "last_ts", "day")


class RatingSessions(StreamingJob):
    """Computes each user's sessions: user_id, first_ts, last_ts, n, n_items and mean_rating.

    Ratings are pre-aggregated into *cells*: totals per user, item and time slot. A slot is as long
    as the inactivity gap, so it never spans two sessions, and sessionization needs at most one row
    per user and slot. This avoids skew from a shared account whose session never ends.

    Sessions are also stored. Each batch retracts only those within one gap of its ratings and
    recomputes them from the stored and new cells, so a late event can merge two sessions. Both
    tables are partitioned by day, and partitions before the affected sessions are pruned.
    """

    partition_by = ("day",)
    gap_seconds = 1800

    @property
    def _sessions(self) -> MergedTable:
        return MergedTable(self.store, "sessions", _SESSION_KEYS, _apply_retractions)

    def transform(self, events: DataFrame) -> DataFrame:
        ratings = self.new_ratings(timed(events), "user_id", "item_id", "ts")
        slotted = with_day(ratings, "ts").withColumn(
            "slot", F.expr(f"ts DIV {self.gap_seconds}")
        )
        metric_exprs = ("ts AS first_ts", "ts AS last_ts", "1L AS n", "rating AS total")
        return slotted.selectExpr(*_CELL_KEYS, *metric_exprs)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        cells = new_cells = checkpoint(_aggregate_totals(rows, _CELL_KEYS))
        retractions = []
        if self.store.has("sessions"):
            affected_sessions = checkpoint(
                self._stored_near("sessions", new_cells, self.gap_seconds)
            )
            negated_exprs = (f"-{name} AS {name}" for name in ("n", "n_items", "total"))
            retractions.append(
                affected_sessions.selectExpr(*_SESSION_KEYS, *negated_exprs)
            )
            cells = checkpoint(
                stack(new_cells, self._stored_near("cells", affected_sessions, 0))
            )
        changes = {
            MergedTable(self.store, "cells", _CELL_KEYS, _aggregate_totals): new_cells,
            self._sessions: stack(self._stitch(cells), *retractions),
        }
        apply_atomically(changes, batch)

    def result(self) -> DataFrame:
        return self._sessions.read().selectExpr(
            "user_id", "first_ts", "last_ts", "n", "n_items", "total / n AS mean_rating"
        )

    def _stored_near(
        self, table: str, rows: DataFrame, margin_seconds: int
    ) -> DataFrame:
        """Read stored rows within `margin_seconds` of each user's time range in `rows`."""
        time_ranges = rows.groupBy("user_id").agg(
            (F.min("first_ts") - margin_seconds).alias("start"),
            (F.max("last_ts") + margin_seconds).alias("end"),
        )
        users = Lookup.build(
            time_ranges, "user_id", first_day=f"floor(min(start) / {SECONDS_PER_DAY})"
        )
        stored = self.store.read(table).filter(
            F.col("day") >= F.lit(users.totals["first_day"])
        )
        overlapping = users.join(stored, "inner").filter(
            "last_ts >= start AND first_ts <= end"
        )
        return overlapping.drop("start", "end")

    def _stitch(self, cells: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot")
        is_same_session = (
            F.col("first_ts") - F.lag("last_ts").over(user_window) <= self.gap_seconds
        )
        slot_sessions = (
            _aggregate_totals(cells, ["user_id", "slot"])
            .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
            .select(
                "user_id", "slot", F.sum("opens").over(user_window).alias("session")
            )
        )
        session_cells = Lookup.build(slot_sessions, "user_id", "slot").join(cells)
        item_totals = _aggregate_totals(
            session_cells, ["user_id", "session", "item_id"]
        )
        sessions = _aggregate_totals(
            item_totals, ["user_id", "session"], F.count("*").alias("n_items")
        )
        return with_day(sessions.drop("session"), "last_ts")


def _aggregate_totals(
    rows: DataFrame, keys: Sequence[str], *further: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        *further,
    )


def _apply_retractions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum rows by key and drop sessions cancelled by a retraction (a row with negated totals)."""
    return add_up(rows, keys).filter("n != 0")
