"""Incrementally updated merge-on-read tables and their conflict resolution rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import top_per_group
from reelfit.operators.sums import collect_aggregates, stack
from reelfit.sources.store import Batch, Store

MergeFn = Callable[[DataFrame, Sequence[str]], DataFrame]

# SQL predicate for events that set a rating.
IS_RATING = "kind = 'rate' AND rating IS NOT NULL"


def keep_max_by(*order_cols: str) -> MergeFn:
    """Return a merge function that keeps each key's top row by `order_cols`; nulls rank lowest."""

    def merge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_per_group(df, keys, [F.desc(name) for name in order_cols], 1).drop(
            "place"
        )

    return merge


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A merge-on-read table with one row per key, or an append-only table if `merge` is None.

    Each batch writes only its own changes, which readers merge with the affected rows. Once there
    are `most_parts` parts, the next batch compacts the newest ones into its own. `merge` must be
    commutative and associative, so that batch boundaries and late data do not affect the result.
    """

    store: Store
    name: str
    keys: Sequence[str] = ()
    merge: MergeFn | None = None
    most_parts: int = 16

    def apply(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Commit `changes`, skipping them if `batch` has already been applied."""
        apply_atomically({self: changes}, batch)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        store = self.store.pinned()
        if self.merge is None or len(store.sizes(self.name)) < 2:
            return store.read(self.name)
        base, changes = (
            store.read(self.name, parts=parts) for parts in (slice(1), slice(1, None))
        )
        changed_keys = Lookup.of(changes.select(*self.keys), *self.keys)
        if not changed_keys.is_small:
            return self.merge(base.unionByName(changes), self.keys)
        merged = self.merge(
            changed_keys.join(base, "left_semi").unionByName(changes), self.keys
        )
        return changed_keys.join(base, "left_anti").unionByName(merged)

    def next_part(self, changes: DataFrame) -> tuple[DataFrame, int]:
        """Return the new part containing `changes` and the number of oldest parts to retain.

        Compaction retains a part while it is larger than all later parts combined, which limits
        write amplification.
        """
        n_retained = len(sizes := self.store.sizes(self.name))
        if n_retained >= self.most_parts:
            compactable = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            n_retained = next(compactable, n_retained - 1)
            changes = stack(
                changes, self.store.read(self.name, parts=slice(n_retained, None))
            )
        return (
            changes if self.merge is None else self.merge(changes, self.keys)
        ), n_retained


def apply_atomically(
    changes: Mapping[MergedTable, DataFrame],
    batch: Batch | None = None,
    details: Mapping[str, Any] | None = None,
) -> None:
    """Update several tables of one store in a single commit, unless `batch` was already applied."""
    (store,) = {table.store for table in changes}
    if batch is None or not store.has_applied(batch):
        parts, n_retained = {}, {}
        for table, df in changes.items():
            parts[table.name], n_retained[table.name] = table.next_part(df)
        store.commit(replace=parts, keep=n_retained, batch=batch, details=details)


def split_by_arrival_time(events: DataFrame, n_batches: int = 2) -> list[DataFrame]:
    """Split a backlog of events into batches that cover equal intervals of `received_at`."""
    min_ts, max_ts = collect_aggregates(
        events, "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    )
    if min_ts is None:
        return []
    interval = (max_ts - min_ts) // n_batches + 1
    predicate = (
        "received_at >= timestamp_micros({}) AND received_at < timestamp_micros({})"
    )
    return [
        events.filter(predicate.format(start, start + interval))
        for start in range(min_ts, max_ts + 1, interval)
    ]


def filter_rating_changes(events: DataFrame) -> DataFrame:
    """Return the events that set or retract a rating. Retractions have a null rating."""
    return events.filter(f"({IS_RATING}) OR kind = 'retract'").selectExpr(
        "user_id",
        "item_id",
        "event_id",
        "if(kind = 'rate', rating, NULL) AS rating",
        "ts",
    )


def current_ratings_table(store: Store) -> MergedTable:
    """Return the table that holds the latest change for each user-item pair.

    Changes are ordered by timestamp, then event ID (null for historical ratings), then rating.
    Retractions are kept as tombstones so that a late, older rating cannot restore the pair.
    """
    keep_latest = keep_max_by("ts", "event_id", "rating")
    return MergedTable(store, "current_ratings", ("user_id", "item_id"), keep_latest)
