"""Incrementally update a published item and user model so that it matches a full refit.

New ratings shift the global mean and therefore every effect. However, an item's effect is
`a - mean * b`, with a = total / (n + lam) and b = n / (n + lam), and a and b change only for items
in the batch. The user table stores the sums of a and b over each user's ratings. A batch finds the
affected users in the user-item `links` table and writes only the deltas to those sums. Effects are
computed from the sums at read time.

Links are partitioned by item hash bucket and event ids by received date, so a batch reads only the
partitions it touches. `serving.load_model` can read the model after any batch.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import sql_double
from reelfit.functions.times import utc_date
from reelfit.jobs.serving import get_effect_table, build_model_metadata
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    USER,
    aggregate_ratings,
    shrunk_mean,
)
from reelfit.operators.lookup import Lookup
from reelfit.operators.merging import (
    IS_RATING,
    MergedTable,
    apply_atomically,
    split_by_arrival_time,
)
from reelfit.operators.sums import add_up, checksum, collect_aggregates, stack
from reelfit.session import get_rows_per_slice
from reelfit.sources.origins import (
    compute_input_fingerprint,
    require_matching_fingerprint,
)
from reelfit.sources.scratch import stage
from reelfit.sources.store import FileFormat, Store

_PARTITIONED_PARQUET = FileFormat("parquet", partition_by=("bucket", "received_on"))
_MAX_BUCKETS = 4096

_RATING_COLUMNS = ("user_id", "item_id", "rating")
_EVENT_COLUMNS = ("event_id", *_RATING_COLUMNS, "received_on")


def catch_up(
    history: DataFrame, events: DataFrame, model_dir: str, lam: float = DEFAULT_LAM
) -> None:
    """Update the model in `model_dir` to match a full fit on the rated `history` and all `events`.

    Ratings are append-only. Raises `ChangedInputError` if the model was initialized from a
    different history, or if previously ingested events are now missing or modified.
    """
    initialize_model(history, model_dir, lam)
    store = Store(events.sparkSession, model_dir, _PARTITIONED_PARQUET)
    if any(store.details()["events"]):
        replayed_events = _select_rating_events(events).join(
            store.read("event_ids"), "event_id", "left_semi"
        )
        require_matching_fingerprint(
            store,
            {"events": checksum(replayed_events.distinct())},
            "events that the feed lacks",
        )
    for batch in split_by_arrival_time(events):
        refresh_model(batch, model_dir)


def initialize_model(
    history: DataFrame,
    model_dir: str,
    lam: float = DEFAULT_LAM,
    n_buckets: int | None = None,
) -> None:
    """Fit a model on the rated `history` and save it, unless it already exists in `model_dir`.

    Raises `ChangedInputError` if the existing model used a different history or shrinkage. The
    default is one item bucket per `get_rows_per_slice` history rows, up to `_MAX_BUCKETS`.
    """
    store = Store(history.sparkSession, model_dir, _PARTITIONED_PARQUET)
    fingerprint = compute_input_fingerprint(history.select(*_RATING_COLUMNS), lam=lam)
    if store.is_empty():
        ((n_rows, *_),) = fingerprint["inputs"]
        n_buckets = n_buckets or min(
            n_rows // get_rows_per_slice(store.spark) + 1, _MAX_BUCKETS
        )
        history_events = history.selectExpr(
            "*", "bigint(NULL) AS event_id", "date(NULL) AS received_on"
        )
        initial_state = {
            "n_rows": 0,
            "total": 0.0,
            "events": checksum(history_events.limit(0)),
        }
        _apply_increment(
            store,
            history_events,
            fingerprint | initial_state | {"n_buckets": n_buckets},
        )
    require_matching_fingerprint(store, fingerprint, "another history or shrinkage")


def refresh_model(events: DataFrame, model_dir: str) -> None:
    """Add each rating event to the model as a training row, skipping already ingested events."""
    store = Store(events.sparkSession, model_dir, _PARTITIONED_PARQUET)
    rating_events = _select_rating_events(events)
    (received_dates,) = collect_aggregates(rating_events, "collect_set(received_on)")
    seen_ids = store.read("event_ids").filter(F.col("received_on").isin(received_dates))
    new_events = stage(
        rating_events.dropDuplicates(["event_id"]).join(
            seen_ids, "event_id", "left_anti"
        )
    )
    checksum_pairs = zip(store.details()["events"], checksum(new_events), strict=True)
    _apply_increment(
        store, new_events, store.details() | {"events": list(map(sum, checksum_pairs))}
    )


def _select_rating_events(events: DataFrame) -> DataFrame:
    received_date = utc_date(F.unix_seconds("received_at"))
    return (
        events.filter(IS_RATING)
        .withColumn("received_on", received_date)
        .select(*_EVENT_COLUMNS)
    )


def _apply_increment(
    store: Store, rows: DataFrame, base_metadata: Mapping[str, Any]
) -> None:
    lam = base_metadata["lam"]
    bucket_expr = f"int(pmod(xxhash64(item_id), {base_metadata['n_buckets']}))"
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in ("n", "total")}
    item_totals = aggregate_ratings(rows, "item_id")
    item_deltas = Lookup.build(
        item_totals, "item_id", **sum_exprs, buckets=f"collect_set({bucket_expr})"
    )
    if not item_deltas.n_rows and not store.is_empty():
        return
    n_rows = base_metadata["n_rows"] + item_deltas.totals["n"]
    total = base_metadata["total"] + item_deltas.totals["total"]
    mu = total / n_rows if n_rows else None
    formulas = {
        ITEM: shrunk_mean(f"total - n * {sql_double(mu)}", "n", lam),
        USER: shrunk_mean(f"total - a - (n - b) * {sql_double(mu)}", "n", lam),
    }
    links = MergedTable(
        store, "links", ("user_id", "item_id", "bucket"), _sum_by_bucket
    )
    changes = {
        get_effect_table(store, ITEM): item_deltas.table,
        get_effect_table(store, USER): _compute_user_deltas(
            store, rows, item_deltas, lam
        ),
        links: rows.selectExpr(
            "user_id", "item_id", f"{bucket_expr} AS bucket", "1L AS n"
        ),
        MergedTable(store, "event_ids"): rows.select(
            "event_id", "received_on"
        ).dropna(),
    }
    metadata = {
        **base_metadata,
        **build_model_metadata(formulas, mu, lam, n_rows),
        "total": total,
    }
    apply_atomically(changes, details=metadata)


def _compute_user_deltas(
    store: Store, rows: DataFrame, item_deltas: Lookup, lam: float
) -> DataFrame:
    """Compute user deltas for `n`, `total`, `a` and `b` from the new rows and their item deltas."""
    a = shrunk_mean("total", "n", lam)
    b = shrunk_mean("n", "n", lam)
    item_totals, corrections = item_deltas, []
    if not store.is_empty():
        stored_totals = item_deltas.select().join(
            store.read("item_effects"), "left_semi"
        )
        combined = stack(
            item_deltas.table,
            stored_totals.selectExpr("*", "n AS old_n", "total AS old_total"),
        )
        item_totals = Lookup.build(add_up(combined, ITEM.keys), "item_id")
        old_a = shrunk_mean("old_total", "old_n", lam)
        old_b = shrunk_mean("old_n", "old_n", lam)
        links = store.read("links").filter(
            F.col("bucket").isin(item_deltas.totals["buckets"])
        )
        link_deltas = item_totals.select(
            f"{a} - {old_a} AS a", f"{b} - {old_b} AS b"
        ).join(links, "inner")
        corrections.append(
            link_deltas.selectExpr(
                "user_id", "0L AS n", "0D AS total", "n * a AS a", "n * b AS b"
            )
        )
    enriched = item_totals.with_head("n").select(f"{a} AS a", f"{b} AS b").join(rows)
    new_rating_deltas = enriched.selectExpr(
        "user_id", "1L AS n", "rating AS total", "a", "b"
    )
    return stack(new_rating_deltas, *corrections)


def _sum_by_bucket(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum by key, then rebalance to avoid small files and split skewed buckets across writers."""
    return add_up(rows, keys).hint("rebalance", "bucket")
