"""Weekly model promotion: retune and refit the winning model, and promote it only if it is better.

Each week's model is saved under `candidates/<week>` in the output directory. The directory itself
holds the live model, readable with `serving.load_model`, and the `decisions` table. A decision and
the model it promotes are committed atomically, so an interrupted run cannot leave them inconsistent
or evaluate a week twice. The commit also records checksums of the input processed so far, which
later runs validate before resuming.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.times import utc_date
from reelfit.jobs.serving import load_model, build_model_commit, save_model
from reelfit.models.effects import ITEM, USER, EffectModel
from reelfit.models.scoring import TIE_TOLERANCE, rmse
from reelfit.models.tuning import tune
from reelfit.operators.buckets import UserBuckets, bucket_by_user
from reelfit.operators.merging import IS_RATING
from reelfit.operators.sums import checksum_exprs, stack, sum_by_key
from reelfit.sources.origins import (
    compute_input_fingerprint,
    require_matching_fingerprint,
)
from reelfit.sources.scratch import stage
from reelfit.sources.store import Batch, Store
from reelfit.sources.tables import filter_rated

DECISIONS_SCHEMA = (
    "week_start date, n_train bigint, n_scored bigint, lam double, candidate_rmse double, "
    "live_week date, live_rmse double, promoted boolean"
)

_RATING_COLUMNS = ("user_id", "item_id", "rating")


def run_weekly_promotion(
    history: DataFrame,
    test: DataFrame,
    events: DataFrame,
    output_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Evaluate a candidate for each unprocessed week of `events` and return all decisions.

    Events are grouped by `received_at` into weeks starting on Monday (UTC). Each candidate is
    fitted on `history` and the previous weeks' rating events, with its shrinkage tuned on `test`.
    It is promoted if there is no live model yet, or if its RMSE on that week's events is strictly
    lower than the live model's. Weeks still incomplete at the start of the UTC day `as_of` are
    deferred to a later run.

    Decisions are immutable. If the history, the test ratings or the events up to the last processed
    week have changed, this raises `ChangedInputError` without modifying the output.
    """
    spark = history.sparkSession
    store = Store(history.sparkSession, output_dir)
    week_start = F.trunc(utc_date(F.unix_seconds("received_at")), "week").alias("week")
    rating_events = events.filter(IS_RATING).select(
        "event_id", *_RATING_COLUMNS, week_start
    )
    deduped_events = stage(rating_events.distinct().drop("event_id"))
    history, test = (
        filter_rated(df).select(*_RATING_COLUMNS) for df in (history, test)
    )
    checksum_rows = sum_by_key(
        deduped_events, ["week"], checksum_exprs(deduped_events.columns)
    ).collect()
    checksums = {week: sums for week, *sums in sorted(checksum_rows)}
    fingerprint = compute_input_fingerprint(history, test)

    processed_weeks = [
        week for week in checksums if store.has_applied(_get_week_batch(week))
    ]
    if not store.is_empty():
        require_matching_fingerprint(
            store, fingerprint, "another history or other test ratings"
        )
        require_matching_fingerprint(
            store,
            _combine_event_checksums(processed_weeks, checksums),
            "other events in the decided weeks",
        )
    pending_weeks = list(checksums)[len(processed_weeks) :]
    due_weeks = [
        week
        for week in pending_weeks
        if as_of is None or week + timedelta(weeks=1) <= as_of
    ]
    if due_weeks:
        buckets, ratings = bucket_by_user(
            stack(history, deduped_events, test.selectExpr("*", "true is_test"))
        )
    for week in due_weeks:
        candidate = _train_candidate(buckets, ratings, week)
        processed_weeks.append(week)
        input_metadata = fingerprint | _combine_event_checksums(
            processed_weeks, checksums
        )
        _evaluate_and_promote(
            output_dir,
            week,
            candidate,
            deduped_events.filter(F.col("week") == week),
            input_metadata,
        )
    return (
        spark.createDataFrame([], DECISIONS_SCHEMA)
        if store.is_empty()
        else store.read("decisions")
    )


def _train_candidate(
    buckets: UserBuckets, ratings: DataFrame, week: date
) -> EffectModel:
    """Tune and fit a model on the history (rows with a null `week`) and all earlier weeks."""
    train = ratings.filter(
        F.isnull("is_test") & (F.isnull("week") | (F.col("week") < week))
    )
    tuned_model = tune(train, ratings.filter("is_test"), buckets=buckets).model
    # The grid search does not materialize user effects, so fit them for the selected shrinkage.
    return tuned_model.only(ITEM).extend(train, USER)


def _combine_event_checksums(
    weeks: Iterable[date], checksums: Mapping[date, Sequence[int]]
) -> dict[str, Any]:
    return {
        "events": [
            sum(values) for values in zip(*map(checksums.get, weeks), strict=True)
        ]
    }


def _evaluate_and_promote(
    output_dir: str,
    week: date,
    candidate: EffectModel,
    ratings: DataFrame,
    input_metadata: Mapping[str, Any],
) -> None:
    spark = ratings.sparkSession
    store = Store(ratings.sparkSession, output_dir)
    lam = candidate_rmse = live_week = live_rmse = None
    if candidate.n_rows:
        save_model(candidate, f"{output_dir}/candidates/{week}")
        lam = candidate.lam
        candidate_rmse = _compute_rmse(candidate, ratings)
    if live_week_iso := store.details().get("live_week"):
        live_week = date.fromisoformat(live_week_iso)
        live_rmse = _compute_rmse(load_model(spark, output_dir), ratings)
    promoted = candidate_rmse is not None and (
        live_week is None or candidate_rmse < live_rmse - TIE_TOLERANCE
    )

    tables, metadata = {}, {}
    if promoted:
        tables, metadata = build_model_commit(candidate)
        metadata["live_week"] = week.isoformat()
    row_counts = candidate.n_rows, ratings.count()
    decision = (week, *row_counts, lam, candidate_rmse, live_week, live_rmse, promoted)
    decisions = {
        "decisions": spark.createDataFrame([decision], DECISIONS_SCHEMA).repartition(1)
    }
    store.commit(
        replace=tables,
        append=decisions,
        batch=_get_week_batch(week),
        details=metadata | input_metadata,
    )


def _compute_rmse(model: EffectModel, ratings: DataFrame) -> float:
    return model.for_keys_of(ratings).predict(ratings).agg(rmse("pred")).first()[0]


def _get_week_batch(week: date) -> Batch:
    return Batch("weeks", week.toordinal())
