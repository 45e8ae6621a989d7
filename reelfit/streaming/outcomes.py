"""Streaming join of scoring requests with subsequent ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.times import SECONDS_PER_DAY
from reelfit.operators.as_of import with_next_event
from reelfit.operators.lookup import Lookup
from reelfit.operators.merging import IS_RATING, MergedTable, apply_atomically
from reelfit.operators.sums import stack
from reelfit.sources.scratch import checkpoint
from reelfit.sources.store import Batch
from reelfit.streaming.base import StreamingJob, timed, with_day

_PAIR_KEYS = ("user_id", "item_id")
_REQUEST_COLUMNS = ("request_id", *_PAIR_KEYS, "ts", "day")
_RESPONSE_COLUMNS = (*_PAIR_KEYS, "ts", "event_id", "rating", "day")


class RequestOutcomes(StreamingJob):
    """Matches each request to its response: the user's next rating of the item within a day.

    Outputs request_id, user_id and item_id, plus event_id, rating and wait_seconds, which are null
    for unmatched requests.

    Spark's stream-stream outer join requires watermarks, which drop late events and delay unmatched
    requests. Instead, both sides are stored partitioned by day, and each batch reads only its own
    and adjacent days. A request is visible immediately and is updated if an earlier response arrives.
    """

    partition_by = ("day",)

    @property
    def _outcomes(self) -> MergedTable:
        return MergedTable(
            self.store, "outcomes", _REQUEST_COLUMNS, _keep_earliest_response
        )

    @property
    def _answers(self) -> MergedTable:
        return MergedTable(
            self.store, "answers", _RESPONSE_COLUMNS, lambda rows, _: rows.distinct()
        )

    def transform(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        responses = with_day(timed(events).filter(IS_RATING), "ts").select(
            *_RESPONSE_COLUMNS
        )
        return stack(with_day(requests, "ts").select(*_REQUEST_COLUMNS), responses)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        rows = checkpoint(rows)
        requests = rows.filter("request_id IS NOT NULL").select(*_REQUEST_COLUMNS)
        responses = new_responses = rows.filter("request_id IS NULL").select(
            *_RESPONSE_COLUMNS
        )
        if self.store.has("outcomes"):
            stored_requests, stored_responses = self._stored_near(rows)
            requests = requests.unionByName(stored_requests.select(*_REQUEST_COLUMNS))
            responses = responses.unionByName(stored_responses)
        outcomes = with_next_event(
            requests, responses.drop("day"), _PAIR_KEYS, SECONDS_PER_DAY, "answer"
        )
        apply_atomically(
            {self._answers: new_responses, self._outcomes: outcomes}, batch
        )

    def result(self) -> DataFrame:
        response_exprs = (
            "answer.event_id",
            "answer.rating",
            "answer.ts - ts AS wait_seconds",
        )
        return self._outcomes.read().selectExpr(
            "request_id", *_PAIR_KEYS, *response_exprs
        )

    def _stored_near(self, rows: DataFrame) -> list[DataFrame]:
        """Read stored requests and responses for the batch's user-item pairs, within a day of it."""
        batch_keys = rows.select(*_PAIR_KEYS, "day").dropna().distinct()
        pairs = Lookup.build(batch_keys, *_PAIR_KEYS, days="collect_set(day)")
        days = sorted(
            {day + offset for day in pairs.totals["days"] for offset in (-1, 0, 1)}
        )
        tables = map(self.store.read, ("outcomes", "answers"))
        return [
            pairs.select().join(df.filter(F.col("day").isin(days)), "left_semi")
            for df in tables
        ]


def _keep_earliest_response(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("answer").alias("answer"))
