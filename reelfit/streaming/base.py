"""Base classes for streaming jobs: checkpointing, exactly-once batches and event deduplication."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelfit.functions.times import SECONDS_PER_DAY, utc_date
from reelfit.operators.merging import IS_RATING, MergedTable, keep_max_by
from reelfit.operators.sums import add_up
from reelfit.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_settings,
)
from reelfit.sources.store import Batch, FileFormat, Store

_log = logging.getLogger(__name__)

# Defaults that the session can override. State grows with the stream, so it is stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that stores its checkpoint and tables under `folder` and resumes on restart.

    Each batch ID is committed together with the batch's rows, so a batch that Spark replays after a
    restart is not counted twice, and `result` is readable after every batch.

    By default events are processed however late they arrive, so every event ID stays in state. A
    `horizon` such as '30 days' bounds that state with a watermark on `received_at`. Results are
    unaffected as long as the input is never that far out of `received_at` order. Rows dropped by
    the watermark are logged, and counted per batch in `too_late`.
    """

    output_mode = "append"

    # Partition columns for the job's tables.
    partition_by: tuple[str, ...] = ()

    # Enable to pre-deduplicate sources with heavily duplicated events. Costs a Python round trip.
    thins_copies = False

    def __init__(self, spark: SparkSession, folder: str, horizon: str | None = None):
        self.spark = spark
        self.folder = folder
        self.horizon = horizon
        self.too_late: dict[int, int] = {}
        file_format = FileFormat("parquet", partition_by=self.partition_by)
        self.store = Store(spark, f"{folder}/tables", file_format)
        self._query: StreamingQuery | None = None

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: Batch) -> None:
        """Commit one micro-batch of `transform` output to the store, together with `batch`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Without a `trigger`, process all available input and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._apply_once)
        )
        with temporary_settings(self.spark, _get_state_store_settings(self.spark)):
            self._query = writer.start()
        return self._query

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        self._report_late_rows()
        if self.store.is_empty():
            empty_df = self.spark.createDataFrame([], self.transform(*streams).schema)
            self.apply(empty_df, Batch("no input"))
        return self.result()

    def first_seen(self, df: DataFrame, *keys: str) -> DataFrame:
        """Deduplicate a stream by `keys` and drop its `received_at` column."""
        df = _pre_deduplicate(df) if self.thins_copies else df
        if self.horizon is None:
            return df.drop("received_at").dropDuplicates(list(keys))
        watermarked = df.withWatermark("received_at", self.horizon)
        return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("received_at")

    def new_ratings(self, events: DataFrame, *columns: str) -> DataFrame:
        """Return `rating` and `columns` for rating events, deduplicated by event ID."""
        ratings = events.filter(IS_RATING).select(
            "event_id", "received_at", "rating", *columns
        )
        return self.first_seen(ratings, "event_id").drop("event_id")

    def _report_late_rows(self) -> None:
        for progress in (
            self._query.recentProgress if self.horizon and self._query else ()
        ):
            n_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if n_dropped and progress.batchId not in self.too_late:
                self.too_late[progress.batchId] = n_dropped
                _log.warning(
                    "%s left out %d rows from beyond its horizon.",
                    self.folder,
                    n_dropped,
                )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report_late_rows()
        batch = Batch("stream", batch_id)
        if self.store.has_applied(batch):
            # The batch is already committed, but must be consumed for the query state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch)


class SummaryJob(StreamingJob):
    """A job that maintains a single `summary` table with one row per combination of `keys`."""

    keys: tuple[str, ...]

    @property
    def summary(self) -> MergedTable:
        """The stored summary table."""
        return MergedTable(self.store, "summary", self.keys, self.merge)

    def summarise(self, df: DataFrame) -> DataFrame:
        """Apply steps that need a whole batch, such as skew-safe joins. A no-op by default."""
        return df

    def merge(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge rows that share a key into one row, summing them by default."""
        return add_up(df, keys)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.summary.apply(self.summarise(rows), batch)


class RunningAggregate(SummaryJob):
    """A streaming aggregation that upserts by key, keeping the row with the highest count `n`."""

    output_mode = "update"

    def merge(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return keep_max_by("n")(df, keys)


def timed(events: DataFrame) -> DataFrame:
    """Keep events with a non-null event time and add its UTC date as `rated_on`."""
    return events.filter("ts IS NOT NULL").withColumn("rated_on", utc_date(F.col("ts")))


def with_day(df: DataFrame, ts_col: str) -> DataFrame:
    """Add `day`, the UTC epoch day of the Unix seconds in `ts_col`."""
    return df.withColumn("day", F.floor(F.col(ts_col) / SECONDS_PER_DAY))


def _pre_deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step, so all duplicates of an event would otherwise be
    shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    defaults = _STATE_STORE_SETTINGS | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
