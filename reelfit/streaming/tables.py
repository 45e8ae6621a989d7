"""Streaming jobs that maintain ratings tables from incoming files and events."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.jobs.ingest import get_quarantined_lines
from reelfit.operators.enrich import build_movie_lookup, enrich_ratings
from reelfit.operators.merging import (
    MergedTable,
    apply_atomically,
    current_ratings_table,
    filter_rating_changes,
)
from reelfit.operators.parsing import parse_rating_lines
from reelfit.sources.store import Batch
from reelfit.sources.tables import RATING_COLUMNS, filter_rated
from reelfit.sources.text_files import next_line_id, with_line_ids
from reelfit.streaming.base import StreamingJob


class RatingIngest(StreamingJob):
    """Parses incoming rating lines, enriches and appends valid ones, and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._genres = build_movie_lookup(movies, "genres")

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_rating_lines(lines)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        first_id = self.store.details().get("next_line_id", 0)
        parsed = with_line_ids(rows, first_id)
        valid = parsed.filter("status = 'ok'").select(
            "line_id", "file_name", *RATING_COLUMNS
        )
        changes = {
            MergedTable(self.store, "loaded"): enrich_ratings(valid, self._genres),
            MergedTable(self.store, "quarantine"): get_quarantined_lines(parsed),
        }
        apply_atomically(
            changes, batch, {"next_line_id": next_line_id(parsed, first_id)}
        )

    def result(self) -> DataFrame:
        return self.store.read("loaded")


class LiveRatings(StreamingJob):
    """Maintains the current rating per user-item pair. The stored table is the job's only state."""

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_rating_changes(events)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        current_ratings_table(self.store).apply(rows, batch)

    def result(self) -> DataFrame:
        current_ratings = filter_rated(current_ratings_table(self.store).read())
        return current_ratings.select("user_id", "item_id", "event_id", "rating", "ts")
