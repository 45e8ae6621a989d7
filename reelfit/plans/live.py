"""Streaming queries that run until all available input in a data directory is processed.

Rerunning a job with the same `output` resumes it and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelfit.sources.scratch import make_scratch_path
from reelfit.sources.tables import read_rated, read_table, stream_table
from reelfit.streaming.activity import RatingBursts, TrendingMovies
from reelfit.streaming.effects import (
    DailyError,
    LiveItemEffects,
    LiveUserEffects,
    PrequentialEvaluation,
)
from reelfit.streaming.outcomes import RequestOutcomes
from reelfit.streaming.sessions import RatingSessions
from reelfit.streaming.tables import LiveRatings, RatingIngest

_FEED = "rating_events"


def stream_ingest_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each valid rating line exactly once as files arrive, adding genres and rating year."""
    movies = read_table(spark, data_dir, "movies")
    job = RatingIngest(spark, output or make_scratch_path(spark, "live-ingest"), movies)
    return job.catch_up(stream_table(spark, data_dir, "rating_lines")).drop("file_name")


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest rating for each user-item pair.

    Handles updates, retractions, duplicates and late events.
    """
    job = LiveRatings(spark, output or make_scratch_path(spark, "live-ratings"))
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_item_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute regularized movie effects over historical and streamed ratings combined."""
    history = read_rated(spark, data_dir)
    job = LiveItemEffects(
        spark, output or make_scratch_path(spark, "live-items"), history
    )
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_user_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the effect of each user in the stream without refitting the movie effects."""
    history = read_rated(spark, data_dir)
    job = LiveUserEffects(
        spark, output or make_scratch_path(spark, "live-users"), history
    )
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the deployed baseline's daily RMSE on streamed ratings with the target."""
    history = read_rated(spark, data_dir)
    job = DailyError(spark, output or make_scratch_path(spark, "daily-error"), history)
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_test_then_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the RMSE of movie effects refitted daily with that of a frozen model."""
    history = read_rated(spark, data_dir)
    job = PrequentialEvaluation(
        spark, output or make_scratch_path(spark, "daily-refit"), history
    )
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_rating_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect days on which a movie gets a burst of ratings far from its expected rating."""
    history = read_rated(spark, data_dir)
    job = RatingBursts(spark, output or make_scratch_path(spark, "bursts"), history)
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most-rated movies in each seven-day sliding window."""
    job = TrendingMovies(spark, output or make_scratch_path(spark, "trending"))
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings to distinguish bulk rating from one-off ratings."""
    job = RatingSessions(spark, output or make_scratch_path(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, _FEED))


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each scoring request to the first matching rating within a day, as ground truth."""
    job = RequestOutcomes(spark, output or make_scratch_path(spark, "outcomes"))
    requests = stream_table(spark, data_dir, "score_requests")
    return job.catch_up(requests, stream_table(spark, data_dir, _FEED))
