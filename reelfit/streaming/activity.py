"""Streaming jobs that detect rating bursts and trending movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.models.recommend import LIST_LENGTH
from reelfit.operators.merging import IS_RATING
from reelfit.operators.ranking import top_per_group
from reelfit.operators.sums import add_up
from reelfit.streaming.base import RunningAggregate, timed
from reelfit.streaming.effects import PretrainedModelJob


class RatingBursts(PretrainedModelJob):
    """Detects days on which many users rate a movie far above or below its expected rating.

    Outputs item_id, rated_on, n, n_users, mean_rating and expected. If set, `horizon` must also
    exceed the maximum event lateness, or a user can be counted twice for the same day.
    """

    keys = ("item_id", "rated_on")
    min_users = 5
    min_gap_stars = 1.0

    def transform(self, events: DataFrame) -> DataFrame:
        # Expand each event into a rating row and a user row, deduplicated independently. Distinct
        # users can then be summed, without a set of user IDs that could grow too large in a burst.
        rating_fields = "event_id, 1L, 0L, rating"
        user_fields = "user_id, 0L, 1L, 0D"
        stack_expr = (
            f"stack(2, {rating_fields}, {user_fields}) AS (id, n, n_users, total)"
        )
        stacked = (
            timed(events)
            .filter(IS_RATING)
            .selectExpr(*self.keys, "received_at", stack_expr)
        )
        return self.first_seen(stacked, *self.keys, "n", "id").drop("id")

    def result(self) -> DataFrame:
        candidates = self.summary.read().filter(F.col("n_users") >= self.min_users)
        scored = self.frozen.predict(candidates).selectExpr(
            *self.keys, "n", "n_users", "total / n AS mean_rating", "pred AS expected"
        )
        return scored.filter(F.expr("abs(mean_rating - expected)") > self.min_gap_stars)


class TrendingMovies(RunningAggregate):
    """Ranks the most rated movies in seven-day sliding windows starting at each UTC midnight.

    Outputs week_start, place, item_id, n and mean_rating. The stream aggregates by day, which needs
    a seventh of the state of sliding windows, and the daily totals are rolled up into weeks on read.
    """

    keys = ("rated_on", "item_id")
    window_days = 7

    def transform(self, events: DataFrame) -> DataFrame:
        daily_groups = self.new_ratings(timed(events), *self.keys).groupBy(*self.keys)
        return daily_groups.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    def result(self) -> DataFrame:
        offsets_expr = f"explode(sequence(0, {self.window_days - 1})) AS days_before"
        exploded = self.summary.read().selectExpr("*", offsets_expr)
        exploded = exploded.selectExpr(
            "rated_on - days_before AS week_start", "item_id", "n", "total"
        )
        weekly_totals = add_up(exploded, ["week_start", "item_id"])
        ranked = top_per_group(
            weekly_totals, ["week_start"], [F.desc("n"), "item_id"], LIST_LENGTH
        )
        return ranked.selectExpr(
            "week_start", "place", "item_id", "n", "total / n AS mean_rating"
        )
