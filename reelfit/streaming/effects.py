"""Streaming jobs that update model effects and track prediction error."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.functions.numbers import TARGET_RMSE, sql_double
from reelfit.functions.times import utc_date
from reelfit.jobs.serving import has_model, load_model, save_model
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    USER,
    EffectModel,
    SqlExpr,
    Term,
    fit_effects,
    shrunk_mean,
)
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sums import add_up
from reelfit.sources.origins import (
    compute_input_fingerprint,
    require_matching_fingerprint,
)
from reelfit.sources.scratch import checkpoint
from reelfit.sources.store import Store
from reelfit.streaming.base import RunningAggregate, SummaryJob, timed


class PretrainedModelJob(SummaryJob):
    """A job that uses `frozen`, a model with the given `terms` fitted on historical ratings.

    The model is fitted on the first run and saved in the job's folder. Restarting with a different
    `history` raises `ChangedInputError`; passing None reuses the saved model without that check.
    """

    terms: tuple[Term, ...] = (ITEM,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None,
        lam: float = DEFAULT_LAM,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder, horizon)
        model_folder = f"{folder}/model"
        if history is not None:
            keys = (key for term in self.terms for key in term.keys)
            fingerprint = compute_input_fingerprint(
                history.select("rating", *keys), lam=lam
            )
            if not has_model(spark, model_folder):
                save_model(
                    fit_effects(history, self.terms, [lam]), model_folder, **fingerprint
                )
            require_matching_fingerprint(
                Store(spark, model_folder), fingerprint, "another history or shrinkage"
            )
        self.frozen = load_model(spark, model_folder)

    def history_totals(self) -> Lookup:
        """Return each item's historical rating count (`old_n`) and sum (`old_total`)."""
        total = (
            f"{self.frozen.residual_sum(ITEM)} + item_n * {sql_double(self.frozen.mu)}"
        )
        return self.frozen.terms[ITEM].lookup.select(
            "item_n AS old_n", f"{total} AS old_total"
        )


class LiveItemEffects(PretrainedModelJob, RunningAggregate):
    """Computes item effects over historical and streamed ratings.

    Outputs item_id, n, n_new, effect and mu. The stream maintains only counts and sums. Every event
    changes the global mean, and therefore every effect, so effects are computed on read.
    """

    keys = ("item_id",)

    def transform(self, events: DataFrame) -> DataFrame:
        per_item = self.new_ratings(events, "item_id").groupBy("item_id")
        return per_item.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    def result(self) -> DataFrame:
        historical = (
            self.history_totals()
            .select("old_n AS n", "old_total AS total", "0L AS n_new")
            .table
        )
        streamed = self.summary.read().withColumn("n_new", F.col("n"))
        combined = add_up(historical.unionByName(streamed), self.keys)
        item_totals = Lookup.build(combined, *self.keys, mu="sum(total) / sum(n)")
        mu = sql_double(item_totals.totals["mu"])
        effect = shrunk_mean(f"total - n * {mu}", "n", self.frozen.lam)
        return item_totals.select(
            "n", "n_new", f"{effect} AS effect", f"{mu} AS mu"
        ).table


class LiveUserEffects(PretrainedModelJob):
    """Updates streamed users' effects against frozen item effects: user_id, n, n_new and effect."""

    terms = (ITEM, USER)
    keys = ("user_id",)

    def transform(self, events: DataFrame) -> DataFrame:
        return self.new_ratings(events, "user_id", "item_id")

    def summarise(self, df: DataFrame) -> DataFrame:
        predictions = _predict_batch(self.frozen.only(ITEM), df)
        return predictions.selectExpr("user_id", "1L AS n_new", "rating - pred AS rest")

    def result(self) -> DataFrame:
        n = "coalesce(user_n, 0) + n_new"
        effect = shrunk_mean(
            f"coalesce({self.frozen.residual_sum(USER)}, 0) + rest", n, self.frozen.lam
        )
        users = self.frozen.only(USER).attach(self.summary.read())
        return users.selectExpr("user_id", f"{n} AS n", "n_new", f"{effect} AS effect")


class DailyError(PretrainedModelJob):
    """Tracks the frozen baseline's daily error: rated_on, n, n_cold, bias, rmse and meets_target."""

    terms = (ITEM, USER)
    keys = ("rated_on",)

    def transform(self, events: DataFrame) -> DataFrame:
        return self.new_ratings(timed(events), "user_id", "item_id", "rated_on")

    def summarise(self, df: DataFrame) -> DataFrame:
        return _predict_batch(self.frozen, df).selectExpr(
            "rated_on",
            "1L AS n",
            "bigint(item_n IS NULL OR user_n IS NULL) AS n_cold",
            "rating - pred AS errors",
            "pow(rating - pred, 2) AS squares",
        )

    def result(self) -> DataFrame:
        daily_metrics = self.summary.read().selectExpr(
            "rated_on", "n", "n_cold", "errors / n AS bias", "sqrt(squares / n) AS rmse"
        )
        return daily_metrics.withColumn("meets_target", F.col("rmse") < TARGET_RMSE)


class PrequentialEvaluation(PretrainedModelJob, RunningAggregate):
    """Compares the daily RMSE of the frozen item model with one refitted on all prior days.

    Outputs received_on, n, rmse_frozen and rmse_live. The stream maintains the count, sum and
    variance per day and item. These statistics are sufficient to compute the error of any
    prediction for that item, so a day's events can span multiple batches and arrive in any order.
    """

    keys = ("received_on", "item_id")

    def transform(self, events: DataFrame) -> DataFrame:
        dated_events = events.withColumn(
            "received_on", utc_date(F.unix_seconds("received_at"))
        )
        return (
            self.new_ratings(dated_events, *self.keys)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n"),
                F.sum("rating").alias("total"),
                F.var_pop("rating").alias("variance"),
            )
        )

    def result(self) -> DataFrame:
        daily_stats = self.summary.read()
        lookups = (self.history_totals(), self._mean_before_each_day(daily_stats))
        enriched = attach(
            _with_prior_totals(daily_stats, "item_id"), *lookups, probe=daily_stats
        )
        frozen_rmse = self._rmse(sql_double(self.frozen.mu), "old_n", "old_total")
        live_rmse = self._rmse(
            "mu", "(old_n + earlier_n)", "(old_total + earlier_total)"
        )
        return (
            enriched.fillna(0, ["old_n", "old_total"])
            .groupBy("received_on")
            .agg(
                F.sum("n").alias("n"),
                frozen_rmse.alias("rmse_frozen"),
                live_rmse.alias("rmse_live"),
            )
        )

    def _mean_before_each_day(self, daily_stats: DataFrame) -> Lookup:
        daily_totals = _with_prior_totals(
            add_up(daily_stats.select("received_on", "n", "total"), ["received_on"])
        )
        old_n = self.frozen.n_rows
        old_mean = self.frozen.mu or 0.0
        mean = F.try_divide(
            F.col("earlier_total") + old_mean * old_n, F.col("earlier_n") + old_n
        )
        return Lookup.build(
            daily_totals.select("received_on", mean.alias("mu")), "received_on"
        )

    def _rmse(self, mu: SqlExpr, n: SqlExpr, total: SqlExpr) -> Column:
        """Build the daily RMSE expression, predicting each item from `n` ratings with sum `total`."""
        effect = f"if({n} > 0, {shrunk_mean(f'{total} - {n} * {mu}', n, self.frozen.lam)}, 0)"
        return F.expr(
            f"sqrt(sum(n * (variance + pow(total / n - {mu} - {effect}, 2))) / sum(n))"
        )


def _predict_batch(model: EffectModel, df: DataFrame) -> DataFrame:
    # The batch is read several times, but the stateful operators must process it only once.
    df = checkpoint(df)
    return model.for_keys_of(df).predict(df)


def _with_prior_totals(daily_stats: DataFrame, *keys: str) -> DataFrame:
    """Add per-key sums of `n` and `total` over prior days. Expects one row per key and day."""
    date_window = Window.partitionBy(*keys).orderBy("received_on")
    prior_days = date_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_sums = {
        f"earlier_{name}": F.sum(name).over(prior_days) for name in ("n", "total")
    }
    return daily_stats.withColumns(prior_sums).fillna(0, list(prior_sums))
