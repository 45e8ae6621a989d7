"""Queries that estimate movie, user, genre and year effects on ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.models.diagnostics import variance_by_term
from reelfit.models.effects import (
    DEFAULT_LAM,
    GENRES,
    ITEM,
    USER,
    YEAR,
    Term,
    fit_effects,
)
from reelfit.models.refits import fit_jointly, fit_medians
from reelfit.models.study import COMMON_GENRES_ROWS, SUPERUSER_ROWS
from reelfit.operators.buckets import bucket_by_user
from reelfit.operators.enrich import with_rating_year
from reelfit.plans.inputs import TEST, baseline, read_with_movie_column, genres_term
from reelfit.sources.tables import RATING_COLUMNS, read_rated, read_table


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's deviation from the global mean, with and without regularization.

    The residual sum is included so that the effect can be derived for any other lambda.
    """
    model = fit_effects(read_rated(spark, data_dir), [ITEM], [0, DEFAULT_LAM])
    effects_df = model.table(
        ITEM, 0, residual_sum="item_sum", shrunk_effect=model.effect(ITEM, DEFAULT_LAM)
    )
    return effects_df.select("item_id", "n", "residual_sum", "effect", "shrunk_effect")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effect net of movie effects, with and without regularization."""
    model = fit_effects(read_rated(spark, data_dir), [ITEM, USER], [0, DEFAULT_LAM])
    return model.table(
        USER,
        0,
        shrunk_effect=model.effect(USER, DEFAULT_LAM),
        is_superuser=f"{USER.n} >= {SUPERUSER_ROWS}",
    )


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre combination effects net of movie and user effects, with a min-support flag."""
    model = fit_effects(
        read_rated(spark, data_dir), [ITEM, USER, genres_term(spark, data_dir)]
    )
    return model.table(GENRES, is_supported=f"{GENRES.n} >= {COMMON_GENRES_ROWS}")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating year's mean rating and its effect net of movie and user effects."""
    train = with_rating_year(read_rated(spark, data_dir))
    model = fit_effects(train, [ITEM, USER]).extend(train, YEAR, total="rating")
    effects_df = model.table(YEAR, mean_rating=f"total / {YEAR.n}")
    return effects_df.select("rating_year", "n", "mean_rating", "effect")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's prediction and per-effect contributions; null for unseen keys."""
    train = read_rated(spark, data_dir)
    test = read_table(spark, data_dir, TEST)
    model = fit_effects(
        train, [ITEM, USER, genres_term(spark, data_dir)], [DEFAULT_LAM]
    )
    return model.predict(test, unseen_as_zero=False).selectExpr(
        *RATING_COLUMNS,
        "item_effect",
        "user_effect",
        "genres_effect AS genre_effect",
        "pred",
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized mean baseline residual for each user and individual genre."""
    train = read_with_movie_column(spark, data_dir, "genre_names").withColumn(
        "genre", F.explode("genre_names")
    )
    term = Term("affinity", ("user_id", "genre"))
    model = baseline(spark, data_dir).extend(train, term)
    return model.table(term).withColumnRenamed("effect", "affinity")


def median_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects as medians, which are robust to outliers and small bursts."""
    return fit_medians(read_rated(spark, data_dir))


def joint_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly; a single sequential pass only approximates this."""
    return fit_jointly(read_rated(spark, data_dir)).listing()


def variance_by_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by movie, user, genre and year effects, in that order."""
    buckets, train = bucket_by_user(
        with_rating_year(read_rated(spark, data_dir)).drop("ts")
    )
    model = fit_effects(
        train, [ITEM, USER, genres_term(spark, data_dir), YEAR], buckets=buckets
    )
    return variance_by_term(model, train)
