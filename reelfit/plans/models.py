"""Queries that fit the study's models on the training table and evaluate them on the test table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numbers import (
    GAP_SIG_FIGS,
    RMSE_SIG_FIGS,
    double,
    pct_vs_target,
    format_sig_figs,
)
from reelfit.functions.times import utc_date, weekday
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    USER,
    YEAR,
    EffectModel,
    Term,
    fit_effects,
)
from reelfit.models.scoring import (
    Candidate,
    error_curve,
    mean_baseline_error,
    rmse,
    score,
)
from reelfit.models.study import (
    COMMON_GENRES_ROWS,
    SUPERUSER_ROWS,
    third_term_variants,
    validation_variants,
)
from reelfit.models.tuning import LAMBDA_GRID, last_term_support_errors, tune
from reelfit.operators.enrich import with_rating_year
from reelfit.plans.inputs import (
    TEST,
    TRAIN,
    VALIDATION,
    read_with_movie_column,
    genres_term,
    read_rated_tables,
)
from reelfit.sources.csv_splits import Splits
from reelfit.sources.tables import read_rated, read_table


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training RMSE of the global mean, as numbers and formatted for publication."""
    metrics_df = _with_pct_vs_target(mean_baseline_error(read_rated(spark, data_dir)))
    return metrics_df.select(
        "*",
        format_sig_figs(F.col("rmse"), RMSE_SIG_FIGS).alias("rmse_text"),
        format_sig_figs(F.col("pct_vs_target"), GAP_SIG_FIGS).alias("pct_text"),
    )


def model_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie-only model with no regularization, the default lambda and a tuned one."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    model = fit_effects(train, [ITEM], LAMBDA_GRID)
    lam_by_variant = {
        "plain": 0.0,
        "fixed": DEFAULT_LAM,
        "tuned": error_curve(model, test).best.lam,
    }
    candidates = [
        Candidate({"variant": variant, "lam": lam}, model.prediction(lam))
        for variant, lam in lam_by_variant.items()
    ]
    return score(model.attach(test), candidates)


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unregularized movie and user effects."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    model = fit_effects(train, [ITEM, USER])
    candidate = Candidate({"mu": double(model.mu)}, model.prediction())
    return _with_pct_vs_target(score(model.attach(test), [candidate]))


def model_superuser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unregularized movie and user effects.

    Compares applying the user effect to all users with applying it to superusers only.
    """
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    metrics_df = last_term_support_errors(
        fit_effects(train, [ITEM, USER]), test, [1, SUPERUSER_ROWS]
    )
    return metrics_df.withColumnRenamed("n_keys", "n_users")


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unregularized movie, user and genre effects.

    Compares applying the genre effect to all combinations with applying it to common ones only.
    """
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    model = fit_effects(train, [ITEM, USER, genres_term(spark, data_dir)])
    metrics_df = last_term_support_errors(model, test, [1, COMMON_GENRES_ROWS])
    return metrics_df.withColumnRenamed("n_keys", "n_groups")


def model_item_user_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the winning model: movie and user effects that share one tuned lambda."""
    curve = tune(*read_rated_tables(spark, data_dir, TRAIN, TEST)).curve
    return _with_pct_vs_target(
        curve.table.filter("is_best").select("lam", "n_rows", "n_scored", "rmse")
    )


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the winning model on train and test combined and evaluate it on validation."""
    return validation_variants(
        Splits(*read_rated_tables(spark, data_dir, TRAIN, TEST, VALIDATION))
    )


def model_genre_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate movie, user and genre effects, as tuned and with the study's original refit."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    return third_term_variants(train, test, genres_term(spark, data_dir)).drop("n_rows")


def model_year_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate movie, user and rating year effects, as tuned and with the original refit."""
    train, test = map(with_rating_year, read_rated_tables(spark, data_dir, TRAIN, TEST))
    return third_term_variants(train, test, YEAR).drop("n_rows")


def model_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a release year effect improves on movie and user effects."""
    movies = read_table(spark, data_dir, "movies")
    term = Term("release_year", ("release_year",)).from_catalogue(movies)
    model, metrics_df = _ablate_term(
        term, *read_rated_tables(spark, data_dir, TRAIN, TEST)
    )
    n_groups_expr = f"{model.n_keys(term)}L AS n_groups"
    return metrics_df.selectExpr(
        "lam", n_groups_expr, "n_scored", "rmse", "rmse_without"
    )


def model_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tuned weekday effects net of movie and user effects, with the full model's RMSE."""
    split_dfs = read_rated_tables(spark, data_dir, TRAIN, TEST)
    return _tune_third_effect(split_dfs, "weekday", weekday(F.col("ts"))).drop(
        "rmse_without"
    )


def model_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of movie age in years at rating time, and the RMSE with and without it.

    Unknown and negative (invalid) ages are grouped under a single null key.
    """
    split_dfs = [
        read_with_movie_column(spark, data_dir, "release_year", table)
        for table in (TRAIN, TEST)
    ]
    age = F.year(utc_date(F.col("ts"))) - F.col("release_year")
    return _tune_third_effect(split_dfs, "age", F.when(age >= 0, age))


def _tune_third_effect(split_dfs: list[DataFrame], name: str, key: Column) -> DataFrame:
    term = Term(name, (name,))
    model, metrics_df = _ablate_term(
        term, *(df.withColumn(name, key) for df in split_dfs)
    )
    metrics = metrics_df.first()
    metric_cols = {
        field.name: F.lit(metrics[field.name]).cast(field.dataType)
        for field in metrics_df.schema
    }
    return model.table(term).withColumns(metric_cols)


def _ablate_term(
    term: Term, train: DataFrame, test: DataFrame
) -> tuple[EffectModel, DataFrame]:
    """Return a tuned three-term model and its RMSE with and without `term` on the same rows."""
    model = tune(train, test, [ITEM, USER, term]).model
    scored_df = model.attach(test).filter(f"{model.prediction()} IS NOT NULL")
    return model, scored_df.agg(
        F.lit(model.lam).alias("lam"),
        F.count("*").alias("n_scored"),
        rmse(model.prediction()).alias("rmse"),
        rmse(model.only(ITEM, USER).prediction()).alias("rmse_without"),
    )


def _with_pct_vs_target(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn("pct_vs_target", pct_vs_target(F.col("rmse")))
