"""Hyperparameter sweeps on holdout error, and other ways to select the shrinkage (lambda)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.times import utc_date
from reelfit.models.effects import ITEM, USER, YEAR, Term
from reelfit.models.resampling import backtest, cross_validate
from reelfit.models.scoring import Candidate, ErrorCurve, score
from reelfit.models.tuning import (
    SAMPLE_ROWS,
    added_term_errors,
    min_support_errors,
    tune,
    tune_on_sample,
    tune_separately,
)
from reelfit.models.variance import estimate_item_shrinkage
from reelfit.operators.enrich import with_rating_year
from reelfit.plans.inputs import TEST, TRAIN, baseline, genres_term, read_rated_tables
from reelfit.sources.tables import read_rated

# Minimum support thresholds to evaluate for users and genre combinations.
USER_SUPPORTS = (1, 5, 20, 101)
GENRE_SUPPORTS = (1, 100, 1000, 10000)

# A movie has few ratings per year, so the drift term is tuned over much larger lambdas.
DRIFT_LAMBDAS = (0.0, 3.0, 10.0, 30.0, 100.0, 300.0)


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of the movie effect for each lambda in the grid."""
    return _points(tune(*read_rated_tables(spark, data_dir, TRAIN, TEST), [ITEM]).curve)


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of movie and user effects for each lambda in the grid."""
    return _points(
        tune(*read_rated_tables(spark, data_dir, TRAIN, TEST), [ITEM, USER]).curve
    )


def sweep_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of movie, user and genre effects for each lambda in the grid."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    return _points(tune(train, test, [ITEM, USER, genres_term(spark, data_dir)]).curve)


def sweep_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of movie, user and rating year effects for each lambda in the grid."""
    train, test = map(with_rating_year, read_rated_tables(spark, data_dir, TRAIN, TEST))
    return _points(tune(train, test, [ITEM, USER, YEAR]).curve)


def sweep_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE for each pair of movie and user lambdas, to compare with a shared lambda."""
    return tune_separately(*read_rated_tables(spark, data_dir, TRAIN, TEST)).table


def sweep_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE for each pair of minimum rating counts for user and genre effects."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    genres = genres_term(spark, data_dir)
    return min_support_errors(train, test, genres, USER_SUPPORTS, GENRE_SUPPORTS).drop(
        "n_rows"
    )


def sweep_item_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for rating drift by scoring the baseline plus an effect per movie and year."""
    train, test = map(with_rating_year, read_rated_tables(spark, data_dir, TRAIN, TEST))
    drift = Term("drift", ("item_id", "rating_year"))
    return added_term_errors(
        baseline(spark, data_dir), drift, train, test, DRIFT_LAMBDAS
    )


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation RMSE for each lambda, using only the training data."""
    return _points(cross_validate(read_rated(spark, data_dir)))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE per calendar year of a model retrained at the start of each year."""
    errors = backtest(read_rated(spark, data_dir), F.year(utc_date(F.col("ts"))))
    return errors.withColumnRenamed("period", "calendar_year")


def estimate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie lambda from training data variances, without a grid search or holdout."""
    return estimate_item_shrinkage(read_rated(spark, data_dir))


def sampled_lambda_search(
    spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Tune lambda cheaply on a sample of users and return its exact RMSE on the full tables."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    model = tune_on_sample(train, test, sample_rows=sample_rows)
    candidate = Candidate({"lam": model.lam}, model.prediction())
    return score(model.attach(test), [candidate]).drop("n_rows")


def _points(curve: ErrorCurve) -> DataFrame:
    return curve.table.select("lam", "n_scored", "rmse", "is_best")
