"""Queries that create and audit train/holdout splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.jobs.prepare import prepare_ratings
from reelfit.models.study import COMMON_GENRES_ROWS
from reelfit.operators.enrich import with_group_size
from reelfit.operators.graph import rating_components, compute_k_core
from reelfit.operators.profiling import audit_splits
from reelfit.operators.splitting import (
    draw_holdout,
    hold_out_latest,
    repair_coverage,
    train_or_test,
    uncovered_rows,
)
from reelfit.operators.sums import stack
from reelfit.plans.inputs import (
    TEST,
    TRAIN,
    read_with_movie_column,
    read_rated_tables,
    read_splits,
)
from reelfit.sources.scratch import make_scratch_path
from reelfit.sources.tables import RATING_COLUMNS, read_rated


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, seeded 10% sample of each rating quartile as `drawn`."""
    return draw_holdout(read_rated(spark, data_dir))


def coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move test ratings with a cold-start user or movie into the training set."""
    train, test = read_rated_tables(spark, data_dir, TRAIN, TEST)
    ratings = stack(
        train.withColumn("drawn", F.lit(False)), test.withColumn("drawn", F.lit(True))
    )
    moved = F.expr("drawn AND NOT held_out AS moved")
    return repair_coverage(ratings).select(*RATING_COLUMNS, train_or_test(), moved)


def unscorable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test ratings excluded from scoring, labeled by which ID is missing from training."""
    return uncovered_rows(*read_rated_tables(spark, data_dir, TRAIN, TEST))


def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings into train, test and validation, check the split and write each set."""
    return prepare_ratings(
        read_rated(spark, data_dir), output or make_scratch_path(spark, "split")
    )


def latest_ratings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 10% of each user's ratings to evaluate a model on future behavior."""
    return hold_out_latest(read_rated(spark, data_dir))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, cold-start users and movies, and leaked pairs for the three splits."""
    return audit_splits(read_splits(spark, data_dir))


def ratings_in_common_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings whose genre combination has enough rows to fit an effect, with that count."""
    ratings = read_with_movie_column(spark, data_dir, "genres")
    filtered = with_group_size(
        ratings, "genres", "n_ratings", at_least=COMMON_GENRES_ROWS
    )
    return filtered.select(*RATING_COLUMNS, "genres", "n_ratings")


def min_support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: every remaining user has at least five movies, and vice versa."""
    return compute_k_core(read_rated(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; effects are only comparable within one."""
    return rating_components(read_rated(spark, data_dir))
