"""Helpers that load the inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.models.effects import GENRES, EffectModel, Term, fit_baseline
from reelfit.operators.enrich import build_movie_lookup
from reelfit.sources.csv_splits import Splits
from reelfit.sources.tables import read_rated, read_table

TRAIN = "ratings"
TEST = "test_ratings"
VALIDATION = "validation_ratings"


def read_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Read the train, test and validation tables, including rows with a null rating."""
    return Splits(
        *(read_table(spark, data_dir, name) for name in (TRAIN, TEST, VALIDATION))
    )


def read_rated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read each of `tables`, keeping only rows that have a rating."""
    return [read_rated(spark, data_dir, name) for name in tables]


def read_with_movie_column(
    spark: SparkSession, data_dir: str, column: str, table: str = TRAIN
) -> DataFrame:
    """Read the rated rows of `table` and join in `column` from the movie lookup."""
    movie_lookup = build_movie_lookup(read_table(spark, data_dir, "movies"), column)
    return movie_lookup.join(read_rated(spark, data_dir, table))


def genres_term(spark: SparkSession, data_dir: str) -> Term:
    """Return the genre combination term, with its key looked up in the movie catalogue."""
    return GENRES.from_catalogue(read_table(spark, data_dir, "movies"))


def baseline(spark: SparkSession, data_dir: str) -> EffectModel:
    """Fit item and user effects on the training table with the default lambda."""
    return fit_baseline(read_rated(spark, data_dir, TRAIN))


def read_held_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (user_id, item_id) pairs in the test table, without their ratings."""
    return read_table(spark, data_dir, TEST).select("user_id", "item_id").distinct()
