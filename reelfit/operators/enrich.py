"""Enrich ratings with catalogue and calendar columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.texts import genre_names, release_year
from reelfit.functions.times import nearest_new_year, nearest_year
from reelfit.operators.lookup import Lookup


def build_movie_lookup(movies: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of movie `columns` by item, which may include `release_year`/`genre_names`."""
    derived = {
        "release_year": release_year(F.col("title")),
        "genre_names": genre_names(F.col("genres")),
    }
    return Lookup.of(movies.withColumns(derived).select("item_id", *columns), "item_id")


def enrich_ratings(ratings: DataFrame, movies: Lookup) -> DataFrame:
    """Left join the movie columns onto ratings and add the nearest New Year as `rating_year`."""
    movie_cols = [name for name in movies.table.columns if name not in movies.keys]
    rating_year = nearest_new_year(F.col("ts")).alias("rating_year")
    return movies.join(ratings).select(*ratings.columns, *movie_cols, rating_year)


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add a numeric `rating_year`: the year whose start is nearest to the rating's timestamp."""
    return ratings.withColumn("rating_year", nearest_year(F.col("ts")))


def with_group_size(df: DataFrame, key: str, name: str, at_least: int = 1) -> DataFrame:
    """Add each group's row count as `name`, and drop groups with fewer than `at_least` rows.

    Counts are aggregated and joined back, since a window would send each group to a single task.
    """
    sizes = (
        df.groupBy(key).agg(F.count("*").alias(name)).filter(F.col(name) >= at_least)
    )
    return Lookup.build(sizes, key).join(df, "inner").select(*df.columns, name)
