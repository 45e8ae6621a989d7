"""Schemas and readers for the rating service's tables.

A data directory stores each table as `<name>.parquet`, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "item_id bigint, title string, genres string"
LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
ENRICHED_RATINGS_SCHEMA = (
    f"{RATINGS_SCHEMA}, title string, genres string, rating_year timestamp"
)

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "validation_ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, kind string, rating double, "
        "ts bigint, received_at timestamp"
    ),
    "movie_changes": (
        "change_id bigint, item_id bigint, kind string, title string, genres string, "
        "changed_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def filter_rated(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating; only these can be used for training or evaluation."""
    return df.filter("rating IS NOT NULL")


def read_rated(spark: SparkSession, data_dir: str, name: str = "ratings") -> DataFrame:
    """Read a ratings table, excluding rows with a null rating."""
    return filter_rated(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from `data_dir` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory. The braces make it a glob, which can also match a file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
