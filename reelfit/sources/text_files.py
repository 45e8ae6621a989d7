"""Readers that load headerless text files in the format of `rating_lines` and `movie_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import checkpoint

_FILE_AND_LINE_EXPRS = ("_metadata.file_path AS file_name", "value AS raw_line")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as `file_name` (the full path) and `raw_line`. Loaders assign the line IDs."""
    return spark.read.text(folder).selectExpr(*_FILE_AND_LINE_EXPRS)


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files arriving in `folder`. Line IDs are assigned later, per batch."""
    reader = spark.readStream.schema("value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(folder).selectExpr(*_FILE_AND_LINE_EXPRS)


def with_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Add a unique, non-consecutive `line_id` starting from `first_id`, unless the column exists.

    The IDs depend on how the files are read, so the result is checkpointed to keep them stable.
    """
    if "line_id" in lines.columns:
        return lines
    line_id = (F.monotonically_increasing_id() + first_id).alias("line_id")
    return checkpoint(lines.select(line_id, "*"))


def next_line_id(lines: DataFrame, first_id: int) -> int:
    """Return the next available line ID, given `lines` numbered from `first_id`."""
    (max_id,) = collect_aggregates(lines, "coalesce(max(line_id), -1)")
    return max(first_id, max_id + 1)
