"""Checkpointing and staging of intermediate results on shared storage, to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelfit.session import is_local
from reelfit.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# One list per open `removing_staged_tables` block, holding the paths staged within it.
_open_scopes: list[list[str]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelfit-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/reelfit/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage. Meant for aggregates, which are read in full."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    # `toDF` assigns new attribute IDs, so joining the result back to its source is unambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, for large tables: writes Parquet so later scans read only needed data."""
    staging_dir = make_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(staging_dir)
    for scope in _open_scopes:
        scope.append(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def stage_in_buckets(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Like `stage`, but bucketed so later joins and aggregations on `keys` do not shuffle `rows`.

    `rows` should be partitioned by `keys` into `n_buckets`, or every task writes to every bucket.
    Each bucket is sorted by `sort_by` first, so filters on those columns can skip most other rows.
    """
    spark = rows.sparkSession
    table_name = f"reelfit_stage_{uuid.uuid4().hex}"
    staging_dir = Folder(spark, make_scratch_path(spark, "stage")).uri
    writer = rows.write.bucketBy(n_buckets, *keys).sortBy(*sort_by, *keys)
    writer.saveAsTable(table_name, "parquet", path=staging_dir)
    for scope in _open_scopes:
        scope.append(staging_dir)
    # Bucketing metadata exists only in the catalog. Dropping the external table keeps its files.
    bucketed_df = spark.table(table_name).toDF(*rows.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def removing_staged_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this process staged within the block.

    Wrap an entire job in it, as DataFrames created inside must not be used afterwards.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for staging_dir in _open_scopes.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
