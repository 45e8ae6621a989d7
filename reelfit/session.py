"""Spark session configuration and execution helpers."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.reelfit.broadcastBytes"
SLICE_ROWS_KEY = "spark.reelfit.sliceRows"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_ACTIONS = 8
_SLICES_PER_PARTITION = 8

_TASK_BYTES_PER_SLICE_ROW = 64
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Recommended settings that can only be applied at session startup.
RECOMMENDED_SETTINGS = {
    # Iterative fits write a checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The library runs many similar jobs, so cache more generated code and skip call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the Spark UI; use the event log to inspect a job.
    "spark.ui.enabled": "false",
}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target rows per task for one key; larger groups are split into slices."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles whose small partitions Spark cannot coalesce.

    Uses the session setting. If it is unset in local mode, uses the core count instead of 200.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum slices per key: several per partition, so they hash evenly."""
    return 4 * get_shuffle_partitions(spark)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate a partition count for `n_rows` that uses all cores with a few slices per task."""
    n_slices = n_rows // get_rows_per_slice(spark) + 1
    min_partitions = min(spark.sparkContext.defaultParallelism, 2 * n_slices)
    return max(n_slices // _SLICES_PER_PARTITION + 1, min_partitions)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local Spark session for experimentation and tests."""
    defaults = {
        "spark.driver.memory": memory,
        SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Local files are cheap to open, so split even small tables across cores.
        "spark.sql.files.openCostInBytes": str(256 << 10),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("reelfit")
    return builder.config(
        map=RECOMMENDED_SETTINGS | defaults | dict(settings or {})
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session within a `with` block and restore the old values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file scan and shuffle partition sizes at a few slices per task.

    Spark sizes tasks by compressed bytes. A rating is about 6 bytes compressed but about 100 in a
    sort or hash table. Session settings that are already below the cap are preserved.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = _TASK_BYTES_PER_SLICE_ROW * get_rows_per_slice(spark)
    settings = {
        key: str(min(to_bytes(spark.conf.get(key)), max_bytes))
        for key in _TASK_SIZE_KEYS
    }
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or str(
        get_max_slices(spark)
    )
    with temporary_settings(
        spark, settings | {_INITIAL_PARTITIONS_KEY: initial_partitions}
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so they can be cancelled together.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
