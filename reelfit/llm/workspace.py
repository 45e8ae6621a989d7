"""Temporary storage for large intermediate tables, freed once an operator no longer needs them."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelfit.session import temporary_settings
from reelfit.sources.scratch import make_scratch_path

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Values can be megabytes each, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Workspace:
    """Context manager that stages tables in the shared scratch directory and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard(*self._folders)

    def stage(self, *parts: DataFrame) -> DataFrame:
        """Append `parts` to one table sequentially, so only one part's shuffle is on disk at once."""
        path = make_scratch_path(self._spark, "corpus")
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            for part in parts:
                part.write.mode("append").options(**_PARQUET_OPTIONS).parquet(path)
        table = self._spark.read.schema(parts[0].schema).parquet(path)
        self._folders[table] = path
        return table

    def stage_in_buckets(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Like `stage`, but bucketed by `key`. Identically bucketed tables join without a shuffle.

        Each task writes one file per bucket it has rows for, so repartition `df` first.
        """
        path = make_scratch_path(self._spark, "corpus")
        table_name = f"reelfit_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").options(path=path, **_PARQUET_OPTIONS)
        writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(table_name)
        # Bucketing requires a catalog entry, but the DataFrame keeps the bucket spec after the drop.
        table = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        self._folders[table] = path
        return table

    def keep(self, *parts: DataFrame) -> DataFrame:
        """Like `stage`, but for a result table that must not be deleted on exit."""
        table = self.stage(*parts)
        del self._folders[table]
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace has staged."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
