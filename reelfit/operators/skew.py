"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelfit.session import get_max_slices, get_rows_per_slice
from reelfit.sources.scratch import checkpoint

SALT_COLUMN = "_salt"

_SAMPLED_ROWS_PER_SLICE = 50


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool,
) -> DataFrame:
    """Equi-join on `keys`, keeping one copy of each key column. Null-safe if `nulls_match`."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def group_for_expensive_udf(
    rows: DataFrame,
    keys: Sequence[str],
    n_groups: int,
    subgroup_cols: Sequence[str] = (),
) -> GroupedData:
    """Repartition and group rows for a compute-heavy Python UDF, so few groups share a task.

    Spark would otherwise size partitions by bytes and coalesce small but expensive groups.
    `subgroup_cols` splits each group into subgroups that stay in the same task.
    """
    spark = rows.sparkSession
    n_partitions = min(4 * max(n_groups, 1), get_max_slices(spark))
    # `toDF` assigns new expression IDs, which the two sides of a cogroup must not share.
    return (
        rows.toDF(*rows.columns)
        .repartition(n_partitions, *keys)
        .groupBy(*keys, *subgroup_cols)
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, with the number of salts for each."""

    keys: tuple[str, ...]
    table: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ) -> "HotKeys":
        """Detect the keys that have more rows than fit in one slice.

        Sampling is sufficient because it affects partitioning but never results. At most four keys
        per shuffle partition are kept, which limits the broadcast size; any key cut by this limit
        has less than a quarter of an average partition's rows.

        If `counts` provides a precomputed `count` per key, `rows` is not scanned.
        """
        spark = rows.sparkSession
        max_slices = get_max_slices(spark)
        threshold = get_rows_per_slice(spark)
        if counts is None:
            threshold = min(_SAMPLED_ROWS_PER_SLICE, threshold)
            sample = rows.select(*keys).sample(
                threshold / get_rows_per_slice(spark), seed=0
            )
            counts = sample.groupBy(*keys).count()
        hot_counts = counts.filter(F.col("count") > threshold)
        salts_expr = f"int(least(ceil(count / {threshold}), {max_slices})) AS _salts"
        top_keys = (
            hot_counts.orderBy(F.desc("count"))
            .limit(max_slices)
            .selectExpr(*keys, salts_expr)
        )
        return cls(tuple(keys), checkpoint(top_keys))

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the row's key is hot."""
        return self.with_formula(rows, name, "_salts IS NOT NULL")

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column. Keys that are not hot always get salt 0.

        The salt is derived from the partition ID. This spreads out even exact duplicates and,
        unlike a random salt, is deterministic across task retries.
        """
        return self.with_formula(
            rows, SALT_COLUMN, "spark_partition_id() % coalesce(_salts, 1)"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self.with_formula(
            rows, SALT_COLUMN, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, spreading each hot key across several partitions."""
        return self.salt(rows).repartition(*self.keys, SALT_COLUMN).drop(SALT_COLUMN)

    def with_formula(self, rows: DataFrame, name: str, expr: str) -> DataFrame:
        """Add a column from a SQL expression on `_salts`, the key's salt count (null if not hot)."""
        joined = join_on_keys(
            rows, F.broadcast(self.table), self.keys, "left", nulls_match=True
        )
        return joined.withColumn(name, F.expr(expr)).drop("_salts")
