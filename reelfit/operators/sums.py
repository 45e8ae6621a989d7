"""Union and aggregation helpers used by all model fitting code."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelfit.session import get_rows_per_slice

# Shuffling one input row costs about as much as shuffling this many partial sums.
_SUMS_PER_ROW = 6

# Up to this many slices, a table is too small for its partitioning to matter.
_SMALL_TABLE_SLICES = 8

_KEYS_PER_SAMPLED_KEY = 32


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def collect_aggregates(rows: DataFrame, *agg_exprs: str) -> Row:
    """Evaluate SQL aggregates over the whole DataFrame and return them as a single row."""
    (result,) = rows.agg(*map(F.expr, agg_exprs)).collect()
    return result


def sum_by_key(
    rows: DataFrame, keys: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute `sums`, a mapping of output column name to SQL expression."""
    agg_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items())
    return rows.groupBy(*keys).agg(*agg_exprs)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return sum_by_key(
        rows, keys, {name: name for name in rows.columns if name not in keys}
    )


def row_hash_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit row hash that is sensitive to the position of nulls."""
    return f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"


def checksum_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions whose sums form an order-independent checksum of a table.

    These are 1, for the row count, and three 20-bit chunks of the row hash, which are small enough
    to sum without overflow.
    """
    row_hash = row_hash_sql(columns)
    chunks = {
        f"bits_{offset}": f"pmod(shiftright({row_hash}, {offset}), {1 << 20})"
        for offset in (0, 20, 40)
    }
    return {"n": "1", **chunks}


def checksum(rows: DataFrame) -> list[int]:
    """Return the sums of `checksum_exprs` over all columns, starting with the row count."""
    exprs = checksum_exprs(rows.columns).values()
    return list(
        collect_aggregates(rows, *(f"coalesce(sum({expr}), 0)" for expr in exprs))
    )


def should_repartition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    n_sums: int,
    *,
    reshuffled: bool = False,
) -> bool:
    """Return whether to repartition by key, using `HotKeys.gather`, before aggregating.

    Spark partially aggregates within each task and then shuffles one row of sums per key and task.
    With dozens of sums and keys that rarely repeat within a task, that is several times more data
    than the input rows. Current key locality is estimated from a sample of the keys; rows that
    will be `reshuffled` by a join on another key are assumed to have none.
    """
    if n_sums <= _SUMS_PER_ROW or n_rows <= _SMALL_TABLE_SLICES * get_rows_per_slice(
        rows.sparkSession
    ):
        return False
    if reshuffled:
        return True
    sample_df = rows.filter(F.xxhash64(*keys) % _KEYS_PER_SAMPLED_KEY == 0)
    n_partial_rows = sample_df.select(F.spark_partition_id(), *keys).distinct().count()
    return n_partial_rows * _KEYS_PER_SAMPLED_KEY * n_sums > n_rows * _SUMS_PER_ROW
