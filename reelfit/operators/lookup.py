"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from reelfit.operators.skew import SALT_COLUMN, HotKeys, join_on_keys
from reelfit.operators.sums import collect_aggregates
from reelfit.session import get_broadcast_threshold, get_shuffle_partitions
from reelfit.sources.scratch import checkpoint

_BYTES_PER_VALUE = 8
_BYTES_PER_HASH_ENTRY = 32

# Broadcasting a head costs a second input scan, so it must match at least this fraction of rows.
_MIN_HEAD_SHARE = 0.5


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics that determine its join strategy.

    A small table is broadcast, which avoids shuffling the input. A large one uses a shuffle join
    with the input's hot keys salted. If it has a `head`, a small subset that matches most input
    rows, the head is broadcast and only the remaining rows are shuffled. Joins are null-safe.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    varying_bytes: Mapping[str, int]
    has_null_key: bool
    totals: Mapping[str, Any]
    head: "Lookup | None" = None

    @classmethod
    def of(cls, table: DataFrame, *keys: str, **totals: str) -> "Lookup":
        """Create a lookup from a table that is cheap to rescan.

        `totals` are extra SQL aggregates to compute along with the size statistics.
        """
        size_exprs = {
            column.name: f"coalesce(sum({size_sql}), 0)"
            for column in table.schema
            if (size_sql := _variable_size_sql(column.name, column.dataType))
        }
        null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
        agg_exprs = (
            "count(*)",
            f"count_if({null_key_sql}) > 0",
            *size_exprs.values(),
            *totals.values(),
        )
        n_rows, has_null_key, *values = collect_aggregates(table, *agg_exprs)
        sizes = dict(zip(size_exprs, values[: len(size_exprs)], strict=True))
        total_values = dict(zip(totals, values[len(size_exprs) :], strict=True))
        return cls(table, keys, n_rows, sizes, has_null_key, total_values)

    @classmethod
    def build(cls, table: DataFrame, *keys: str, **totals: str) -> "Lookup":
        """Checkpoint a table to shared storage and create a lookup from the result."""
        return cls.of(checkpoint(table), *keys, **totals)

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the table as the build side of a hash join."""
        row_bytes = _BYTES_PER_HASH_ENTRY + _BYTES_PER_VALUE * len(self.table.columns)
        return self.n_rows * row_bytes + sum(self.varying_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.table.sparkSession)

    @property
    def leaves_rows_in_place(self) -> bool:
        """Whether a join avoids shuffling all or most of the input rows."""
        return self.is_small or self.head is not None

    def with_head(self, count_col: str) -> "Lookup":
        """Add a broadcast head of the most frequent keys to a large table, if worthwhile.

        `count_col` holds the number of input rows for each key.
        """
        if self.is_small:
            return self
        max_head_keys = (
            self.n_rows
            * get_broadcast_threshold(self.table.sparkSession)
            // self.n_bytes
        )
        (total,) = collect_aggregates(self.table, f"sum({count_col})")
        frequent = self.table.filter(F.col(count_col) > total / max(max_head_keys, 1))
        head = Lookup.build(
            frequent, *self.keys, served=f"coalesce(sum({count_col}), 0)"
        )
        use_head = head.is_small and head.totals["served"] >= _MIN_HEAD_SHARE * total
        return replace(self, head=head if use_head else None)

    def select(self, *exprs: str) -> "Lookup":
        """Return a lookup with the same keys and the given value columns or SQL expressions."""
        table = self.table.selectExpr(*self.keys, *exprs)
        head = self.head and self.head.select(*exprs)
        variable_cols = [
            c.name for c in table.schema if _variable_size_sql(c.name, c.dataType)
        ]
        if not {*variable_cols} <= {*self.keys, *exprs}:
            return replace(Lookup.of(table, *self.keys), totals=self.totals, head=head)
        sizes = {name: self.varying_bytes[name] for name in variable_cols}
        return replace(self, table=table, varying_bytes=sizes, head=head)

    def rename(self, **names: str) -> "Lookup":
        """Return a lookup with key or value columns renamed, given as `old="new"`."""
        return replace(
            self,
            table=self.table.withColumnsRenamed(names),
            keys=tuple(names.get(key, key) for key in self.keys),
            varying_bytes={
                names.get(old, old): size for old, size in self.varying_bytes.items()
            },
            head=self.head and self.head.rename(**names),
        )

    def keyed_by(self, key: str) -> "Lookup":
        """Use `key` as the join key, dropping null keys. The old size is kept as an upper bound."""
        table = self.table.filter(F.col(key).isNotNull())
        return replace(self, table=table, keys=(key,), has_null_key=False, head=None)

    def for_keys_of(self, df: DataFrame) -> "Lookup":
        """Prune a large lookup to the keys in `df`, if those keys are small enough to broadcast.

        The table is then scanned with a broadcast semi join instead of being shuffled.
        """
        if self.is_small:
            return self
        key_filter = Lookup.of(df.select(*self.keys), *self.keys)
        if not key_filter.is_small:
            return self
        return Lookup.build(key_filter.join(self.table, "left_semi"), *self.keys)

    def join(
        self, df: DataFrame, how: str = "left", probe: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` with the table. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

        Pass `probe`, a cheaper DataFrame with the same keys as `df`, to detect hot keys from it.
        """
        if self.is_small:
            table = F.broadcast(self.table)
            return join_on_keys(
                df, table, self.keys, how, nulls_match=self.has_null_key
            )
        probe = df if probe is None else probe
        if self.head is None:
            return self.join_by_shuffle(df, how, probe)
        tail_df, probe = (self.head.join(table, "left_anti") for table in (df, probe))
        joined = self.join_by_shuffle(tail_df, how, probe)
        if how == "left_anti":
            return joined
        return self.head.join(df, "inner" if how == "left" else how).unionByName(joined)

    def join_by_shuffle(self, df: DataFrame, how: str, probe: DataFrame) -> DataFrame:
        """Run a salted shuffle join, for rows that the broadcast head does not match."""
        spark = df.sparkSession
        hot_keys = HotKeys.of(probe, self.keys)
        partition_fits = self.n_bytes <= get_broadcast_threshold(
            spark
        ) * get_shuffle_partitions(spark)
        table = hot_keys.replicate(self.table).hint(
            "shuffle_hash" if partition_fits else "merge"
        )
        keys = (*self.keys, SALT_COLUMN)
        joined = join_on_keys(
            hot_keys.salt(df), table, keys, how, nulls_match=self.has_null_key
        )
        return joined.drop(SALT_COLUMN)


def attach(
    df: DataFrame, *lookups: Lookup, probe: DataFrame | None = None
) -> DataFrame:
    """Left join `df` with each lookup; value columns are null for unmatched keys."""
    joined = df
    for lookup in lookups:
        joined = lookup.join(joined, probe=df if probe is None else probe)
    return joined


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for a value's size in bytes beyond its fixed slot, or None if fixed-width."""

    def nested_size_sql(child: str, child_type: DataType) -> str:
        return f"{_BYTES_PER_VALUE}L + coalesce({_variable_size_sql(child, child_type) or 0}, 0)"

    match data_type:
        case StringType() | BinaryType():
            return f"octet_length({expr})"
        case StructType():
            return " + ".join(
                nested_size_sql(f"{expr}.{field.name}", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            return f"{_BYTES_PER_VALUE}L * (2 + array_size({expr}))"
        case ArrayType(elementType=element_type):
            return f"aggregate({expr}, 0L, (_sum, _part) -> _sum + {nested_size_sql('_part', element_type)})"
        case AtomicType():
            return None
    raise TypeError(f"Cannot measure {expr} of type {data_type.simpleString()}.")
