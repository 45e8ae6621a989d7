"""Exact ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.numbers import quantize_score
from reelfit.operators.lookup import Lookup
from reelfit.session import get_max_slices, get_rows_per_slice
from reelfit.sources.scratch import stage

Order = Sequence[Column | str]


def order_by_score_desc(score_col: str, tie_breaker: str = "item_id") -> Order:
    """Return a sort order by descending quantized score, with ties broken by ascending ID."""
    return [quantize_score(F.col(score_col)).desc(), tie_breaker]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the row number limit in each task before the shuffle, so a skewed group shuffles
    at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    weight: str = "1",
    at_most: int | None = None,
) -> DataFrame:
    """Add `position`, the weight of the group's preceding rows, and `group_size`, its total weight.

    Groups that fit in one task use a window. Larger groups are range-partitioned by `order` and
    numbered in parallel. If `group_cols` is empty, the whole table is one group. `df` is scanned
    more than once unless `at_most`, an upper bound on rows per group, shows that all groups fit.
    """
    max_rows = get_rows_per_slice(df.sparkSession)
    if at_most is not None and at_most <= max_rows:
        return _position_by_window(df, group_cols, order, weight)
    if not group_cols:
        if (n_rows := df.count()) <= max_rows:
            return _position_by_window(df, group_cols, order, weight)
        return _position_by_slices(df, group_cols, order, weight, n_rows)
    large_counts = df.groupBy(*group_cols).count().filter(F.col("count") > max_rows)
    large_groups = Lookup.build(large_counts, *group_cols, n_rows="sum(count)").select()
    if large_groups.n_rows == 0:
        return _position_by_window(df, group_cols, order, weight)
    regular_df, skewed_df = (
        large_groups.join(df, how) for how in ("left_anti", "left_semi")
    )
    sliced = _position_by_slices(
        skewed_df, group_cols, order, weight, large_groups.totals["n_rows"]
    )
    return _position_by_window(regular_df, group_cols, order, weight).unionByName(
        sliced
    )


def _position_by_window(
    df: DataFrame, group_cols: Sequence[str], order: Order, weight: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_weight = F.expr(weight)
    return df.withColumns(
        {
            "position": F.sum(row_weight).over(running_window) - row_weight,
            "group_size": F.sum(row_weight).over(full_window),
        }
    )


def _position_by_slices(
    df: DataFrame, group_cols: Sequence[str], order: Order, weight: str, n_rows: int
) -> DataFrame:
    spark = df.sparkSession
    n_slices = min(n_rows // get_rows_per_slice(spark) + 1, get_max_slices(spark))
    # Break ties by source partition, or duplicate rows would all land in the same range.
    tagged = df.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(
        n_slices, *group_cols, *order, "_origin"
    ).drop("_origin")
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_key = (*group_cols, "_slice")
    weights = sliced.groupBy(*slice_key).agg(F.expr(f"sum({weight}) AS _weight"))
    offsets = _position_by_window(weights, group_cols, ["_slice"], "_weight")
    offsets = Lookup.build(offsets, *slice_key).select(
        "position AS _start", "group_size"
    )
    local_positions = _position_by_window(sliced, slice_key, order, weight).drop(
        "group_size"
    )
    joined = offsets.join(local_positions, "inner", probe=sliced)
    return joined.withColumn("position", F.expr("_start + position")).drop(
        "_slice", "_start"
    )
