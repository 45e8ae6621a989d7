"""Point-in-time running sums and maxima over each key's strictly earlier rows.

A plain window would send all rows of a hot key, or of the whole table, to one task, and would
reshuffle the table for each set of keys. Instead, time is split into *spans* with roughly equal
row counts, and the rows are bucketed by span once. Only the per-key totals of each span are then
shuffled and accumulated, and a window within each span adds the remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelfit.operators.sums import stack
from reelfit.session import get_rows_per_slice, small_tasks
from reelfit.sources.scratch import checkpoint, stage_in_buckets

_SAMPLED_ROWS_PER_SPAN = 100

# Oversample, because a small table is split into shorter spans, one per core.
_OVERSAMPLED_ROWS_PER_SPAN = 10 * _SAMPLED_ROWS_PER_SPAN

# Longer spans have fewer totals to shuffle, but a task sorts its span once for each set of keys.
_SLICES_PER_SPAN = 2

# Limits the size of the sample collected to the driver. Beyond this, spans get longer instead.
_MAX_SPANS = 50_000

# Columns added to staged rows. The first is the bucketing column.
_PARTITION_KEYS = ("_bucket", "_span")


@dataclass(frozen=True)
class Timeline:
    """A range partitioning of the non-null integer column `time` into spans at sorted `bounds`.

    Each bound forms its own odd-numbered span. A hot timestamp appears as repeated bounds; since
    its rows do not contribute to each other's aggregates, they are salted across adjacent buckets.
    """

    time: str
    bounds: tuple[int, ...]

    @classmethod
    def of(cls, rows: DataFrame, time_col: str) -> "Timeline":
        """Estimate span bounds from a sample, which affects partitioning but never results.

        `rows` is scanned once: the sample size estimates the row count, and a subsample provides
        the bounds.
        """
        spark = rows.sparkSession
        rows_per_span = _SLICES_PER_SPAN * get_rows_per_slice(spark)
        samples_per_span = min(_OVERSAMPLED_ROWS_PER_SPAN, rows_per_span)
        sample_df = checkpoint(
            rows.select(time_col).sample(samples_per_span / rows_per_span, seed=0)
        )
        n_sampled = sample_df.count()
        required_spans = n_sampled // samples_per_span + 1
        n_spans = min(
            max(required_spans, spark.sparkContext.defaultParallelism), _MAX_SPANS
        )
        fraction = min(_SAMPLED_ROWS_PER_SPAN * n_spans / max(n_sampled, 1), 1.0)
        times = np.sort(sample_df.sample(fraction, seed=0).toArrow()[time_col])
        step = len(times) // n_spans + 1
        return cls(time_col, tuple(times[step::step].tolist()))

    def store(self, rows: DataFrame) -> DataFrame:
        """Stage `rows` bucketed by span. Keep the added columns to avoid a later reshuffle."""
        if not _has_partition_keys(rows):
            rows = self._with_places(rows)
        with small_tasks(rows.sparkSession):
            return stage_in_buckets(
                self._to_buckets(rows), ["_bucket"], self._n_buckets
            )

    def span_totals(
        self,
        bucketed: DataFrame,
        keys: Sequence[str],
        sums: Mapping[str, str],
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Compute `sums` and `maxima` per key and span from `store` output or finer totals."""
        return bucketed.groupBy(*_PARTITION_KEYS, *keys).agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
            *(
                F.expr(f"max({expr}) AS {name}")
                for name, expr in (maxima or {}).items()
            ),
        )

    def with_past(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        sums: Mapping[str, str],
        maxima: Mapping[str, str] | None = None,
        per_span: DataFrame | None = None,
    ) -> DataFrame:
        """Add the `sums` and `maxima` of SQL expressions over each key's strictly earlier rows.

        With no earlier rows, sums are 0 and maxima are null. If `keys` is empty, the whole table
        is one group. `rows` is not shuffled if it derives from `store`. It is scanned a second
        time to compute `span_totals`, unless these are passed as `per_span`.
        """
        exprs = {**sums, **(maxima or {})}
        agg_fns = {name: F.sum if name in sums else F.max for name in exprs}
        bucketed = rows if _has_partition_keys(rows) else self.store(rows)
        row_values = bucketed.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        )

        def accumulate(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: agg_fns[name](name).over(window) for name in exprs}
            )

        if per_span is None:
            per_span = self.span_totals(bucketed, keys, sums, maxima)
        prior_totals = accumulate(per_span, _preceding_window("_span", keys))
        seed_rows = prior_totals.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in exprs)
        )

        # Seed rows hold a key's totals from earlier spans. Their time is null, so they sort first.
        seeded = stack(row_values, self._to_buckets(seed_rows))
        running_totals = accumulate(
            seeded, _preceding_window(self.time, [*_PARTITION_KEYS, *keys])
        )
        filled = running_totals.withColumns({name: F.zeroifnull(name) for name in sums})
        return filled.filter(F.col(self.time).isNotNull()).select(*rows.columns, *exprs)

    @property
    def _n_buckets(self) -> int:
        return len(self.bounds) + 1

    def _to_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._n_buckets, "_bucket")

    def _with_places(self, rows: DataFrame) -> DataFrame:
        bounds = _array_literal(self.bounds)
        labels = _find_bucket_labels(rows.sparkSession, self._n_buckets)
        steps = ", ".join(
            str(1 << bit) for bit in range(len(self.bounds).bit_length(), -1, -1)
        )
        # Binary search for the number of bounds that precede the row's time.
        span = (
            f"aggregate(array({steps}), 0, "
            f"(n, step) -> if(get({bounds}, n + step - 1) < {self.time}, n + step, n), "
            f"n -> 2 * n + int(get({bounds}, n) <=> {self.time}))"
        )
        _, counts = np.unique(self.bounds, return_counts=True)
        n_salts = f"get({_array_literal(np.repeat(counts + 1, counts).tolist())}, int(_span DIV 2))"
        # Include the partition ID in the hash so that even exact duplicates are spread out.
        salt = f"if(_span % 2 = 1, pmod(hash(spark_partition_id(), *), {n_salts}), 0)"
        bucket = f"get({_array_literal(labels)}, int((_span DIV 2 + {salt}) % {len(labels)}))"
        return rows.withColumn("_span", F.expr(span)).withColumn(
            "_bucket", F.expr(bucket)
        )


def _has_partition_keys(rows: DataFrame) -> bool:
    return {*_PARTITION_KEYS} <= {*rows.columns}


def _find_bucket_labels(spark: SparkSession, n_buckets: int) -> list[int]:
    """Find integers that hash to distinct buckets; sequential IDs would collide and cause skew."""
    candidates = spark.range(20 * n_buckets, numPartitions=1)
    labels = candidates.groupBy(F.pmod(F.hash("id"), n_buckets)).agg(
        F.min("id").alias("label")
    )
    return sorted(row.label for row in labels.collect())


def _array_literal(values: Sequence[int]) -> str:
    return f"from_json('{list(values)}', 'array<bigint>')"


def _preceding_window(order_col: str, partition_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
