"""Bucket ratings by user so that they are shuffled only once, however often they are read.

User tables quickly become too large to broadcast. Without bucketing, every join with one would
shuffle all ratings, and every per-user aggregation would shuffle its partial sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup
from reelfit.operators.skew import HotKeys
from reelfit.operators.sums import add_up, collect_aggregates, sum_by_key
from reelfit.session import get_broadcast_threshold, estimate_num_partitions
from reelfit.sources.scratch import stage_in_buckets

# The user ID and its salt. Regular users have salt 0 and hot users have several, starting at 1.
# Neither column is ever null, as null-safe joins ignore bucketing: null users get negative salts.
BUCKET_KEYS = ("_owner", "_lane")

_USER_ID_SQL = "if(_lane < 0, NULL, _owner)"

# Spark rejects tables with more buckets than this.
_MAX_BUCKETS = 100_000


class InPlace(NamedTuple):
    """A table with one row per bucket key, too wide to shuffle. Recomputed on read unless staged."""

    table: DataFrame
    keys: tuple[str, ...] = BUCKET_KEYS

    def select(self, *exprs: str) -> "InPlace":
        """Select the bucket keys and the given columns or SQL expressions."""
        return InPlace(self.table.selectExpr(*BUCKET_KEYS, *exprs))


@dataclass(frozen=True)
class UserBuckets:
    """A salted bucketing scheme on `user_id`. Bucketed rows carry the `BUCKET_KEYS` columns.

    Bucketing is only an optimisation: if a step repartitions the rows, Spark reshuffles as usual.
    """

    hot: HotKeys
    n_buckets: int

    @classmethod
    def of(
        cls, rows: DataFrame, growth: int = 1, counts: DataFrame | None = None
    ) -> "UserBuckets":
        """Create buckets sized for `growth` times the row count, with salts for hot users.

        If `counts` already provides each user's row `count`, `rows` is not scanned.
        """
        n_rows = (
            rows.count()
            if counts is None
            else collect_aggregates(counts, "coalesce(sum(count), 0)")[0]
        )
        n_buckets = estimate_num_partitions(rows.sparkSession, growth * n_rows)
        return cls(HotKeys.of(rows, ["user_id"], counts), min(n_buckets, _MAX_BUCKETS))

    def store(
        self, rows: DataFrame, sort_by: Sequence[str] = (), **derived: Column
    ) -> DataFrame:
        """Stage `rows` as a bucketed table. The `derived` columns are added after the shuffle."""
        if not is_bucketed(rows):
            rows = self._deal(rows, "spark_partition_id() % _salts + 1")
        output = rows.withColumns(derived).drop("user_id")
        return _with_user_id(
            stage_in_buckets(output, BUCKET_KEYS, self.n_buckets, sort_by)
        )

    def keep(self, sums: InPlace) -> InPlace:
        """Materialise a co-partitioned table in its existing buckets, without a shuffle."""
        return InPlace(stage_in_buckets(sums.table, BUCKET_KEYS, self.n_buckets))

    def pairs(self, rows: DataFrame, **merged: str) -> DataFrame:
        """Deduplicate by user and item, and bucket. `merged` maps columns to 'min', 'max' or 'avg'.

        Hot users' duplicates are aggregated before bucketing, so no single pair can skew a task.
        """
        aggregates = [
            F.expr(f"{func}({name}) AS {name}") for name, func in merged.items()
        ]

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.groupBy(*keys).agg(*aggregates)
                if aggregates
                else df.select(*keys).distinct()
            )

        flagged = self.hot.flag(rows.select("user_id", "item_id", *merged), "_is_hot")
        hot_pairs = deduplicate(flagged.filter("_is_hot"), "user_id", "item_id")
        combined = flagged.filter("NOT _is_hot").drop("_is_hot").unionByName(hot_pairs)
        bucketed = self._deal(combined, "pmod(hash(item_id), _salts) + 1")
        return _with_user_id(deduplicate(bucketed, *BUCKET_KEYS, "item_id"))

    def join(
        self, lookup: Lookup | InPlace, rows: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Left or inner join bucketed `rows` with `lookup`, keeping the result bucketed."""
        if isinstance(lookup, InPlace):
            return rows.join(lookup.table.hint("merge"), list(BUCKET_KEYS), how)
        if lookup.is_small:
            return lookup.join(rows, how)
        if lookup.keys == ("user_id",):
            partition_fits = (
                lookup.n_bytes
                <= get_broadcast_threshold(rows.sparkSession) * self.n_buckets
            )
            replicated = self._to_every_lane(lookup.table)
            return rows.join(
                replicated.hint("shuffle_hash" if partition_fits else "merge"),
                list(BUCKET_KEYS),
                how,
            )
        if lookup.head is None:
            return self._send_home(lookup.join(rows, how))
        unmatched = lookup.head.join(rows, "left_anti")
        joined = self._send_home(
            lookup.join_by_shuffle(unmatched, how, probe=unmatched)
        )
        return lookup.head.join(rows, "inner").unionByName(joined)

    def group(
        self, rows: DataFrame, within: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate bucketed rows by user and `within`. The result is also bucketed."""
        unsalted = (
            rows.filter("_lane = 0").groupBy(*BUCKET_KEYS, *within).agg(*aggregates)
        )
        salted = rows.filter("_lane != 0").groupBy("user_id", *within).agg(*aggregates)
        salt_expr = f"pmod(hash({', '.join(within)}), _salts) + 1"
        return _with_user_id(unsalted).unionByName(self._deal(salted, salt_expr))

    def sum_by_user(
        self, rows: DataFrame, sums: Mapping[str, str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Sum bucketed rows by user and `within`. Only hot users' partial sums are shuffled."""
        unsalted, salted = self._sums(rows, sums, within)
        return _with_user_id(unsalted).select(salted.columns).unionByName(salted)

    def sum_in_place(self, rows: DataFrame, sums: Mapping[str, str]) -> InPlace:
        """Sum bucketed rows by user and replicate the totals to each of the user's salts."""
        unsalted, salted = self._sums(rows, sums, ())
        return InPlace(unsalted.unionByName(self._to_every_lane(salted)))

    def _sums(
        self, rows: DataFrame, sums: Mapping[str, str], within: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        per_bucket_key = sum_by_key(rows, [*BUCKET_KEYS, *within], sums)
        partial_sums = _with_user_id(per_bucket_key.filter("_lane != 0")).drop(
            *BUCKET_KEYS
        )
        return per_bucket_key.filter("_lane = 0"), add_up(
            partial_sums, ["user_id", *within]
        )

    def _deal(self, rows: DataFrame, hot_salt_expr: str) -> DataFrame:
        return _with_user_id(self._to_lanes(rows, f"coalesce({hot_salt_expr}, 0)"))

    def _to_every_lane(self, table: DataFrame) -> DataFrame:
        return self._to_lanes(
            table, "explode(nvl2(_salts, sequence(1, _salts), array(0)))"
        )

    def _to_lanes(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        key_cols = {
            "_owner": F.coalesce(
                "user_id", F.lit(0).cast(rows.schema["user_id"].dataType)
            ),
            "_lane": F.expr("nvl2(user_id, _lane, -1 - _lane)"),
        }
        salted = self.hot.with_formula(rows, "_lane", salt_expr).withColumns(key_cols)
        return self._send_home(salted.drop("user_id"))

    def _send_home(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.n_buckets, *BUCKET_KEYS)


def bucket_by_user(
    rows: DataFrame,
    sort_by: Sequence[str] = (),
    *,
    merged: Mapping[str, str] | None = None,
    growth: int = 1,
    counts: DataFrame | None = None,
) -> tuple[UserBuckets, DataFrame]:
    """Return a bucketing scheme for `rows` and the staged rows, sorted for filters on `sort_by`.

    With `merged`, rows are deduplicated by `pairs`. `growth` and `counts` go to `UserBuckets.of`.
    """
    buckets = UserBuckets.of(rows, growth, counts)
    if merged is not None:
        rows = buckets.pairs(rows, **merged)
    return buckets, buckets.store(rows, sort_by)


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether `rows` has the bucket key columns."""
    return {*BUCKET_KEYS} <= {*rows.columns}


def _with_user_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("user_id", F.expr(_USER_ID_SQL))
