"""Latent user and item factors fitted by alternating least squares (ALS).

Each half step sums the normal equations by key and then solves one small system per key. The sums
are partially aggregated before the shuffle, so a hot key with a third of all rows costs no more
than any other, and ids may use all 64 bits. MLlib's ALS offers neither. The ratings are bucketed
by user, so an iteration shuffles neither the ratings nor the user equations.

Fitting runs at least two iterations and stops once the relative decrease in regularised squared
error is within `tolerance`. The loss is derived from the solved equations, without an extra pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import LIKE_THRESHOLD
from reelfit.models.effects import EffectModel
from reelfit.operators.buckets import BUCKET_KEYS, UserBuckets, bucket_by_user
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sums import collect_aggregates, sum_by_key

DEFAULT_TOLERANCE = 0.01


class Factors(NamedTuple):
    """`rank` latent factors per user and per item, in the columns `user_0`, ... and `item_0`, ...

    `losses` holds the regularised squared error after each iteration.
    """

    users: Lookup
    items: Lookup
    rank: int
    losses: tuple[float, ...] = ()

    def with_affinity(self, df: DataFrame) -> DataFrame:
        """Add `affinity`, the dot product of user and item factors; 0 if either is unknown."""
        dot_product = " + ".join(f"user_{k} * item_{k}" for k in range(self.rank))
        joined = attach(df, self.items, self.users)
        return joined.selectExpr(
            *df.columns, f"coalesce({dot_product}, 0D) AS affinity"
        )


def fit_rating_factors(
    baseline: EffectModel,
    train: DataFrame,
    rank: int = 8,
    penalty: float = 10.0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Factors:
    """Fit factors whose dot product predicts the baseline's rating residuals."""
    buckets, bucketed = bucket_by_user(baseline.needed_of(train))
    predicted = replace(baseline, buckets=buckets).predict(bucketed)
    residuals = predicted.selectExpr(*BUCKET_KEYS, "item_id", "rating - pred AS target")
    observed = buckets.store(residuals).withColumn("weight", F.lit(1.0))
    return _LeastSquares(buckets, observed, rank, penalty).alternate(tolerance)


def fit_implicit_factors(
    train: DataFrame,
    rank: int = 8,
    penalty: float = 10.0,
    tolerance: float = DEFAULT_TOLERANCE,
    alpha: float = 4.0,
) -> Factors:
    """Fit factors whose dot product scores how likely a user is to choose and like a movie.

    This is the implicit-feedback model of Hu, Koren and Volinsky (ICDM 2008): the preference is 1
    for rated pairs and 0 otherwise. The confidence is 1 for unrated pairs, 1 + `alpha` for rated
    pairs and 1 + 3 * `alpha` for liked pairs.
    """
    weight = F.expr(f"if(rating >= {LIKE_THRESHOLD}, 3, 1) * {alpha}D")
    buckets = UserBuckets.of(train)
    pairs = buckets.store(buckets.pairs(train, rating="max"))
    pairs = pairs.withColumns({"weight": weight, "target": weight + 1}).drop("rating")
    return _LeastSquares(buckets, pairs, rank, penalty, unrated_as_zero=True).alternate(
        tolerance
    )


@dataclass(frozen=True)
class _LeastSquares:
    """ALS solver for `observed` pairs stored in `buckets`, each with a `weight` and a `target`.

    With y the fixed side's factors, a pair adds weight * y * y' to the left-hand side of a key's
    normal equations and target * y to the right-hand side. `unrated_as_zero` also adds the Gram
    matrix, the sum of y * y' over the whole fixed side.
    """

    buckets: UserBuckets
    observed: DataFrame
    rank: int
    penalty: float
    unrated_as_zero: bool = False

    def alternate(self, tolerance: float) -> Factors:
        if min(self.rank, self.penalty, tolerance) <= 0:
            raise ValueError(
                "The rank, the penalty and the tolerance must be positive."
            )
        init_exprs = [
            f"xxhash64(item_id, {k}) / pow(2, 64) AS item_{k}" for k in range(self.rank)
        ]
        sums = {
            "n": "1",
            "loss": f"target * target / (weight + {int(self.unrated_as_zero)})",
        }
        totals = {name: f"coalesce(sum({name}), 0)" for name in sums}
        items = Lookup.build(
            sum_by_key(self.observed, ["item_id"], sums), "item_id", **totals
        )
        loss_without_factors = items.totals["loss"]
        items = items.select("n", *init_exprs).with_head("n")
        losses: list[float] = []
        while len(losses) < 2 or losses[-2] - losses[-1] > tolerance * abs(losses[-2]):
            users = self._solve("user", items)
            items = self._solve("item", users).with_head("n")
            user_penalty = self.penalty * users.totals["squares"]
            losses.append(loss_without_factors - items.totals["gain"] + user_penalty)
        users = users.select(*self._columns("user"))
        items = items.select(*self._columns("item"))
        return Factors(users, items, self.rank, tuple(losses))

    def _columns(self, side: str) -> list[str]:
        return [f"{side}_{k}" for k in range(self.rank)]

    def _solve(self, side: str, fixed: Lookup) -> Lookup:
        """Solve for one side's factors, given the `fixed` factors of the other side."""
        other = "item" if side == "user" else "user"
        joined = self.buckets.join(
            fixed.select(*self._columns(other)), self.observed, "inner"
        )
        key = f"{side}_id"
        triu_indices = list(combinations_with_replacement(range(self.rank), 2))
        products = [f"{other}_{j} * {other}_{k}" for j, k in triu_indices]
        shared = np.array([float(self.penalty) * (j == k) for j, k in triu_indices])
        if self.unrated_as_zero and fixed.n_rows:
            shared += collect_aggregates(
                fixed.table, *(f"sum({product})" for product in products)
            )
        sums = {"n": "1"}
        sums |= {
            f"left_{index}": f"weight * {product}"
            for index, product in enumerate(products)
        }
        sums |= {f"right_{k}": f"target * {other}_{k}" for k in range(self.rank)}
        factor_cols = self._columns(side)
        solve = partial(
            _solve_rows, shared=shared, names=[key, "n", "gain", *factor_cols]
        )
        schema = ", ".join(
            [f"{key} long, n long, gain double", *(f"{x} double" for x in factor_cols)]
        )
        totals = {
            "gain": "gain",
            "squares": " + ".join(f"{name} * {name}" for name in factor_cols),
        }
        totals = {name: f"coalesce(sum({expr}), 0)" for name, expr in totals.items()}
        if side == "user":
            equations = self.buckets.sum_by_user(joined, sums)
        else:
            equations = sum_by_key(joined, [key], sums)
        return Lookup.build(equations.mapInArrow(solve, schema), key, **totals)


def _solve_rows(
    batches: Iterator[pa.RecordBatch], shared: np.ndarray, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Solve one symmetric system per row of (key, count, upper triangle, right-hand side).

    The gain is the reduction in the key's regularised squared error that the solution achieves.
    """
    rank = len(names) - 3
    row_idx, col_idx = np.triu_indices(rank)
    for batch in batches:
        sums = np.column_stack([column.to_numpy() for column in batch.columns[2:]])
        lhs = np.empty((len(sums), rank, rank))
        lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = sums[:, :-rank] + shared
        factors = np.linalg.solve(lhs, sums[:, -rank:, None])[:, :, 0]
        gains = (factors * sums[:, -rank:]).sum(axis=1)
        yield pa.record_batch(
            [*batch.columns[:2], *map(pa.array, [gains, *factors.T])], names
        )
