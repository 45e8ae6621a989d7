"""Additive effect models: prediction = mean + item effect + user effect + ...

Terms are fitted once, in order, each on the residuals of the previous terms:

    effect[key] = sum(rating - mean - previous effects) / (row count of key + lam)

The regularisation parameter `lam` shrinks effects with few ratings towards zero. A model is fitted
for any number of `lam` values at once, so a whole grid takes as many passes over the ratings as a
single fit: one per term.

Expressions are built as SQL strings. A grid has thousands of operators, and creating a `Column`
for each would take more JVM calls than running a small job.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import double, sql_double
from reelfit.operators.buckets import InPlace, UserBuckets, is_bucketed
from reelfit.operators.enrich import build_movie_lookup
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.skew import HotKeys
from reelfit.operators.sums import stack, sum_by_key, should_repartition_by_key
from reelfit.sources.tables import filter_rated

SqlExpr = str

# Regularisation strength used when `lam` is not tuned.
DEFAULT_LAM = 3.0


@dataclass(frozen=True)
class Term:
    """A model term with one effect per distinct value of `keys`. `name` prefixes its columns.

    The keys are columns of the input, unless a `source` lookup is given to join them from.
    """

    name: str
    keys: tuple[str, ...]
    source: Lookup | None = field(default=None, compare=False)

    @property
    def n(self) -> str:
        """The name of the column that holds each key's training row count."""
        return f"{self.name}_n"

    @property
    def is_personal(self) -> bool:
        """Whether the term is keyed by user, implying high cardinality and few rows per key."""
        return "user_id" in self.keys

    def within(self, column: str) -> "Term":
        """Return a copy that is fitted separately for each value of `column`."""
        return replace(self, keys=(column, *self.keys))

    def from_catalogue(self, movies: DataFrame) -> "Term":
        """Return a copy that joins its keys from `movies`, only in passes that need them."""
        return replace(self, source=build_movie_lookup(movies, *self.keys))

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Join the term's key columns to `df` from `source` if they are missing."""
        if self.source is None or {*self.keys} <= {*df.columns}:
            return df
        return self.source.join(df)


ITEM = Term("item", ("item_id",))
USER = Term("user", ("user_id",))
GENRES = Term("genres", ("genres",))
YEAR = Term("rating_year", ("rating_year",))


@dataclass(frozen=True)
class FittedTerm:
    """A term's lookup table and, for each `lam`, the SQL expression for its effect."""

    lookup: Lookup | InPlace
    effects: Mapping[float, SqlExpr]


@dataclass(frozen=True)
class EffectModel:
    """A global mean and fitted terms. An optional `lam` may be omitted if the model has only one.

    Rows stored in the model's `buckets` are fitted and scored without a shuffle. A grid of user
    effects then applies only to rows in those buckets, and is materialised only on request.
    """

    mu: float | None
    n_rows: int
    lams: tuple[float, ...]
    terms: Mapping[Term, FittedTerm]
    buckets: UserBuckets | None = None

    @classmethod
    def from_totals(
        cls,
        term: Term,
        totals: DataFrame,
        lams: Iterable[float],
        mu: float | None = None,
    ) -> "EffectModel":
        """Build a single-term model from each key's row count `n` and rating sum `total`.

        These two aggregates are sufficient to fit the first term for any `lam`. The global mean
        is also derived from them, unless `mu` overrides it.
        """
        lams = tuple(lams)
        if not lams or min(lams) < 0:
            raise ValueError(
                f"Expected one or more shrinkages of at least 0, got {lams}."
            )
        lookup = Lookup.build(
            totals, *term.keys, n="sum(n)", mean="sum(total) / sum(n)"
        )
        mu = lookup.totals["mean"] if mu is None else mu
        residual_sum = f"total - n * {sql_double(mu)} AS {term.name}_sum"
        lookup = lookup.with_head("n").select(f"n AS {term.n}", residual_sum)
        effects = {lam: shrunk_mean(f"{term.name}_sum", term.n, lam) for lam in lams}
        return cls(
            mu, lookup.totals["n"] or 0, lams, {term: FittedTerm(lookup, effects)}
        )

    def extend(
        self, train: DataFrame, term: Term, **extra_sums: SqlExpr
    ) -> "EffectModel":
        """Fit another term on this model's residuals, also storing `extra_sums` in its table."""
        sum_cols = {lam: f"_sum_{index}" for index, lam in enumerate(self.lams)}
        residuals = {
            name: f"rating - {self.prediction(lam)}" for lam, name in sum_cols.items()
        }
        sums = {term.n: "1", **extra_sums, **residuals}
        train = term.with_keys(filter_rated(train))
        joined = self.attach(train)
        if term.is_personal and not self._is_in_buckets(train):
            shuffle_free = all(
                fitted.lookup.leaves_rows_in_place for fitted in self.terms.values()
            )
            if should_repartition_by_key(
                train, term.keys, self.n_rows, len(sums), reshuffled=not shuffle_free
            ):
                joined = HotKeys.of(train, term.keys).gather(joined)

        # Pack a grid's effects into one array column: joins compile and run much faster than with
        # one column per effect.
        name = f"{term.name}_effects"
        exprs = [shrunk_mean(sum_cols[lam], term.n, lam) for lam in self.lams]
        if len(exprs) == 1:
            packed, effects = exprs[0], {self.lam: name}
        else:
            packed = f"array({', '.join(exprs)})"
            effects = {lam: f"{name}[{index}]" for index, lam in enumerate(self.lams)}
        table = self._summed(
            joined, term, sums, [term.n, *extra_sums, f"{packed} AS {name}"]
        )
        return self.with_term(term, FittedTerm(table, effects))

    def with_term(self, term: Term, fitted: FittedTerm) -> "EffectModel":
        """Return a copy with an already fitted term added or replaced."""
        return replace(self, terms={**self.terms, term: fitted})

    def with_stored_users(self) -> "EffectModel":
        """Materialise the user effects so that repeated passes do not recompute them."""
        users = self.terms[USER]
        if not isinstance(users.lookup, InPlace):
            return self
        return self.with_term(
            USER, replace(users, lookup=self.buckets.keep(users.lookup))
        )

    def only(self, *terms: Term) -> "EffectModel":
        """Return a copy restricted to `terms`."""
        selected = {
            term: fitted for term, fitted in self.terms.items() if term in terms
        }
        return replace(self, terms=selected)

    def for_keys_of(self, df: DataFrame) -> "EffectModel":
        """Return a copy with its large lookup tables pruned to the keys in the small batch `df`."""
        terms = {
            term: replace(fitted, lookup=fitted.lookup.for_keys_of(term.with_keys(df)))
            for term, fitted in self.terms.items()
        }
        return replace(self, terms=terms)

    def at(self, *lams: float) -> "EffectModel":
        """Return a copy restricted to `lams`, with narrower tables and new effect expressions."""
        lams, terms = tuple(dict.fromkeys(lams)), {}
        for term, fitted in self.terms.items():
            effects = {
                lam: f"{term.name}_effects_{index}" for index, lam in enumerate(lams)
            }
            value_cols = (
                name for name in fitted.lookup.table.columns if name not in term.keys
            )
            other_cols = [
                name
                for name in value_cols
                if not name.startswith(f"{term.name}_effects")
            ]
            effect_exprs = (
                f"{fitted.effects[lam]} AS {name}" for lam, name in effects.items()
            )
            terms[term] = FittedTerm(
                fitted.lookup.select(*other_cols, *effect_exprs), effects
            )
        return replace(self, lams=lams, terms=terms)

    @property
    def lam(self) -> float:
        """The regularisation strength of a model that has exactly one."""
        if len(self.lams) != 1:
            raise ValueError(
                f"The model has {len(self.lams)} shrinkages; say which one is meant."
            )
        return self.lams[0]

    def n_keys(self, term: Term) -> int:
        """Return the number of distinct keys of `term` seen in training."""
        return self.terms[term].lookup.n_rows

    def effect(
        self, term: Term, lam: float | None = None, *, min_n: int | None = None
    ) -> SqlExpr:
        """Return the SQL for a row's effect after `attach`; null for keys unseen in training.

        With `min_n`, the effect is 0 for unseen keys and keys with fewer than `min_n` rows.
        """
        effect = self.terms[term].effects[self.lam if lam is None else lam]
        return effect if min_n is None else f"if({term.n} >= {min_n}, {effect}, 0D)"

    def residual_sum(self, term: Term, lam: float | None = None) -> SqlExpr:
        """Return the SQL for the residual sum from which a row's effect was computed."""
        lam = self.lam if lam is None else lam
        return f"({self.effect(term, lam)} * ({term.n} + {sql_double(lam)}))"

    def prediction(
        self, lam: float | None = None, *, unseen_as_zero: bool = False
    ) -> SqlExpr:
        """Return the SQL for a row's prediction after `attach`, not clipped to the rating scale."""
        min_n = 1 if unseen_as_zero else None
        effects = [self.effect(term, lam, min_n=min_n) for term in self.terms]
        return f"({' + '.join([sql_double(self.mu), *effects])})"

    def needed_of(self, df: DataFrame) -> DataFrame:
        """Select only the ids, the rating and the model's other key columns from `df`."""
        required_cols = {"user_id", "item_id", "rating"}.union(
            *(term.keys for term in self.terms)
        )
        return df.select(*(name for name in df.columns if name in required_cols))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join every term's table to `df`, so the model's expressions can be evaluated on it."""
        for term in self.terms:
            df = term.with_keys(df)
        lookups = [fitted.lookup for fitted in self.terms.values()]
        if not self._is_in_buckets(df):
            return attach(df, *lookups)
        for lookup in lookups:
            df = self.buckets.join(lookup, df)
        return df

    def predict(self, df: DataFrame, *, unseen_as_zero: bool = True) -> DataFrame:
        """Add `pred`, and for each term `<name>_effect` and `<name>_n`, which is null if unseen."""
        min_n = 1 if unseen_as_zero else None
        return self.attach(df).selectExpr(
            *df.columns,
            *(term.n for term in self.terms),
            *(
                f"{self.effect(term, min_n=min_n)} AS {term.name}_effect"
                for term in self.terms
            ),
            f"{self.prediction(unseen_as_zero=unseen_as_zero)} AS pred",
        )

    def lookup(
        self, term: Term, lam: float | None = None, **extra_exprs: SqlExpr
    ) -> Lookup:
        """Return a lookup of the term's keys, `n`, `effect` and any `extra_exprs` on its table."""
        exprs = {"n": term.n, "effect": self.effect(term, lam), **extra_exprs}
        return self.terms[term].lookup.select(
            *(f"{sql} AS {name}" for name, sql in exprs.items())
        )

    def table(
        self, term: Term, lam: float | None = None, **extra_exprs: SqlExpr
    ) -> DataFrame:
        """Return the result of `lookup` as a DataFrame."""
        return self.lookup(term, lam, **extra_exprs).table

    def listing(self) -> DataFrame:
        """Return all effects as term, key_id, n, effect and mu. Each term must have a single key."""
        tables = {term: self.table(term) for term in self.terms}
        return union_term_tables(tables).withColumn("mu", double(self.mu))

    def _is_in_buckets(self, df: DataFrame) -> bool:
        return self.buckets is not None and is_bucketed(df)

    def _summed(
        self,
        df: DataFrame,
        term: Term,
        sums: Mapping[str, SqlExpr],
        exprs: Sequence[SqlExpr],
    ) -> Lookup | InPlace:
        """Build the term's table by aggregating `sums` per key and selecting `exprs` from them."""
        if term.keys != USER.keys or not self._is_in_buckets(df):
            totals = sum_by_key(df, term.keys, sums)
        elif len(self.lams) == 1:
            totals = self.buckets.sum_by_user(df, sums)
        else:
            return self.buckets.sum_in_place(df, sums).select(*exprs)
        return Lookup.build(totals.selectExpr(*term.keys, *exprs), *term.keys)


def shrunk_mean(total: SqlExpr, n: SqlExpr, lam: float) -> SqlExpr:
    """Return the SQL for a mean shrunk towards zero by a pseudo-count of `lam`."""
    return f"(({total}) / ({n} + {sql_double(lam)}))"


def aggregate_ratings(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rating count `n` and rating sum `total` per key."""
    return sum_by_key(filter_rated(df), keys, {"n": "1", "total": "rating"})


def union_term_tables(tables: Mapping[Term, DataFrame]) -> DataFrame:
    """Union the tables of several terms, replacing each key column with `term` and `key_id`."""
    labelled = (
        table.withColumnRenamed(*term.keys, "key_id").select(
            F.lit(term.name).alias("term"), "*"
        )
        for term, table in tables.items()
    )
    return stack(*labelled)


def fit_effects(
    train: DataFrame,
    terms: Sequence[Term],
    lams: Iterable[float] = (0.0,),
    mu: float | None = None,
    buckets: UserBuckets | None = None,
) -> EffectModel:
    """Fit `terms` in order for each of `lams`, relative to `mu` (default: the training mean)."""
    first, *remaining = terms
    totals = aggregate_ratings(first.with_keys(train), *first.keys)
    model = replace(EffectModel.from_totals(first, totals, lams, mu), buckets=buckets)
    for term in remaining:
        model = model.extend(train, term)
    return model


def fit_baseline(train: DataFrame, lam: float = DEFAULT_LAM) -> EffectModel:
    """Fit the regularised item and user effects that other models extend and are compared with."""
    return fit_effects(train, [ITEM, USER], [lam])
