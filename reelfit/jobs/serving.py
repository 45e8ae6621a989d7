"""Publish fitted models and score requests with the published model."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.models.effects import (
    ITEM,
    USER,
    EffectModel,
    FittedTerm,
    SqlExpr,
    Term,
    fit_baseline,
)
from reelfit.models.tuning import tune
from reelfit.operators.lookup import Lookup
from reelfit.operators.merging import MergedTable
from reelfit.operators.sums import add_up
from reelfit.sources.folders import IncompleteOutputError
from reelfit.sources.store import Store


def save_model(model: EffectModel, model_dir: str, **extra_metadata: Any) -> None:
    """Publish the effect tables, global mean and shrinkage, replacing any existing model."""
    tables, metadata = build_model_commit(model)
    store = Store(next(iter(tables.values())).sparkSession, model_dir)
    store.commit(replace=tables, details=extra_metadata | metadata)


def build_model_commit(
    model: EffectModel,
) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    """Return the tables and metadata to commit when publishing a model."""
    tables = {f"{term.name}_effects": model.table(term) for term in model.terms}
    formulas = dict.fromkeys(model.terms, "effect")
    return tables, build_model_metadata(formulas, model.mu, model.lam, model.n_rows)


def build_model_metadata(
    formulas: Mapping[Term, SqlExpr], mu: float | None, lam: float, n_rows: int
) -> dict[str, Any]:
    """Build the model metadata. Each formula computes an effect from a row of its term's table."""
    return {
        "terms": {term.name: term.keys for term in formulas},
        "formulas": {term.name: formula for term, formula in formulas.items()},
        "mu": mu,
        "lam": lam,
        "n_rows": n_rows,
    }


def get_effect_table(store: Store, term: Term) -> MergedTable:
    """Return a term's stored effect table. Deltas appended by a refresh are summed by key."""
    return MergedTable(store, f"{term.name}_effects", term.keys, add_up)


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether a model has been published in `model_dir`."""
    return "terms" in Store(spark, model_dir).details()


def load_model(spark: SparkSession, model_dir: str) -> EffectModel:
    """Load the latest model in `model_dir`. Raises `IncompleteOutputError` if it is incomplete."""
    store = Store(spark, model_dir).pinned()
    metadata = store.details()
    if "terms" not in metadata:
        raise IncompleteOutputError(f"{model_dir} holds no complete model.")
    model = EffectModel(metadata["mu"], metadata["n_rows"], (metadata["lam"],), {})
    for name, keys in metadata["terms"].items():
        term = Term(name, tuple(keys))
        effect_col = f"{name}_effect"
        table = Lookup.of(get_effect_table(store, term).read(), *keys)
        table = table if term.is_personal else table.with_head("n")
        formula = metadata.get("formulas", {}).get(name, "effect")
        lookup = table.select(f"n AS {term.n}", f"{formula} AS {effect_col}")
        model = model.with_term(term, FittedTerm(lookup, {model.lam: effect_col}))
    return model


def train_and_publish(train: DataFrame, test: DataFrame, model_dir: str) -> EffectModel:
    """Tune the shrinkage on `test`, refit on both sets, then publish and reload the model."""
    lam = tune(train, test).model.lam
    save_model(fit_baseline(train.unionByName(test), lam), model_dir)
    return load_model(train.sparkSession, model_dir)


def score_requests(requests: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score all requests with the published model and overwrite the `scores` table in `output_dir`.

    Unknown ids contribute no effect. The `basis` column records which ids the model knows: 'both',
    'item', 'user' or 'none'.
    """
    spark = requests.sparkSession
    has_item = F.col(ITEM.n).isNotNull()
    has_user = F.col(USER.n).isNotNull()
    basis = (
        F.when(has_item & has_user, "both")
        .when(has_item, "item")
        .when(has_user, "user")
        .otherwise("none")
    )
    predictions = load_model(spark, model_dir).for_keys_of(requests).predict(requests)
    scores = predictions.select(
        "request_id", "user_id", "item_id", "pred", basis.alias("basis")
    )
    store = Store(spark, output_dir)
    store.commit(replace={"scores": scores})
    return store.read("scores")
