"""Model diagnostics: error breakdowns and the contribution of each term."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import (
    MAX_STARS,
    MIN_STARS,
    VARIANCE_EPSILON,
    STAR_STEP,
    double,
    sql_double,
)
from reelfit.models.effects import (
    DEFAULT_LAM,
    ITEM,
    EffectModel,
    Term,
    fit_effects,
    shrunk_mean,
)
from reelfit.models.scoring import rmse, squared_error
from reelfit.operators.lookup import Lookup
from reelfit.operators.sums import collect_aggregates, sum_by_key
from reelfit.session import run_concurrently

# The 97.5th percentile of the standard normal distribution.
_Z_CRITICAL = 1.96

# Two effects are treated as collinear if 1 - correlation**2 is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def error_by_support(predictions: DataFrame) -> DataFrame:
    """Group errors by the number of digits in the item and user training counts (0 if unseen)."""
    bands = [
        F.expr(f"coalesce(length(string({name}_n)), 0) AS {name}_band")
        for name in ("item", "user")
    ]
    return (
        predictions.select(*bands, "rating", "pred")
        .groupBy("item_band", "user_band")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(rating - pred) AS bias"),
            F.expr("avg(abs(rating - pred)) AS mae"),
            rmse("pred").alias("rmse"),
        )
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star bin, with raw and clipped RMSE."""
    pred = F.col("pred")
    clipped = (
        F.when(pred < MIN_STARS, MIN_STARS)
        .when(pred > MAX_STARS, MAX_STARS)
        .otherwise(pred)
    )
    stars = F.floor(F.col("clipped") / STAR_STEP + 0.5) * STAR_STEP
    return (
        predictions.withColumn("clipped", clipped)
        .groupBy(stars.alias("stars"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(clipped != pred) AS n_clipped"),
            F.expr("avg(pred) AS mean_pred"),
            F.expr("avg(rating) AS mean_rating"),
            rmse("pred").alias("rmse"),
            rmse("clipped").alias("rmse_clipped"),
        )
    )


def error_quantiles(
    predictions: DataFrame, key: str, accuracy: int = 1000
) -> DataFrame:
    """Return `n` and the p50, p90 and p99 absolute error per key, within n/accuracy in rank."""
    sketch = F.percentile_approx(
        F.expr("abs(rating - pred)"), [0.5, 0.9, 0.99], accuracy
    )
    quantiles = predictions.groupBy(key).agg(F.count("*").alias("n"), sketch.alias("q"))
    return quantiles.selectExpr(key, "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")


def gain_by_term(model: EffectModel, held_out: DataFrame) -> DataFrame:
    """Run a paired z-test of whether adding each term lowers the held-out squared error."""
    terms = list(model.terms)
    errors = [
        squared_error(model.only(*terms[:n_terms]).prediction(unseen_as_zero=True))
        for n_terms in range(len(terms) + 1)
    ]
    gains = model.attach(held_out).selectExpr(
        *(
            f"{errors[index]} - {errors[index + 1]} AS gain_{index}"
            for index in range(len(terms))
        )
    )
    tests = ", ".join(
        f"struct('{term.name}' AS term, count(gain_{index}) AS n, avg(gain_{index}) AS mean_gain,"
        f" stddev_samp(gain_{index}) / sqrt(count(gain_{index})) AS std_error)"
        for index, term in enumerate(terms)
    )
    results = gains.selectExpr(f"array({tests}) AS tests").select(F.inline("tests"))
    is_significant = F.col("mean_gain") > _Z_CRITICAL * F.col("std_error")
    return results.withColumn("is_significant", is_significant)


def variance_by_term(model: EffectModel, train: DataFrame) -> DataFrame:
    """Return the residual training variance and share explained per term of an unshrunk model.

    Subtracting group means lowers the sum of squares by sum(n * effect**2), so this is computed
    from the effect tables without scoring the rows again.
    """

    def compute_explained_variance(term: Term) -> float:
        (sum_squares,) = collect_aggregates(
            model.table(term, 0), "sum(n * effect * effect)"
        )
        return sum_squares / model.n_rows if model.n_rows else 0.0

    reductions = run_concurrently(
        train.sparkSession,
        *(partial(compute_explained_variance, term) for term in model.terms),
    )
    steps = ["0, 'mean', 1L, variance, double(NULL)"]
    for term, reduction, cumulative in zip(
        model.terms, reductions, accumulate(reductions), strict=True
    ):
        residual = f"abs(variance - {sql_double(cumulative)})"
        share = f"try_divide({sql_double(reduction)}, variance)"
        steps.append(
            f"{len(steps)}, '{term.name}', {model.n_keys(term)}L, {residual}, {share}"
        )
    columns = "step, term, n_keys, residual_variance, share"
    total = train.selectExpr("var_pop(rating) AS variance")
    return total.selectExpr(f"stack({len(steps)}, {', '.join(steps)}) AS ({columns})")


def shared_account_shifts(train: DataFrame, share: float = 0.005) -> DataFrame:
    """Compare shrunk item effects with and without users who have at least `share` of all rows.

    Returns item_id, n, n_shared, effect, effect_without and shift for the items these users
    rated. Both effects are relative to the global mean.
    """
    model = fit_effects(train, [ITEM], [DEFAULT_LAM])
    user_counts = train.groupBy("user_id").count()
    accounts = Lookup.build(
        user_counts.filter(F.col("count") >= share * model.n_rows), "user_id"
    )
    sums = {"n_shared": "1", "shared_sum": f"rating - {sql_double(model.mu)}"}
    shared_totals = sum_by_key(accounts.join(train, "left_semi"), ITEM.keys, sums)
    effects = model.attach(shared_totals).selectExpr(
        "item_id",
        "item_n AS n",
        "n_shared",
        f"{model.effect(ITEM)} AS effect",
        f"{shrunk_mean('item_sum - shared_sum', 'item_n - n_shared', DEFAULT_LAM)} AS effect_without",
    )
    return effects.withColumn("shift", F.col("effect") - F.col("effect_without"))


def blend_weights(tuning: DataFrame, held_out: DataFrame) -> DataFrame:
    """Fit least-squares weights for the item and user effects and report the held-out RMSE.

    Both inputs come from `EffectModel.predict`. The weights are null without a unique solution.
    """
    names = ("intercept", "item_weight", "user_weight")
    weights = dict(
        zip(names, _fit_least_squares(tuning) or (None, None, None), strict=True)
    )
    blend = "{} + {} * item_effect + {} * user_effect".format(
        *map(sql_double, weights.values())
    )
    return held_out.agg(
        *(double(value).alias(name) for name, value in weights.items()),
        F.count("*").alias("n"),
        rmse("pred").alias("rmse_baseline"),
        rmse(blend).alias("rmse_blend"),
    )


def _fit_least_squares(df: DataFrame) -> tuple[float, float, float] | None:
    """Regress the rating r on the item effect i and the user effect u, using their moments."""
    aliased = df.selectExpr("item_effect AS i", "user_effect AS u", "rating AS r")
    covariances = (f"covar_pop({a}, {b})" for a, b in ("ii", "uu", "iu", "ir", "ur"))
    ii, uu, iu, ir, ur, i, u, r = collect_aggregates(
        aliased, *covariances, "avg(i)", "avg(u)", "avg(r)"
    )
    if (
        ii is None
        or min(ii, uu) <= VARIANCE_EPSILON
        or iu * iu >= (1 - _COLLINEARITY_TOLERANCE) * ii * uu
    ):
        return None
    item_weight = (uu * ir - iu * ur) / (ii * uu - iu * iu)
    user_weight = (ii * ur - iu * ir) / (ii * uu - iu * iu)
    return r - item_weight * i - user_weight * u, item_weight, user_weight
