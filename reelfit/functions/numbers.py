"""Numeric constants and helpers for comparing scores, formatting values and building literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RMSE that a model has to beat.
TARGET_RMSE = 0.8649

# The rating scale, and the minimum rating that counts as a like.
MIN_STARS = 0.5
MAX_STARS = 5.0
STAR_STEP = 0.5
LIKE_THRESHOLD = 4.0

# Significant figures for reporting the RMSE and its gap to the target.
RMSE_SIG_FIGS = 5
GAP_SIG_FIGS = 3

# A variance or sum of squares at or below this value is treated as floating-point noise.
VARIANCE_EPSILON = 1e-20

# Scores are rounded to this precision for ranking, so that summation order cannot break ties.
RANKING_DECIMALS = 9


def pct_vs_target(rmse: Column) -> Column:
    """Return the percentage by which `rmse` exceeds the target; negative if it is below."""
    return (rmse - TARGET_RMSE) * 100 / TARGET_RMSE


def quantize_score(score: Column) -> Column:
    """Scale `score` by 10**RANKING_DECIMALS and round it to the nearest integer."""
    return F.rint(score * 10**RANKING_DECIMALS)


def format_sig_figs(value: Column, sig_figs: int) -> Column:
    """Format `value` to `sig_figs` significant figures, with trailing zeros and no exponent."""
    scientific = F.format_string(f"%.{sig_figs - 1}e", F.abs(value))
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    point_pos = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = F.lit("0")
    fraction_text = F.concat(F.lit("0."), F.repeat(zero, -point_pos), digits)
    integer_text = F.concat(digits, F.repeat(zero, point_pos - sig_figs))
    decimal_text = F.overlay(digits, F.lit("."), point_pos + 1, 0)
    text = (
        F.when(point_pos <= 0, fraction_text)
        .when(point_pos < sig_figs, decimal_text)
        .otherwise(integer_text)
    )
    return F.concat(F.when(value < 0, "-").when(value >= 0, ""), text)


def double(value: float | None) -> Column:
    """Return a literal of type double, even if `value` is None."""
    return F.lit(value).cast("double")


def sql_double(value: float | None) -> str:
    """Return `value` as a SQL double literal that round-trips exactly."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )
