"""Closed-form statistics over pre-aggregated values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions import ColumnOrName, as_column
from staycast.functions.numbers import ratio_or_zero, zero_below

MIN_PROBABILITY = 1e-300


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return zero_below(1 / (1 + F.exp(-as_column(log_odds))), MIN_PROBABILITY)


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability (p-value) of the chi-square distribution.

    Spark SQL has no gamma function, so this calls Commons Math, which is bundled with Spark.
    """
    p_value = F.java_method(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        F.coalesce(as_column(dof) / 2, F.lit(1.0)),
        F.coalesce(as_column(statistic) / 2, F.lit(0.0)),
    )
    is_defined = F.isnotnull(statistic) & F.isnotnull(dof)
    return F.when(is_defined, zero_below(p_value.cast("double"), MIN_PROBABILITY))


def apply_yates_correction(deviation: Column) -> Column:
    """Apply Yates's correction for a 2x2 table: reduce the absolute deviation by up to 0.5."""
    return F.greatest(F.abs(deviation) - 0.5, F.lit(0.0))


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant.

    The built-in ``corr`` raises an error on a constant column in ANSI mode.
    """
    both_nonconstant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_nonconstant, clip_correlation(r))


def clip_correlation(r: Column) -> Column:
    """Clip a correlation to [-1, 1] to guard against rounding errors."""
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def f_beta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """Return the F-score weighting recall ``beta`` times as much as precision; 0 if undefined."""
    weighted_tp = (1 + beta**2) * tp
    return ratio_or_zero(weighted_tp, weighted_tp + beta**2 * fn + fp)
