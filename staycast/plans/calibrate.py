"""Calibrate model scores to observed churn rates with isotonic regression.

Class-balanced models rank well but overestimate churn probability, so their raw scores are
unsuitable for pricing offers.
"""

from itertools import pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.customers import LABEL, SCORE
from staycast.operators.metrics import is_scored
from staycast.operators.ordering import with_range_id
from staycast.operators.sizing import collect_bounded, local_table
from staycast.session import checkpoint
from staycast.sources.files import write_table

CALIBRATED = "calibrated_probability"
MAPPING_SCHEMA = f"{SCORE} double, {CALIBRATED} double"
MAX_KNOTS = 1_000_000


def calibrate(
    scores: DataFrame, mapping_path: str, learn_from: str = "validation"
) -> DataFrame:
    """Fit the mapping on one ``split``, save it, and apply the saved mapping to all rows."""
    mapping = fit_calibration(scores.filter(F.col("split") == learn_from))
    return apply_calibration(scores, write_table(mapping, mapping_path))


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression of labels on scores and return its knots.

    Equal scores are pre-aggregated to avoid hot keys. MLlib pools adjacent violators within each
    range partition, then merges the remaining blocks, roughly the cube root of the row count.
    """
    points = (
        scores.filter(is_scored())
        .groupBy(_clamp(F.col(SCORE), -1e300, 1e300).alias("features"))
        .agg(
            F.avg(F.col(LABEL).eqNullSafe(1).cast("int")).alias("label"),
            F.count("*").alias("rows"),
        )
    )
    model = IsotonicRegression(weightCol="rows").fit(checkpoint(points))
    knots = zip(
        model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    )
    return local_table(scores.sparkSession, knots, MAPPING_SCHEMA)


def apply_calibration(
    scores: DataFrame, mapping: DataFrame, max_knots: int = MAX_KNOTS
) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation, clamping scores to the knot range.

    The result is null for unscored rows, and for all rows if the mapping is empty. The mapping is
    broadcast to avoid a shuffle, so exceeding ``max_knots`` raises ``ValueError``.
    """
    table = collect_bounded(
        mapping.select(SCORE, CALIBRATED), max_knots, "knots"
    ).sort_by(SCORE)
    knots = list(zip(*(column.to_pylist() for column in table.columns)))
    if not knots:
        return scores.withColumn(CALIBRATED, F.lit(None).cast("double"))
    intervals = [
        (i, *low, *high)
        for i, (low, high) in enumerate(pairwise([*knots, knots[-1]]), 1)
    ]
    schema = "_span int, _x0 double, _y0 double, _x1 double, _y1 double"
    intervals = local_table(scores.sparkSession, intervals, schema)
    clamped = scores.withColumn("_x", _clamp(F.col(SCORE), knots[0][0], knots[-1][0]))
    x, x0, y0, x1, y1 = map(F.col, ("_x", *intervals.columns[1:]))
    interpolated = F.least(y0 + (y1 - y0) * F.try_divide(x - x0, x1 - x0), y1)
    return (
        with_range_id(clamped, "_x", [boundary for boundary, _ in knots], "_span")
        .join(F.broadcast(intervals), "_span")
        .select(*scores.columns, F.when(is_scored(), interpolated).alias(CALIBRATED))
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null maps to ``low`` and NaN to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
