"""Distributions of numeric columns: quartiles, box plot statistics, histograms and densities.

Null and non-finite values are skipped per column. Rows with a null grouping key are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import finite_or_null, zero_below
from staycast.operators.ordering import range_cuts, running_totals, sample_for_cuts
from staycast.operators.reshape import (
    aggregate_to_rows,
    pad_domain_keys,
    name_variables,
    unpivot_numeric,
)
from staycast.operators.sizing import attach, local_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
WHISKER_TOLERANCE = 1e-9
MIN_DENSITY = 1e-12


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quartiles."""
    ranked = _ranked_values(df, columns, [], {"n": F.count("*"), "sum": F.sum("value")})
    variables = local_table(df.sparkSession, zip(range(len(columns))), "variable int")
    delta = F.col("value") - F.col("total_sum") / F.col("total_n")
    sum_squares = F.when(
        F.count("value") > 1, F.sum(F.col("n") * delta * delta)
    ).otherwise(0.0)
    return (
        pad_domain_keys(ranked, variables)
        .groupBy("variable")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.try_divide(F.sum("sum"), F.sum("n")).alias("mean"),
            F.sqrt(F.try_divide(sum_squares, F.sum("n") - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *_exact_quartiles(),
            F.max("value").alias("maximum"),
        )
        .transform(name_variables, columns)
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each column's distinct exact quantiles; cut k has rank ceil(k * n / bins) out of n."""
    cuts = {name: [] for name in columns}
    if columns:
        ranked = _ranked_values(df, columns, [], {"n": F.count("*")})
        cut_index, prev_cut_index = (
            F.expr(f"least({rank} * {bins} div total_n, {bins - 1})")
            for rank in ("running_n", "(running_n - n)")
        )
        cut_points = ranked.filter(cut_index > prev_cut_index).select(
            "variable", "value"
        )
        for variable, value in sorted(cut_points.collect()):
            cuts[columns[variable]].append(value)
    return cuts


def box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quartiles, and whiskers at the furthest values within 1.5 IQR of the box."""
    keys = ["variable", *by]
    ranked = _ranked_values(df, columns, by, {"n": F.count("*")})
    quartiles = ranked.groupBy(*keys).agg(*_exact_quartiles())
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + WHISKER_TOLERANCE
    return (
        attach(_unpivot_values(df, columns, by), quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.min(F.least(F.when(value >= q1 - fence_offset, value), q1)).alias(
                "lower_whisker"
            ),
            F.max(F.greatest(F.when(value <= q3 + fence_offset, value), q3)).alias(
                "upper_whisker"
            ),
        )
        .transform(name_variables, columns)
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles in one pass with mergeable sketches, to within ``rank_error`` in rank."""
    accuracy = math.ceil(4 / rank_error)
    aggregates = {
        name: F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, list(QUARTILES.values()), accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    }
    values = df.withColumns({name: finite_or_null(name) for name in columns})
    return (
        aggregate_to_rows(values, aggregates, "variable", "figures")
        .select("variable", F.explode(F.lit([1, 2, 3])).alias("quartile"), "figures.*")
        .withColumn("estimate", F.try_element_at("estimates", "quartile"))
        .drop("estimates")
    )


def histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 30
) -> DataFrame:
    """Count values in equal-width bins between each group's minimum and maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    kept, and the range of a constant group is padded by 0.5 on both sides.
    """
    keys = ["variable", *by]
    values = _unpivot_values(df, columns, by)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = values.groupBy(*keys).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    high = F.col("high")
    index = F.col("bin")
    width = (high - low) / bins

    # Binary search over the bin edges avoids the rounding errors of dividing by the width.
    binned = attach(values, bounds, keys).withColumn("bin", F.lit(0))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate = index + (1 << bit)
        reaches_edge = (candidate < bins) & (low + candidate * width <= F.col("value"))
        binned = binned.withColumn(
            "bin", F.when(reaches_edge, candidate).otherwise(index)
        )

    bin_counts = binned.groupBy(*keys, "low", "high", index.alias("filled_bin")).count()
    return (
        bin_counts.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(
            *keys,
            "bin",
            (low + index * width).alias("lower_edge"),
            F.when(index < bins - 1, low + (index + 1) * width)
            .otherwise(high)
            .alias("upper_edge"),
        )
        .agg(
            F.sum(
                F.when(index == F.col("filled_bin"), F.col("count")).otherwise(0)
            ).alias("n")
        )
        .transform(name_variables, columns)
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE per group, on a grid extending two bandwidths beyond the data.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    Values are pre-aggregated, so the kernel is evaluated once per distinct value and grid point.
    """
    keys = ["variable", *by]
    values = _unpivot_values(df, [column], by)
    kernel_params = (
        values.groupBy(*keys)
        .agg(
            (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter(F.col("low") < F.col("high"))
    )
    bandwidth = F.col("bandwidth")
    start = F.col("low") - 2 * bandwidth
    end = F.col("high") + 2 * bandwidth
    distance = (F.col("position") - F.col("value")) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-distance * distance / 2))
    density = kernel_sum / (F.sum("count") * bandwidth * math.sqrt(2 * math.pi))
    return (
        attach(values.groupBy(*keys, "value").count(), kernel_params, keys)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("position", start + F.col("point") * ((end - start) / (points - 1)))
        .groupBy(*by, "point", "bandwidth", "position")
        .agg(zero_below(density, MIN_DENSITY).alias("density"))
    )


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return unpivot_numeric(df.dropna(subset=list(by)) if by else df, columns, keep=by)


def _ranked_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    cuts = range_cuts(unpivot_numeric(sample_for_cuts(df), columns), "value")
    return running_totals(
        _unpivot_values(df, columns, by), ["variable", *by], "value", measures, cuts
    )


def _exact_quartiles() -> list[Column]:
    """Build aggregates that interpolate linearly between the two values around each quartile.

    Uses running counts because the built-in ``percentile`` would hold a whole group in memory.
    """
    value = F.col("value")
    running_count = F.col("running_n")
    last_index = F.col("total_n") - 1
    quartiles = []
    for name, quantile in QUARTILES.items():
        position = last_index * quantile
        lower = F.min(F.when(running_count > F.floor(position), value))
        upper = F.min(F.when(running_count > F.ceil(position), value))
        quartiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return quartiles
