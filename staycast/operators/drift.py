"""Data drift against a baseline, measured by the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import finite_or_null
from staycast.operators.distributions import quantile_cuts
from staycast.operators.reshape import (
    split_columns_by_role,
    name_variables,
    unpivot_categorical,
)
from staycast.operators.sizing import attach
from staycast.session import checkpoint

# Lower bound on bin shares, so that an empty bin gives a finite PSI.
MIN_BIN_SHARE = 1e-4


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    period: str,
    bins: int = 10,
) -> DataFrame:
    """Compute ``psi`` and the row count ``n`` for each ``period`` and ``variable``.

    Categorical columns get one bin per value. Numeric columns are binned at the baseline's exact
    quantiles, with inclusive upper edges. Null and non-finite values share an extra bin. PSI sums
    (p - q) * ln(p / q) over bins, where p is the bin's share in the period and q in the baseline.
    """
    cuts = quantile_cuts(baseline, split_columns_by_role(baseline, columns)[0], bins)
    expected = _bin_shares(baseline, columns, cuts, []).select(
        "variable", "bin", "share"
    )
    expected = expected.withColumnRenamed("share", "expected")
    min_share = F.lit(MIN_BIN_SHARE)
    q = F.coalesce("expected", min_share)
    # Start from the PSI with every baseline bin empty, then correct for the period's observed bins.
    empty_psi = expected.groupBy("variable").agg(
        F.sum(_psi_term(min_share, q)).alias("absent")
    )
    correction = F.sum(_psi_term(F.col("share"), q) - _psi_term(min_share, q))
    return (
        _bin_shares(current, columns, cuts, [period])
        .join(expected, ["variable", "bin"], "left")
        .groupBy(period, "variable", "n")
        .agg(correction.alias("psi"))
        .join(F.broadcast(empty_psi), "variable", "left")
        .withColumn(
            "psi", F.greatest(F.col("psi") + F.zeroifnull("absent"), F.lit(0.0))
        )
        .transform(name_variables, columns)
        .select(period, "variable", "n", "psi")
    )


def _psi_term(p: Column, q: Column) -> Column:
    return (p - q) * F.log(p / q)


def _bin_shares(
    df: DataFrame,
    columns: Sequence[str],
    cuts: Mapping[str, list[float]],
    keys: Sequence[str],
) -> DataFrame:
    """Compute each bin's ``share`` of the ``n`` rows per variable and ``keys``."""

    def bucketize(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double"))
        bin_index = sum(((value > cut).cast("int") for cut in cuts[name]), F.lit(0))
        return F.when(value.isNotNull(), bin_index)

    unpivoted = unpivot_categorical(
        df.withColumns({name: bucketize(name) for name in cuts}), columns, keys
    )
    counts = checkpoint(unpivoted.groupBy(*keys, "variable", "category").count())
    totals = counts.groupBy(*keys, "variable").agg(F.sum("count").alias("n"))
    share = F.greatest(F.col("count") / F.col("n"), F.lit(MIN_BIN_SHARE))
    # Wrap the category in a struct to make it a null-safe join key.
    return attach(counts, totals, [*keys, "variable"]).select(
        *keys, "variable", F.struct("category").alias("bin"), "n", share.alias("share")
    )
