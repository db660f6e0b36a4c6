"""Class balance and positive rates of a binary label by key, band and segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import LABEL
from staycast.functions.labels import bucketize
from staycast.functions.statistics import pearson
from staycast.operators.reshape import (
    pad_domain_keys,
    name_variables,
    unpivot_categorical,
    union_tables,
)
from staycast.operators.sizing import local_table


def class_balance(tables: Mapping[str, DataFrame], label: str = LABEL) -> DataFrame:
    """Return the count, share and balanced weight of both classes in each named table."""
    count_exprs = [
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count("*").alias("rows"),
    ]
    per_table = union_tables(
        {name: df.agg(*count_exprs) for name, df in tables.items()}, "split"
    )
    per_class = F.posexplode(F.array("negatives", "positives")).alias(label, "n")
    return per_table.select("*", per_class).select(
        "split",
        label,
        "n",
        F.try_divide("n", "rows").alias("share"),
        F.try_divide("rows", 2 * F.col("n")).alias("balanced_weight"),
        F.try_divide("negatives", "positives").alias("negatives_per_positive"),
    )


def with_balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``balanced_weight``, which gives both classes the same total weight."""
    class_weights = class_balance({"all": df}, label).select(label, "balanced_weight")
    return df.join(F.broadcast(class_weights), label).select(
        *df.columns, "balanced_weight"
    )


def rate_by(df: DataFrame, keys: Sequence[str], label: str = LABEL) -> DataFrame:
    """Return ``customers``, ``churners`` and ``churn_rate`` per key, excluding missing keys."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count(label).alias("customers"),
            F.count_if(F.col(label) == 1).alias("churners"),
        )
        .withColumn("churn_rate", F.try_divide("churners", "customers"))
    )


def rate_by_band(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    names: Sequence[str],
    label: str = LABEL,
) -> DataFrame:
    """Return the churn rate and ``ordinal`` of each right-closed ``band``, including empty ones."""
    ordinals = range(1, len(names) + 1)
    banded = df.select(bucketize(column, edges, ordinals).alias("ordinal"), label)
    bands = local_table(df.sparkSession, zip(ordinals), "ordinal int")
    rates = rate_by(pad_domain_keys(banded, bands), ["ordinal"], label)
    return rates.select(
        F.element_at(F.lit(list(names)), F.col("ordinal")).alias("band"), "*"
    )


def category_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the churn rate for every category of each column in a single pass."""
    unpivoted = unpivot_categorical(df, columns, keep=[label])
    return name_variables(rate_by(unpivoted, ["variable", "category"], label), columns)


def segment_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return :func:`category_rates` with segment labels and a comparison to the overall rate."""
    return (
        category_rates(df, columns, label)
        .select(
            "variable",
            "category",
            F.concat_ws(": ", "variable", "category").alias("label"),
            "customers",
            "churners",
            "churn_rate",
            df.agg(F.avg(label)).scalar().alias("overall_rate"),
        )
        .withColumn("at_or_above_overall", F.col("churn_rate") >= F.col("overall_rate"))
    )


def trend_line(rates: DataFrame, key: str) -> DataFrame:
    """Fit an unweighted least-squares line to per-key churn rates and return it as one row."""
    return rates.agg(
        F.regr_slope("churn_rate", key).alias("slope"),
        F.regr_intercept("churn_rate", key).alias("intercept"),
        pearson(key, "churn_rate").alias("r"),
    ).withColumn("r2", F.col("r") * F.col("r"))


def rate_trend(df: DataFrame, key: str, label: str = LABEL) -> DataFrame:
    """Return the churn rate per value of a numeric key, along with the fitted linear trend."""
    rates = rate_by(df, [key], label)
    trend = trend_line(rates, key).select(F.struct("*")).scalar()
    fitted_rate = F.col("line.intercept") + F.col("line.slope") * F.col(key)
    return rates.withColumn("line", trend).select(
        key, "customers", "churn_rate", fitted_rate.alias("fitted_rate"), "line.*"
    )
