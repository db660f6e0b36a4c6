"""Reshape between wide and long formats so that one aggregation can cover many columns."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from staycast.functions.labels import literal_at
from staycast.functions.numbers import nan_to_null


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def split_columns_by_role(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and categorical by type. Cast a column to change its role."""
    numeric = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric, [name for name in columns if name not in numeric]


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_columns})


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``variable`` and a string ``category``, retaining ``keep``.

    ``variable`` is the column's index, which is much cheaper to group by than its name. Use
    :func:`name_variables` to restore the names after aggregating.
    """
    return _unpivot(df, columns, keep, "string", "category")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`unpivot_categorical`, with one row per finite numeric ``value``."""
    return _unpivot(df, columns, keep, "double", "value").filter(
        F.abs("value") < math.inf
    )


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    dtype: str,
    value_column: str,
) -> DataFrame:
    dtypes = dict(df.dtypes)
    values = F.array(
        *(c if dtypes[c] == dtype else F.col(c).cast(dtype) for c in columns)
    )
    return df.select(*keep, F.posexplode(values).alias("variable", value_column))


def name_variables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the indices in ``variable`` with the names of the unpivoted columns."""
    return df.withColumn("variable", literal_at(columns, "variable"))


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per ``variable``, non-null ``category`` and ``by`` in a single pass."""
    counts = (
        unpivot_categorical(df, columns, by)
        .filter(F.isnotnull("category"))
        .groupBy("variable", "category", *by)
        .agg(F.count("*").alias("n"))
    )
    return name_variables(counts, columns)


def union_tables(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_column``."""
    tagged = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def pad_domain_keys(df: DataFrame, domain: DataFrame) -> DataFrame:
    """Ensure every key in ``domain`` appears in a downstream ``groupBy``, without a join.

    The added rows are null in all non-key columns, so aggregates over those columns ignore them.
    """
    return df.unionByName(domain, allowMissingColumns=True)


def aggregate_to_rows(
    df: DataFrame, aggs: Mapping[str, Column], key: str, value: str
) -> DataFrame:
    """Compute named aggregates of the same type in a single pass and return one row per name."""
    entries = [part for name, expr in aggs.items() for part in (F.lit(name), expr)]
    aggregated = df.agg(F.create_map(*entries).alias("figures"))
    return aggregated.select(F.explode("figures").alias(key, value))
