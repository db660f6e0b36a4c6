"""Impute missing values without encoding. Unlike encoding, this has no cardinality limit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import finite_or_null
from staycast.models.summary import fit_encoding
from staycast.operators.ordering import first_row_per_group
from staycast.operators.reshape import split_columns_by_role, count_categories
from staycast.session import run_concurrently


def learn_fill_values(
    df: DataFrame, input_cols: Sequence[str]
) -> dict[str, float | str | None]:
    """Return each column's exact median (numeric) or mode (text), or None if it has no values."""
    numeric_cols, text_cols = split_columns_by_role(df, input_cols)
    medians, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: _compute_medians(df, numeric_cols),
            lambda: _compute_modes(df, text_cols),
        ],
    )
    return dict.fromkeys(input_cols) | medians | modes


def impute(df: DataFrame, fill_values: Mapping[str, float | str | None]) -> DataFrame:
    """Replace nulls and non-finite numbers. Numeric inputs are cast to double."""
    numeric_cols, _ = split_columns_by_role(df, list(fill_values))
    return df.withColumns(
        {
            name: F.coalesce(
                finite_or_null(name) if name in numeric_cols else name, F.lit(value)
            )
            for name, value in fill_values.items()
        }
    )


def _compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return {
        feature.input_name: feature.fill
        for feature in fit_encoding(df, columns).features
    }


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    counts_df = count_categories(df, columns)
    modes_df = first_row_per_group(counts_df, ["variable"], [F.desc("n"), "category"])
    return dict(modes_df.select("variable", "category").collect())
