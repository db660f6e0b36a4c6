"""Dummy encoding for regression: one 0/1 indicator per category, dropping the first.

A column's categories are its distinct values in code-point order, followed by null if present.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.flags import equals_flag
from staycast.operators.reshape import unpivot_categorical
from staycast.operators.sizing import collect_bounded

# Indicator name suffix for the null category.
NULL_CATEGORY_NAME = "nan"
MAX_INDICATORS = 10_000

Vocabulary = Mapping[str, Sequence[str | None]]


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
) -> Vocabulary:
    """Collect each column's sorted categories.

    Fails if there are more than ``max_indicators`` in total, since categories become columns.
    """
    distinct_df = unpivot_categorical(df, columns).distinct()
    categories = {name: [] for name in columns}
    for row in collect_bounded(
        distinct_df, max_indicators, "categories to encode"
    ).to_pylist():
        categories[columns[row["variable"]]].append(row["category"])
    return {
        name: sorted(values, key=lambda value: (value is None, value))
        for name, values in categories.items()
    }


def active_indicators(vocabulary: Vocabulary) -> Column:
    """Return the sparse encoding: a sorted array of the row's active indicator names."""
    names = [
        F.when(
            ~F.col(column).eqNullSafe(next(iter(categories), None)),
            F.concat(
                F.lit(f"{column}_"), F.coalesce(column, F.lit(NULL_CATEGORY_NAME))
            ),
        )
        for column, categories in vocabulary.items()
    ]
    return F.sort_array(F.array_compact(F.array(*names)))


def one_hot_drop_first(
    df: DataFrame, vocabulary: Vocabulary, check: bool = True
) -> DataFrame:
    """Replace each vocabulary column with its indicator columns (the dense encoding).

    Unseen categories raise an error, since they would be encoded as the reference category;
    ``check`` can be disabled for the data the vocabulary was fitted on. Spark column names are
    case-insensitive, so names that collide ignoring case get the suffix ``#2``, ``#3`` and so on.
    """
    if check:
        df = df.withColumns(
            {
                name: _validate_category(name, known)
                for name, known in vocabulary.items()
            }
        )
    name_counts = Counter(name.lower() for name in df.columns)
    indicators = {}
    for column, categories in vocabulary.items():
        for category in categories[1:]:
            name = f"{column}_{NULL_CATEGORY_NAME if category is None else category}"
            name_counts[name.lower()] += 1
            count = name_counts[name.lower()]
            indicators[name if count == 1 else f"{name}#{count}"] = equals_flag(
                column, category
            )
    return df.withColumns(indicators).drop(*vocabulary)


def _validate_category(column: str, categories: Sequence[str | None]) -> Column:
    value = F.col(column)
    in_categories = value.isin(
        [category for category in categories if category is not None]
    )
    is_known = F.when(value.isNull(), None in categories).otherwise(in_categories)
    error_message = F.concat_ws(" ", F.lit(f"unseen category in {column}:"), value)
    return F.when(is_known, value).otherwise(F.raise_error(error_message))
