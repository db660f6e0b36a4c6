"""Null-safe 0/1 flags and counts. Nulls count as non-matches, so flags are never null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions import ColumnOrName, as_column


def equals_flag(column: ColumnOrName, value: object) -> Column:
    """Return 1 if the column equals ``value``, else 0."""
    return as_column(column).eqNullSafe(value).cast("int")


def not_equals_flag(column: ColumnOrName, value: object) -> Column:
    """Return 0 if the column equals ``value``, else 1."""
    return 1 - equals_flag(column, value)


def missing_flag(column: ColumnOrName) -> Column:
    """Return 1 if the value is null, else 0."""
    return F.isnull(column).cast("int")


def above_flag(column: ColumnOrName, threshold: float = 0) -> Column:
    """Return 1 if the value is strictly greater than ``threshold``, else 0."""
    return F.when(as_column(column) > threshold, 1).otherwise(0)


def all_flags(flags: Iterable[ColumnOrName]) -> Column:
    """Return 1 if every flag is 1, else 0."""
    return reduce(lambda left, right: left.bitwiseAND(right), map(as_column, flags))


def count_matches(columns: Iterable[ColumnOrName], value: object = "Yes") -> Column:
    """Count the columns that equal ``value`` in each row."""
    return reduce(operator.add, (equals_flag(column, value) for column in columns))
