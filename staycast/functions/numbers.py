"""Numeric parsing and safe arithmetic that never fail on dirty data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions import ColumnOrName, as_column

# A decimal with an optional sign and exponent, or infinity. Allows surrounding whitespace.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)
# Digits with an optional sign. Allows surrounding spaces.
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def is_number(text: ColumnOrName) -> Column:
    """Check whether the string is a valid number; false for null."""
    return as_column(text).rlike(NUMBER_PATTERN).eqNullSafe(True)


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the string is a valid integer of any size; false for null."""
    return as_column(text).rlike(INTEGER_PATTERN).eqNullSafe(True)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is invalid.

    A cast alone is too lenient: it parses ``37d`` as 37 and accepts ``NaN``.
    """
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column, F.lit(None))


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """Divide two columns, returning ``default`` if the result is undefined or infinite."""
    return F.coalesce(
        finite_or_null(F.try_divide(numerator, denominator)), F.lit(default)
    )


def zero_below(column: ColumnOrName, threshold: float) -> Column:
    """Flush values below ``threshold`` to 0, as they are too small to be numerically reliable."""
    column = as_column(column)
    return F.when(column < threshold, 0.0).otherwise(column)
