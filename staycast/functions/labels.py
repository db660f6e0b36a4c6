"""Column expressions for mapping values to labels and formatting numbers for display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions import ColumnOrName, as_column


def literal_at(values: Sequence, index: ColumnOrName) -> Column:
    """Return the literal at the zero-based ``index`` in ``values``."""
    return F.get(F.lit(list(values)), index)


def decode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map values using ``mapping``; unmapped values become null."""
    column = as_column(column)
    return F.coalesce(*(F.when(column == old, new) for old, new in mapping.items()))


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map values using ``mapping``; unmapped values are left unchanged."""
    return F.coalesce(decode(column, mapping), column)


def encode_yes_no(column: ColumnOrName) -> Column:
    """Encode ``Yes`` as 1 and ``No`` as 0 by exact match; other values become null."""
    return decode(column, {"Yes": 1, "No": 0})


def decode_yes_no(flag: ColumnOrName) -> Column:
    """Decode 1 as ``Yes`` and 0 as ``No``; other values become null."""
    return decode(flag, {1: "Yes", 0: "No"})


def bucketize(column: ColumnOrName, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the value's right-closed bucket, or null if it is out of range."""
    column = as_column(column)
    bucket = F.when(column <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        bucket = bucket.when(column <= upper, label)
    return bucket


def clean_feature_name(raw_feature: ColumnOrName) -> Column:
    """Strip the ``numeric__`` or ``categorical__`` prefix from an encoded feature name."""
    return F.regexp_replace(raw_feature, "^(?:numeric|categorical)__", "")


def effect_direction(effect: ColumnOrName) -> Column:
    """Return ``increases`` for a non-negative effect on the score, ``reduces`` if negative."""
    effect = as_column(effect)
    return F.when(effect >= 0, "increases").when(effect < 0, "reduces")


def format_count(figure: ColumnOrName, separator: str = ".") -> Column:
    """Format a number as an integer with a thousands separator, e.g. ``12.345``."""
    return F.translate(F.format_number(figure, 0), ",", separator)


def format_fixed(figure: ColumnOrName, digits: int = 3) -> Column:
    """Format a number to ``digits`` decimal places with half-even rounding, e.g. ``0.612``."""
    return F.translate(F.format_number(figure, digits), ",", "")


def format_percent(share: ColumnOrName, digits: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. ``25.9%``."""
    return F.concat(format_fixed(as_column(share) * 100, digits), F.lit("%"))
