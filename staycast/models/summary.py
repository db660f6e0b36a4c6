"""Input statistics for preprocessing, computed for multiple training sets at once.

The table is split by an integer ``part`` column, and a training set is a union of parts. Spark
aggregates each input into histogram cells per part and class: a cell is one category of a text
input, or a narrow value range of a numeric input. Merging the cells of a training set's parts gives
its vocabularies, modes, moments and split thresholds, with no leakage from other parts. Exact
medians take one or two more scans, restricted to the cells that contain them.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import LABEL
from staycast.models.encoding import (
    MAX_FEATURES,
    Encoding,
    Feature,
    indicator_feature,
    numeric_feature,
)
from staycast.operators.reshape import (
    split_columns_by_role,
    count_categories,
    name_variables,
    unpivot_numeric,
)
from staycast.operators.sizing import collect_bounded, local_table
from staycast.session import run_concurrently

PART = "part"

# Numeric cells are about 1% wide. Doubles span 2,098 powers of two, which bounds the cell count.
CELLS_PER_DOUBLING = 64
SMALLEST_EXPONENT = -1075
# Subdivisions of a median's cell per scan. Cells with at most this many rows are grouped by value.
SUBCELLS = 1 << 14
MAX_BORDERS = 63

# A constant column unpivoted along with the text inputs, so that its cells give the row counts.
_ALL_ROWS = "_every_row"

Cells = np.ndarray


@dataclass(frozen=True)
class TrainingSetSummary:
    """Summary statistics for one training set. Per-slot statistics are in encoded units."""

    encoding: Encoding
    class_rows: np.ndarray
    class_means: np.ndarray
    class_variances: np.ndarray
    borders: tuple[np.ndarray, ...]

    @property
    def rows(self) -> int:
        return int(self.class_rows.sum())

    def class_shares(self) -> np.ndarray:
        """Return the fraction of rows in each class. Raise ValueError if either class is empty."""
        if not self.class_rows.all():
            raise ValueError("the training rows must include both classes")
        return self.class_rows / self.rows

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the sample weight for each class."""
        return np.where(balanced, 0.5 / self.class_shares(), 1.0)


class _SlotStats(NamedTuple):
    feature: Feature
    class_means: np.ndarray
    class_variances: np.ndarray
    borders: np.ndarray


class _Range(NamedTuple):
    """An input's value range [low, high] in one training set, containing ``rows`` values."""

    training_set: int
    name: str
    low: float
    high: float
    rows: int


def fit_encoding(
    df: DataFrame, inputs: Sequence[str], max_features: int = MAX_FEATURES
) -> Encoding:
    """Fit imputation values, scaling and vocabularies on all rows of ``df``."""
    unlabelled_df = df.withColumns({PART: F.lit(0), LABEL: F.lit(0)})
    return summarize(unlabelled_df, inputs, [[0]], max_features)[0].encoding


def summarize(
    df: DataFrame,
    inputs: Sequence[str],
    sets: Sequence[Collection[int]],
    max_features: int = MAX_FEATURES,
) -> list[TrainingSetSummary]:
    """Summarize each training set. Numeric inputs get the first slots, then text, in input order.

    Each category takes one slot. Exceeding ``max_features`` slots raises an error, which usually
    means an id or free-text column was passed as an input; raise the limit if this is intended.
    """
    numeric, text = split_columns_by_role(df, inputs)
    numeric_cells, categorical_cells = run_concurrently(
        df.sparkSession,
        [
            lambda: _aggregate_numeric_cells(df, numeric),
            lambda: _aggregate_categorical_cells(
                df, text, 2 * len(set().union(*sets)) * (max_features + 1)
            ),
        ],
    )
    cells = {
        (index, name): set_cells
        for index, parts in enumerate(sets)
        for name, input_cells in (numeric_cells | categorical_cells).items()
        if len(set_cells := input_cells[np.isin(input_cells[PART], list(parts))])
    }
    medians = _compute_medians(
        df,
        sets,
        {key: set_cells for key, set_cells in cells.items() if key[1] in numeric},
    )

    def build_summary(index: int) -> TrainingSetSummary:
        row_count_cells = cells.get((index, _ALL_ROWS))
        class_counts = (
            np.zeros(2) if row_count_cells is None else _count_by_class(row_count_cells)
        )
        slots = []
        for name in (*numeric, *text):
            if (index, name) in medians:
                slots += [
                    _summarize_numeric_slot(
                        name, cells[index, name], medians[index, name], class_counts
                    )
                ]
            elif (index, name) in cells:
                slots += _summarize_indicator_slots(
                    name, cells[index, name], class_counts
                )
        if len(slots) > max_features:
            raise ValueError(
                f"too many categories to encode: the limit is {max_features:,}"
            )
        return TrainingSetSummary(
            Encoding(tuple(slot.feature for slot in slots)),
            class_counts,
            np.array([slot.class_means for slot in slots]).reshape(-1, 2).T,
            np.array([slot.class_variances for slot in slots]).reshape(-1, 2).T,
            tuple(slot.borders for slot in slots),
        )

    return [build_summary(index) for index in range(len(sets))]


def _aggregate_categorical_cells(
    df: DataFrame, text: Sequence[str], limit: int
) -> dict[str, Cells]:
    marked_df = df.withColumn(_ALL_ROWS, F.lit(""))
    cells = count_categories(marked_df, [*text, _ALL_ROWS], by=[PART, LABEL])
    return _group_cells(
        collect_bounded(cells, limit, "categories to encode"), "variable"
    )


def _aggregate_numeric_cells(df: DataFrame, numeric: Sequence[str]) -> dict[str, Cells]:
    if not numeric:
        return {}
    value = F.col("value")
    magnitude = F.floor((F.log2(F.abs(value)) - SMALLEST_EXPONENT) * CELLS_PER_DOUBLING)
    cell = F.coalesce(F.signum(value).cast("long") * magnitude, F.lit(0))
    cells = (
        unpivot_numeric(df, numeric, keep=[PART, LABEL])
        .groupBy(PART, LABEL, "variable", cell.alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.avg(value).alias("average"),
            F.var_pop(value).alias("variance"),
        )
        .transform(name_variables, numeric)
    )
    return _group_cells(cells.toArrow().sort_by("cell"), "variable")


def _group_cells(cells: pa.Table, key: str) -> dict:
    """Group cells by ``key`` into record arrays, preserving their order within each group."""
    groups = cells.to_pandas().groupby(key)
    return {value: np.asarray(group.to_records(index=False)) for value, group in groups}


def _count_by_class(cells: Cells) -> np.ndarray:
    return np.bincount(cells[LABEL], cells["n"], minlength=2)


def _merge_cells(cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's row count, min and max across parts and classes. Expects sorted cells."""
    _, starts = np.unique(cells["cell"], return_index=True)
    return (
        np.add.reduceat(cells["n"], starts),
        np.minimum.reduceat(cells["low"], starts),
        np.maximum.reduceat(cells["high"], starts),
    )


def _locate_rank(key: tuple[int, str], cells: Cells, rank: int) -> tuple[_Range, int]:
    """Return the range of the cell containing ``rank``, and the relative rank within that cell."""
    counts, low, high = _merge_cells(cells)
    index = counts.cumsum().searchsorted(rank, side="right")
    bounds = _Range(*key, float(low[index]), float(high[index]), int(counts[index]))
    return bounds, rank - int(counts[:index].sum())


def _compute_medians(
    df: DataFrame, sets: Sequence[Collection[int]], cells: dict[tuple[int, str], Cells]
) -> dict[tuple[int, str], float]:
    """Compute the exact median (mean of the two middle values) per training set and input."""
    searches = {
        (key, upper): _locate_rank(
            key, set_cells, (int(set_cells["n"].sum()) - 1 + upper) // 2
        )
        for key, set_cells in cells.items()
        for upper in (False, True)
    }
    while ranges := sorted(
        {bounds for bounds, _ in searches.values() if bounds.low < bounds.high}
    ):
        refined_cells = _refine_ranges(df, sets, ranges)
        for (key, upper), (bounds, rank) in searches.items():
            if bounds in refined_cells:
                searches[key, upper] = _locate_rank(key, refined_cells[bounds], rank)
    return {
        key: sum(searches[key, upper][0].low / 2 for upper in (False, True))
        for key in cells
    }


def _refine_ranges(
    df: DataFrame, sets: Sequence[Collection[int]], ranges: Sequence[_Range]
) -> dict[_Range, Cells]:
    """Subdivide each range into finer histogram cells."""
    names = sorted({bounds.name for bounds in ranges})
    ranges_df = local_table(
        df.sparkSession,
        [
            (
                range_id,
                part,
                names.index(bounds.name),
                bounds.low,
                bounds.high,
                bounds.rows <= SUBCELLS,
            )
            for range_id, bounds in enumerate(ranges)
            for part in sets[bounds.training_set]
        ],
        f"number int, {PART} int, variable int, low double, high double, few boolean",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    cell = F.when(F.col("few"), value).otherwise(
        F.floor((value - low) / (high - low) * SUBCELLS)
    )
    cells = (
        unpivot_numeric(df, names, keep=[PART])
        .join(F.broadcast(ranges_df), [PART, "variable"])
        .where(value.between(low, high))
        .groupBy("number", cell.alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    cells_by_range_id = _group_cells(cells.toArrow().sort_by("cell"), "number")
    return {
        bounds: cells_by_range_id[range_id] for range_id, bounds in enumerate(ranges)
    }


def _summarize_numeric_slot(
    name: str, cells: Cells, median: float, class_counts: np.ndarray
) -> _SlotStats:
    """Summarize a numeric input, imputing missing values as an extra median cell per class."""
    labels = np.append(cells[LABEL], [0, 1])
    counts = np.append(cells["n"], class_counts - _count_by_class(cells))
    # Remove rounding error from single-valued cells so that a constant input has zero variance.
    means = np.append(
        cells["average"].clip(cells["low"], cells["high"]), [median, median]
    )
    variances = np.append(
        cells["variance"] * (cells["low"] < cells["high"]), [0.0, 0.0]
    )

    def compute_moments(weights: np.ndarray) -> tuple[float, float]:
        proportions = weights / max(weights.sum(), 1)
        mean = median + proportions @ (means - median)
        return float(mean), float(proportions @ (variances + (means - mean) ** 2))

    center, variance = compute_moments(counts)
    scale = variance**0.5 or 1.0
    class_means, class_variances = np.transpose(
        [compute_moments(counts * (labels == c)) for c in (0, 1)]
    )
    return _SlotStats(
        numeric_feature(name, median, center, scale),
        (class_means - center) / scale,
        class_variances / scale**2,
        _compute_borders(cells, center, scale),
    )


def _compute_borders(cells: Cells, center: float, scale: float) -> np.ndarray:
    """Compute split thresholds: midpoints for low cardinality, else evenly spaced quantiles."""
    counts, *extremes = _merge_cells(cells)
    low, high = ((values - center) / scale for values in extremes)
    if len(counts) <= MAX_BORDERS + 1 and (low == high).all():
        return (high[:-1] + low[1:]) / 2
    cumulative_counts = counts.cumsum()
    ranks = np.linspace(0, cumulative_counts[-1], MAX_BORDERS + 2)[1:-1]
    cell = cumulative_counts.searchsorted(ranks)
    quantiles = (
        high[cell]
        - (high - low)[cell] * (cumulative_counts[cell] - ranks) / counts[cell]
    )
    # The epsilon keeps values that differ only by rounding error on the same side of a split.
    return np.unique(quantiles) + 1e-9


def _summarize_indicator_slots(
    name: str, cells: Cells, class_counts: np.ndarray
) -> list[_SlotStats]:
    """Summarize a categorical input's one-hot slots, imputing missing values with the mode."""
    categories, codes = np.unique(cells["category"], return_inverse=True)
    counts = np.zeros((len(categories), 2))
    np.add.at(counts, (codes, cells[LABEL]), cells["n"])
    mode = counts.sum(axis=1).argmax()
    counts[mode] += class_counts - counts.sum(axis=0)
    proportions = counts / np.maximum(class_counts, 1)
    return [
        _SlotStats(
            indicator_feature(name, category, code == mode),
            p,
            p * (1 - p),
            np.array([0.5]),
        )
        for code, (category, p) in enumerate(zip(categories, proportions))
    ]
