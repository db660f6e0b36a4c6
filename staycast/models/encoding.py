"""Fitted preprocessing that encodes model inputs as numeric feature vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.labels import literal_at
from staycast.functions.numbers import finite_or_null
from staycast.operators.sizing import local_table

MAX_FEATURES = 20_000
# Maximum number of values a task encodes at a time, regardless of vector width.
MATRIX_CELLS = 1 << 22
# The equivalent limit for operations that hold several matrices in memory at once.
WORKING_CELLS = 1_500_000


class Feature(NamedTuple):
    """One slot of the feature vector: a standardised numeric value or a one-hot indicator.

    ``fill`` is the value imputed for a missing input: the median for a numeric feature, and for an
    indicator 1 if its category is the mode, otherwise 0. ``when_missing`` is the corresponding
    encoded value.
    """

    name: str
    input_name: str
    category: str | None
    center: float
    spread: float
    when_missing: float
    fill: float

    @property
    def is_numeric(self) -> bool:
        return self.category is None

    @property
    def is_bit(self) -> bool:
        """Whether the slot is always 0 or 1."""
        return not self.is_numeric and self.when_missing in (0, 1)

    @property
    def raw_name(self) -> str:
        return f"{'numeric' if self.is_numeric else 'categorical'}__{self.name}"


def numeric_feature(
    input_name: str, fill: float, center: float, spread: float
) -> Feature:
    """Create a numeric feature that is imputed, centred and scaled."""
    return Feature(
        input_name, input_name, None, center, spread, (fill - center) / spread, fill
    )


def indicator_feature(input_name: str, category: str, is_mode: bool) -> Feature:
    """Create the one-hot indicator for one category of a string input."""
    fill = float(is_mode)
    return Feature(
        f"{input_name}_{category}", input_name, category, 0.0, 1.0, fill, fill
    )


@dataclass(frozen=True)
class Encoding:
    """The features of a model in slot order. A category without a slot encodes as all zeros."""

    features: tuple[Feature, ...]

    def __len__(self) -> int:
        return len(self.features)

    def slots_by_input(
        self, slots: Sequence[int] | None = None
    ) -> dict[str, list[int]]:
        """Group the given slots (all by default) by input column name."""
        inputs: dict[str, list[int]] = {}
        for slot in range(len(self)) if slots is None else slots:
            inputs.setdefault(self.features[slot].input_name, []).append(slot)
        return inputs

    def vector(self) -> Column:
        """Return the feature vector as an ``array<double>`` expression."""
        arrays = [F.array().cast("array<double>")]
        for is_numeric, group in groupby(
            self.features, lambda feature: feature.is_numeric
        ):
            arrays.append(
                (_standardise_numeric if is_numeric else _one_hot_encode)(list(group))
            )
        return F.concat(*arrays)

    def matrix(
        self, batch: pa.RecordBatch, slots: Sequence[int] | None = None
    ) -> np.ndarray:
        """Encode a batch within a task as a (slots x rows) matrix. Unselected slots stay 0."""
        matrix = np.zeros((len(self), batch.num_rows))
        for name, input_slots in self.slots_by_input(slots).items():
            column, features = batch.column(name), [
                self.features[slot] for slot in input_slots
            ]
            if features[0].is_numeric:
                values = column.to_numpy(zero_copy_only=False).astype(float)
                missing = np.flatnonzero(~np.isfinite(values))
                encoded = ((values - f.center) / f.spread for f in features)
            else:
                categories = pa.array([f.category for f in features], column.type)
                codes = pc.index_in(column, categories).fill_null(-1).to_numpy()
                missing = np.flatnonzero(column.is_null())
                encoded = (codes == code for code in range(len(features)))
            for slot, feature, row in zip(input_slots, features, encoded):
                matrix[slot] = row
                matrix[slot, missing] = feature.when_missing
        return matrix

    def portions(
        self, batches: Iterator[pa.RecordBatch], max_cells: int = MATRIX_CELLS
    ) -> Iterator[pa.RecordBatch]:
        """Rebatch a task's input into the largest batches whose matrix fits in ``max_cells``."""
        max_rows = max(1, max_cells // max(len(self), 64))
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                chunk = batch.slice(start, max_rows)
                if buffered_rows + chunk.num_rows > max_rows:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
                buffer.append(chunk)
                buffered_rows += chunk.num_rows
        if buffer:
            yield pa.concat_batches(buffer)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot with its fitted preprocessing parameters."""
        rows = [
            (slot, f.name, f.raw_name, f.input_name, f.category)
            + (
                (f.fill, f.center, f.spread, None)
                if f.is_numeric
                else (None,) * 3 + (f.fill == 1,)
            )
            for slot, f in enumerate(self.features)
        ]
        schema = (
            "slot int, feature string, raw_feature string, input_name string, category string, "
            "fill_number double, center double, spread double, is_mode boolean"
        )
        return local_table(spark, rows, schema)


def _standardise_numeric(features: Sequence[Feature]) -> Column:
    """Impute and standardise numeric features in a single array ``transform``.

    This also excludes the projection from whole-stage code generation, which would produce a
    method too large for the JVM to compile.
    """

    def encode(value: Column, index: Column) -> Column:
        center, spread, when_missing = (
            literal_at([getattr(feature, name) for feature in features], index)
            for name in ("center", "spread", "when_missing")
        )
        return F.coalesce((finite_or_null(value) - center) / spread, when_missing)

    return F.transform(F.array(*(feature.input_name for feature in features)), encode)


def _one_hot_encode(features: Sequence[Feature]) -> Column:
    inputs = {
        name: F.col(name) for name in {feature.input_name for feature in features}
    }
    indicators = (
        F.coalesce(
            (inputs[f.input_name] == f.category).cast("double"), F.lit(f.when_missing)
        )
        for f in features
    )
    return F.array(*indicators)
