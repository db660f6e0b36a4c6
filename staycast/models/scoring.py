"""Score batch or streaming DataFrames with fitted models.

Models are evaluated on Arrow batches, and only the inputs they use leave the JVM. As a column
expression, a hundred trees generate a single method that is too large for the JVM to compile,
which makes scoring several times slower.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.customers import PREDICTION, SCORE, THRESHOLD
from staycast.functions.labels import literal_at
from staycast.functions.statistics import sigmoid
from staycast.models.classifiers import Constant
from staycast.models.encoding import MATRIX_CELLS, Encoding
from staycast.models.stored_forest import StoredForest
from staycast.models.training import Model
from staycast.session import map_batches, run_concurrently


def score(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with ``log_odds`` and ``churn_probability`` for each row.

    ``log_odds`` is null for models that output probabilities directly.
    """
    return score_models(df, [model], keep).drop("model")


def score_models(
    df: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    model_col: str | None = None,
) -> DataFrame:
    """Apply :func:`score` for several models in one scan, adding the model index as ``model``.

    If ``model_col`` is given, each row is scored only by the model whose index is in that column.
    Otherwise, every model scores every row.
    """
    standalone = {
        i: m
        for i, m in enumerate(models)
        if isinstance(m.classifier, Constant | StoredForest)
    }
    batched = {
        index: model for index, model in enumerate(models) if index not in standalone
    }

    def predict_with_model(index: int) -> DataFrame:
        input_df = df.filter(F.col(model_col) == index) if model_col else df
        return _predict_standalone(input_df, models[index], keep).withColumn(
            "model", F.lit(index)
        )

    output_dfs = run_concurrently(
        df.sparkSession, [partial(predict_with_model, i) for i in standalone]
    )
    output_dfs += [_predict_batched(df, batched, keep, model_col)] if batched else []

    output = F.col("output")
    is_log_odds = literal_at(
        [model.classifier.gives_log_odds for model in models], "model"
    )
    return reduce(DataFrame.unionByName, output_dfs).select(
        *keep,
        "model",
        F.when(is_log_odds, output).alias("log_odds"),
        F.when(is_log_odds, sigmoid(output))
        .otherwise(F.least(output, F.lit(1.0)))
        .alias(SCORE),
    )


def with_decision(scored_df: DataFrame, threshold: float | Column) -> DataFrame:
    """Add the threshold and a binary prediction: 1 if the probability is at or above it."""
    prediction = (F.col(SCORE) >= threshold).cast("int")
    return scored_df.withColumns({THRESHOLD: F.lit(threshold), PREDICTION: prediction})


def build_output_schema(
    df: DataFrame, keep: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema of the ``keep`` columns followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(extra_ddl)]
    )


def kept_and_encoded(
    encoding: Encoding,
    slots: Sequence[int],
    keep: Sequence[str],
    batches: Iterator[pa.RecordBatch],
    cells: int = MATRIX_CELLS,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the ``keep`` columns and feature matrix (``slots`` populated) per partition chunk."""
    for batch in encoding.portions(batches, cells):
        yield batch.select(keep), encoding.matrix(batch, slots)


def _predict_standalone(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Compute ``output`` for a constant model (no scan) or a stored forest (separate shuffle)."""
    encoding = model.encoding
    classifier = model.classifier
    if isinstance(classifier, Constant):
        return df.select(*keep, F.lit(classifier.probability).alias("output"))
    return classifier.outputs(
        df.select(*dict.fromkeys([*keep, *encoding.slots_by_input()])),
        partial(kept_and_encoded, encoding, classifier.slots(), keep),
        lambda batch, output: pa.record_batch(
            [*batch.columns, output], [*keep, "output"]
        ),
        build_output_schema(df, keep, "output double"),
    )


def _predict_batched(
    df: DataFrame, models: dict[int, Model], keep: Sequence[str], model_col: str | None
) -> DataFrame:
    # Models that score the same rows with the same preprocessing share one feature matrix.
    groups: dict[object, list[int]] = {}
    for index, model in models.items():
        groups.setdefault(index if model_col else model.encoding, []).append(index)
    group_specs = []
    for indices in groups.values():
        slots = sorted(
            {slot for index in indices for slot in models[index].classifier.slots()}
        )
        group_specs.append((models[indices[0]].encoding, slots, indices))
    widest_encoding = max((encoding for encoding, _, _ in group_specs), key=len)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in widest_encoding.portions(batches):
            for encoding, slots, indices in group_specs:
                subset = (
                    batch.filter(np.isin(batch[model_col], indices))
                    if model_col
                    else batch
                )
                matrix = encoding.matrix(subset, slots)
                for index in indices:
                    model_index = pa.array(np.full(subset.num_rows, index, np.int32))
                    output = pa.array(models[index].classifier.output(matrix))
                    arrays = [*subset.select(keep).columns, model_index, output]
                    yield pa.record_batch(arrays, [*keep, "model", "output"])

    inputs = [
        name
        for encoding, slots, _ in group_specs
        for name in encoding.slots_by_input(slots)
    ]
    columns = dict.fromkeys([*keep, *inputs, *([model_col] if model_col else [])])
    schema = build_output_schema(df, keep, "model int, output double")
    return map_batches(df.select(*columns), predict_partition, schema)
