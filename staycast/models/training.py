"""Fit multiple learners on multiple training sets of one table, sharing passes over the data.

Cross-validation fits the same learners on five overlapping training sets, and cutoff tuning
fits one learner on two. Batching those fits takes about as many Spark jobs as a single fit.
"""

from collections.abc import Callable, Collection, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import ID, LABEL
from staycast.functions.hashing import shuffle_key
from staycast.models.binning import Binning
from staycast.models.blocks import Block, Blocks, block_record, store_blocks
from staycast.models.classifiers import Classifier
from staycast.models.encoding import MAX_FEATURES, Encoding
from staycast.models.provenance import Provenance
from staycast.models.summary import PART, TrainingSetSummary, summarize
from staycast.session import run_concurrently


@dataclass(frozen=True)
class Model:
    """An encoding and classifier fitted on the same training data, with that data's provenance."""

    encoding: Encoding
    classifier: Classifier
    provenance: Provenance = Provenance()


@dataclass
class TrainingSets:
    """Training sets defined as unions of one table's parts, each preprocessed independently."""

    rows: DataFrame
    sets: Sequence[Collection[int]]
    summaries: Sequence[TrainingSetSummary]

    @cached_property
    def binnings(self) -> list[Binning]:
        return [Binning(summary.borders) for summary in self.summaries]

    def dense_blocks(self, rows_per_task: int) -> Blocks:
        """Build blocks containing the encoded ``matrix`` and ``labels``."""
        return self._blocks(
            lambda index, matrix, keys: {"matrix": matrix}, rows_per_task, even=False
        )

    def binned_blocks(self, rows_per_task: int, with_keys: bool = False) -> Blocks:
        """Build blocks of ``packed`` bins and ``labels``, optionally with hashed ids as ``keys``."""
        binnings = self.binnings

        def build_block(index: int, matrix: np.ndarray, keys: np.ndarray) -> Block:
            return {"packed": binnings[index].pack(matrix)} | (
                {"keys": keys} if with_keys else {}
            )

        return self._blocks(build_block, rows_per_task, even=True)

    def _blocks(
        self, build_block: Callable[..., Block], rows_per_task: int, even: bool
    ) -> Blocks:
        sets = self.sets
        encodings = [summary.encoding for summary in self.summaries]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in max(encodings, key=len).portions(batches):
                for index, (parts, encoding) in enumerate(zip(sets, encodings)):
                    in_set = np.isin(batch[PART].to_numpy(), list(parts))
                    if in_set.any():
                        set_batch = batch if in_set.all() else batch.filter(in_set)
                        block = build_block(
                            index,
                            encoding.matrix(set_batch),
                            set_batch["_key"].to_numpy(),
                        )
                        block["labels"] = set_batch[LABEL].to_numpy().astype(np.uint8)
                        yield block_record(index, block)

        rows_per_set = [summary.rows for summary in self.summaries]
        return store_blocks(self.rows, encode, rows_per_set, rows_per_task, even)


# A learner is a frozen dataclass of hyperparameters. The trainer registered for its type takes
# any number of such learners and returns one classifier per learner and training set.
Learner = Hashable
Trainer = Callable[[Sequence[Learner], TrainingSets], list[list[Classifier]]]

_TRAINERS: dict[type, Trainer] = {}


def register_trainer(*learner_types: type) -> Callable[[Trainer], Trainer]:
    """Register the decorated function as the trainer for the given learner types."""

    def register(trainer: Trainer) -> Trainer:
        _TRAINERS.update(dict.fromkeys(learner_types, trainer))
        return trainer

    return register


def fit_models(
    df: DataFrame,
    inputs: Sequence[str],
    learners: Sequence[Learner],
    sets: Sequence[Collection[int]],
    id_column: str = ID,
    max_features: int = MAX_FEATURES,
) -> list[list[Model]]:
    """For each learner, fit one model per training set.

    ``df`` must contain the id, the ``inputs``, the label ``y_true`` and an integer ``part``. Each
    entry in ``sets`` lists the parts to train on; other rows do not affect that set's models.
    See :func:`summarize` for ``max_features``.
    """
    learners_by_trainer: dict[Trainer, list[Learner]] = {}
    for learner in dict.fromkeys(learners):
        learners_by_trainer.setdefault(_TRAINERS[type(learner)], []).append(learner)
    training_df = df.filter(F.col(PART).isin(set().union(*sets))).select(
        *inputs, LABEL, PART, shuffle_key("row", 0, id_column).alias("_key")
    )
    data = TrainingSets(
        training_df, sets, summarize(training_df, inputs, sets, max_features)
    )
    jobs = [
        partial(trainer, group, data) for trainer, group in learners_by_trainer.items()
    ]
    results = run_concurrently(df.sparkSession, jobs)
    fitted = dict(zip(chain(*learners_by_trainer.values()), chain(*results)))
    return [
        [
            Model(summary.encoding, classifier)
            for summary, classifier in zip(data.summaries, fitted[learner])
        ]
        for learner in learners
    ]


def fit_model(
    df: DataFrame, inputs: Sequence[str], learner: Learner, **options
) -> Model:
    """Fit one learner on all rows of ``df``, forwarding ``options`` to :func:`fit_models`."""
    return fit_models(
        df.withColumn(PART, F.lit(0)), inputs, [learner], [[0]], **options
    )[0][0]
