"""Variable-order Markov models over the bytes of short strings, with Witten-Bell smoothing.

Each n-gram is packed into one integer: a leading 1 followed by its bytes. Dropping the last byte
gives its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm import runs
from staycast.llm.corpus import select_most_frequent
from staycast.llm.words import text_bytes, chunk_text_batches
from staycast.session import checkpoint, map_batches

MAX_ORDER = 6
# Start- and end-of-string sentinels. These bytes never occur in UTF-8.
_START, _END = 0xFE, 0xFF


@dataclass(frozen=True)
class MarkovModel:
    """Discounted n-gram probabilities (``share``) and per-context backoff weights (``rest``)."""

    order: int
    ngrams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray

    def log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean natural log-probability per byte, including the end sentinel."""
        lengths = np.diff(text_bytes(texts)[1]) + 1
        probability = np.full(lengths.sum(), 1 / 256)
        for ngrams in _ngrams(texts, self.order):
            probability *= runs.look_up(self.contexts, self.rest, ngrams >> 8, absent=1)
            probability += runs.look_up(self.ngrams, self.share, ngrams, absent=0)
        return runs.sums(np.log(probability), lengths) / lengths


def fit_markov(
    texts: DataFrame, order: int, min_context: int, max_ngrams: int
) -> MarkovModel:
    """Fit a Markov model on the ``text`` column, with contexts of up to ``order`` bytes.

    A context is used only if it occurs at least ``min_context`` times, so the effective order
    depends on the data. The model keeps at most ``max_ngrams`` of the most frequent n-grams, at 32
    bytes each. The probability mass of pruned n-grams backs off to the shorter context, so every
    distribution still sums to one.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunk_text_batches(batches):
            for ngrams in _ngrams(chunk, order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch({"ngram": unique_ngrams, "count": counts})

    # Each window partition has at most 256 rows, one per possible next byte.
    by_context = Window.partitionBy(F.shiftright("ngram", 8))
    ngram_counts = checkpoint(
        map_batches(texts.select("text"), count_ngrams, "ngram long, count long")
        .groupBy("ngram")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "total": F.sum("count").over(by_context),
                "kinds": F.count("*").over(by_context),
            }
        )
        .filter(F.col("total") >= min_context)
    )
    probability = (F.col("count") / (F.col("total") + F.col("kinds"))).alias("share")
    table = (
        select_most_frequent(ngram_counts, max_ngrams)
        .select("ngram", probability)
        .toArrow()
        .sort_by("ngram")
    )
    ngrams = table["ngram"].to_numpy()
    probability = table["share"].to_numpy()
    contexts, sizes = np.unique(ngrams >> 8, return_counts=True)
    return MarkovModel(
        order, ngrams, probability, contexts, 1 - runs.sums(probability, sizes)
    )


def _ngrams(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at every byte and end sentinel, for each context length from 0."""
    data, offsets = text_bytes(texts)
    symbols = np.insert(data, offsets[1:], _END).astype(np.int64)
    positions = runs.ranges(0, np.diff(offsets) + 1)
    packed = np.zeros_like(symbols)
    for lag in range(order + 1):
        packed |= np.where(positions >= lag, np.roll(symbols, lag), _START) << 8 * lag
        yield packed | 1 << 8 * (lag + 1)
