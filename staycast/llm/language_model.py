"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted without pruning, so the filter grows with the corpus. A filter
within the size limit is broadcast; a larger one stays in its table and lookup requests are
shuffled to its shards. Both strategies produce the same scores.

Tokens are the words after lower-casing A-Z, followed by an end-of-text token. Each token is
identified by a 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import bloom, runs
from staycast.llm.bloom import LevelLookup
from staycast.llm.corpus import select_most_frequent
from staycast.llm.ngrams import Tokens
from staycast.llm.words import chunk_text_batches
from staycast.session import map_batches, run_concurrently
from staycast.sources.files import stage_table

PSEUDOCOUNT = 0.1
TEXT_BYTES_PER_SHARD = 8 << 20
MIN_SHARDS = 16
MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_TOKENS = 500_000

_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, gain double, score double, rare array<long>"

Scorer = Callable[[pa.Array, pa.Array, LevelLookup], pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation on top of an add-0.1 unigram distribution."""

    order: int
    context_weight: float
    n_texts: int
    n_tokens: int
    n_types: int

    @property
    def unigram_total(self) -> float:
        return self.n_tokens + PSEUDOCOUNT * (self.n_types + 1)

    def log_probabilities(self, tokens: Tokens, get_levels: LevelLookup) -> np.ndarray:
        """Return each text's log10 probability. ``get_levels`` probes the filter for sorted keys."""

        def estimate_counts(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            return bloom.ESTIMATED_COUNT_BY_LEVEL[get_levels(unique_keys)][inverse]

        counts = np.minimum(estimate_counts(tokens.keys), self.n_tokens)[tokens.codes]
        probability = (counts + PSEUDOCOUNT) / self.unigram_total
        for ngrams in tokens.longer_ngrams(self.order):
            context_counts = tokens.previous(counts, at_start=self.n_texts)
            # An n-gram cannot be more frequent than its parts; cap it to correct false positives.
            counts = np.minimum(
                estimate_counts(ngrams), np.minimum(counts, context_counts)
            )
            weight = self.context_weight * (context_counts > 0)
            probability += weight * (
                counts / np.maximum(context_counts, 1) - probability
            )
        return runs.sums(np.log10(probability), tokens.counts)


@dataclass(frozen=True)
class LanguageModel:
    """A Bloom filter stored as a table of ``n_shards`` shards, plus exact token counts."""

    smoothing: Smoothing
    n_shards: int
    shards: DataFrame
    vocabulary: DataFrame


def fit_language_model(
    docs: DataFrame, order: int = 2, context_weight: float = 0.3
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in ``text``. Null texts are treated as empty.

    ``context_weight`` is the interpolation weight given to each longer known context.
    """
    if order < 1 or not 0 <= context_weight < 1:
        raise ValueError("order must be at least 1, and context_weight in [0, 1)")
    texts = docs.select("text")
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(
        MIN_SHARDS, math.ceil((n_bytes or 0) * max(order - 1, 1) / TEXT_BYTES_PER_SHARD)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngram_counts in _partial_counts(batches, order):
            yield bloom.pack_counts_by_shard(ngram_counts, n_shards)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _partial_counts(batches, 1):
            yield pa.record_batch({"token": keys.view(np.int64), "count": counts})

    shards = bloom.build_shards(map_batches(texts, count_ngrams, bloom.COUNTS_SCHEMA))
    token_counts = map_batches(texts, count_tokens, "token long, count long")
    vocabulary = token_counts.groupBy("token").agg(F.sum("count").alias("count"))
    shards, vocabulary = run_concurrently(
        docs.sparkSession,
        [
            partial(stage_table, shards, "ngram-filter"),
            partial(stage_table, vocabulary, "tokens"),
        ],
    )
    n_tokens, n_types = vocabulary.agg(F.sum("count"), F.count("*")).first()
    smoothing = Smoothing(order, context_weight, n_texts, n_tokens or 0, n_types)
    return LanguageModel(smoothing, n_shards, shards, vocabulary)


def _partial_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[bloom.Counts]:
    """Yield a task's n-gram counts, pre-aggregated within a fixed memory budget."""
    buffer = []
    for _, texts in chunk_text_batches(batches):
        tokens = Tokens.of(texts)
        buffer.append((tokens.keys, tokens.frequencies()))
        buffer += [
            np.unique(keys, return_counts=True) for keys in tokens.longer_ngrams(order)
        ]
        if sum(len(keys) for keys, _ in buffer) >= bloom.KEYS_AT_ONCE:
            yield bloom.merge_counts(buffer)
            buffer = []
    if buffer:
        yield bloom.merge_counts(buffer)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    common_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10
    probability under the unigram distribution with exact counts. ``n_known`` counts the tokens
    seen in training. Counts for the top ``common_tokens`` tokens are broadcast and the rest are
    joined, so the join has no hot keys.

    A null text is treated as empty and has only the end-of-text token. Null ids and duplicate rows
    are preserved. A model fitted on no texts has only the unknown token and scores every text 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    smoothing = model.smoothing
    top_tokens = select_most_frequent(model.vocabulary, common_tokens).toArrow()
    top_tokens = [column.to_numpy() for column in top_tokens.sort_by("token").columns]
    top_tokens = docs.sparkSession.sparkContext.broadcast(top_tokens)

    def score_chunk(
        doc_ids: pa.Array, texts: pa.Array, get_levels: LevelLookup
    ) -> pa.RecordBatch:
        tokens = Tokens.of(texts)
        keys = tokens.keys.view(np.int64)
        counts = runs.look_up(*top_tokens.value, keys, absent=0)
        is_rare = (counts == 0)[tokens.codes]
        n_rare = runs.sums(is_rare, tokens.counts)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": tokens.counts,
                "n_known": tokens.counts - n_rare,
                "gain": runs.sums(
                    np.log10(1 + counts / PSEUDOCOUNT)[tokens.codes], tokens.counts
                ),
                "score": smoothing.log_probabilities(tokens, get_levels),
                "rare": runs.to_lists(keys[tokens.codes[is_rare]], n_rare),
            }
        )

    can_broadcast = (
        model.shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    ) <= max_broadcast_bytes
    scored = (_score_with_broadcast if can_broadcast else _score_with_shuffle)(
        rows, model, score_chunk
    )
    scored = stage_table(
        scored.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )
    return _add_rare_tokens(scored, model)


def _score_with_broadcast(
    rows: DataFrame, model: LanguageModel, score: Scorer
) -> DataFrame:
    """Broadcast the filter one shard at a time and score the texts without a shuffle."""
    sc = rows.sparkSession.sparkContext
    n_shards = model.n_shards
    broadcasts = {
        shard: sc.broadcast(bits) for shard, bits in model.shards.toLocalIterator(True)
    }

    def get_levels(keys: np.ndarray) -> np.ndarray:
        return bloom.probe_shards(
            lambda i: broadcasts[i].value if i in broadcasts else b"", n_shards, keys
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in chunk_text_batches(batches):
            yield score(chunk["doc_id"], texts, get_levels)

    return map_batches(rows, score_batches, _SCORE_SCHEMA)


def _score_with_shuffle(
    rows: DataFrame, model: LanguageModel, score: Scorer
) -> DataFrame:
    """Score blocks of texts by shuffling lookups for their distinct n-grams to the shards."""
    order = model.smoothing.order
    n_shards = model.n_shards

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (chunk, texts) in enumerate(
            chunk_text_batches(batches), first_block_id
        ):
            yield pa.record_batch(
                {
                    "block": np.full(len(texts), block_id),
                    "doc_id": chunk["doc_id"],
                    "text": texts,
                }
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                tokens = Tokens.of(
                    batch["text"].filter(pc.equal(batch["block"], block_id))
                )
                keys = np.concatenate([tokens.keys, *tokens.longer_ngrams(order)])
                yield bloom.build_lookup_requests(block_id.as_py(), keys, n_shards)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].combine_chunks()
        texts = block["text"].combine_chunks()
        return pa.table(score(doc_ids, texts, bloom.build_level_lookup(responses)))

    # Materialize the blocks so that a retried task cannot assign different block ids.
    blocks = map_batches(rows, assign_block_ids, "block long, doc_id long, text string")
    blocks = stage_table(blocks, "text-blocks")
    responses = bloom.process_lookup_requests(
        map_batches(blocks, build_requests, bloom.REQUEST_SCHEMA), model.shards
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)


def _add_rare_tokens(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Join the token counts that were not broadcast to complete the exact unigram statistics.

    ``gain`` is the score that known tokens add over a baseline in which every token is unknown.
    """
    rare_stats = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / PSEUDOCOUNT)).alias("rare_gain"),
        )
    )
    all_unknown_score = F.col("n_tokens") * math.log10(
        PSEUDOCOUNT / model.smoothing.unigram_total
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (all_unknown_score + F.col("gain") + F.zeroifnull("rare_gain")).alias(
            "base_score"
        ),
        "score",
    )
