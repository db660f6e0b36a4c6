"""Bin-pack tokenised documents into fixed-length sequences, splitting only oversized documents.

The planner only receives a histogram of piece lengths and returns the number of sequences to build
for each configuration. Each piece is then assigned a slot by its rank among pieces of equal length.
This gives a global packing while each task only processes its own partition.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.hashing import row_hash
from staycast.llm import runs
from staycast.llm.cutting_stock import Configuration, plan_bins
from staycast.llm.tokens import ID_TYPE, TextEncoder
from staycast.llm.words import byte_strings, chunk_text_batches
from staycast.operators.ordering import shuffled_positions
from staycast.session import map_batches, ship_package
from staycast.sources.files import stage_table

SEQUENCE_LENGTH = 1024
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it if it exceeds ``sequence_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only the first piece can be partial, so the EOS token always
    has full context. A null or empty text yields only the EOS token. Null ids and duplicate rows
    pass through. ``tokenizer_file`` only needs to exist on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch, texts in chunk_text_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, runs.bounds(counts)[1:], eos_token_id)
            yield _build_piece_batch(batch["doc_id"], ids, counts + 1, sequence_length)

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenize_batches,
        PIECE_SCHEMA,
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    doc_idx = runs.run_ids(piece_counts)
    piece_idx = runs.ranges(0, piece_counts)
    end = counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": byte_strings(ids, runs.bounds(end - start) * ID_TYPE.itemsize),
        }
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` (zero-based) and an ``offset`` (contiguous from 0).

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are carried through the shuffle, so
    drop ``ids`` if you only need the layout. Duplicate rows each get their own slot. Empty input
    produces no sequences.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = stage_table(pieces.drop("sequence_id", "offset"), "pieces")
    demand = np.zeros(sequence_length + 1, np.int64)
    length_bucket = F.when(
        F.col("length").between(1, sequence_length), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"piece lengths must be between 1 and {sequence_length}")
    # The broadcast size is bounded by the sequence length: one entry per slot of each distinct
    # configuration.
    slot_lookup = spark.sparkContext.broadcast(
        (runs.bounds(demand), *_build_slots(plan_bins(demand)))
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_slot(length: pa.Array, position: pa.Array) -> pa.Array:
        rank_offsets, first_rank, first_sequence, offset = slot_lookup.value
        rank = rank_offsets[length.to_numpy()] + position.to_numpy() - 1
        slot = np.searchsorted(first_rank, rank, "right") - 1
        sequence_id = first_sequence[slot] + rank - first_rank[slot]
        return pa.record_batch(
            {"sequence_id": sequence_id, "offset": offset[slot]}
        ).to_struct_array()

    hash_col = row_hash(pieces.schema).alias("identity")
    hashed = pieces.select(F.struct("*").alias("row"), "length", hash_col)
    ranked = shuffled_positions(hashed, ["length"], "identity", seed=0)
    assigned = ranked.select("row", assign_slot("length", "position").alias("seat"))
    return assigned.select("row.*", "seat.*")


def _build_slots(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's first piece rank (by length), first sequence id and offset."""
    slots, first_sequence = [], 0
    for lengths, n_sequences in sorted(plan.items()):
        offsets = runs.bounds(lengths).tolist()
        slots += [
            (length, first_sequence, offset, n_sequences)
            for length, offset in zip(lengths, offsets)
        ]
        first_sequence += n_sequences
    _, sequence_ids, offsets, n_sequences = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return runs.bounds(n_sequences)[:-1], sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
