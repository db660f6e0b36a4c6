"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007) built with Spark.

A key seen ``c`` times has level ``1 + floor(log2(c))`` and is inserted once for every level up to
its own. Probing successive levels until the first miss recovers the level, which is never
underestimated and rarely overestimated. All bits of an insertion fall in one 64-bit word, so each
probe takes a single memory access.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import runs
from staycast.llm.words import byte_strings, text_bytes
from staycast.operators.sizing import cogroup_with_shards
from staycast.session import ship_package

# Gives a false positive rate of about 1 in 60 per probe.
BITS_PER_ENTRY = 10
NUM_HASHES = 5
MAX_LEVEL = 63
KEYS_AT_ONCE = 2_000_000

COUNTS_SCHEMA = "shard int, keys binary, counts binary"
SHARD_SCHEMA = "shard int, bits binary"
REQUEST_SCHEMA = "shard int, keys binary, asker long"
RESPONSE_SCHEMA = "asker long, keys binary, levels binary"

# Midpoint of the count range covered by each level.
ESTIMATED_COUNT_BY_LEVEL = np.array(
    [0.0] + [(3 * 2.0 ** (level - 1) - 1) / 2 for level in range(1, 64)]
)

_LEVEL_SALTS = runs.splitmix64(np.arange(MAX_LEVEL + 1, dtype=np.uint64))

Counts = tuple[np.ndarray, np.ndarray]
LevelLookup = Callable[[np.ndarray], np.ndarray]


def merge_counts(partial_counts: Iterable[Counts]) -> Counts:
    """Merge (keys, counts) pairs into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    # Most keys have a count of one, and a direct sort is much faster than an argsort.
    unique_keys, totals = np.unique(keys, return_counts=True)
    repeated = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[repeated]),
        counts[repeated].astype(np.int64) - 1,
    )
    return unique_keys, totals


def get_shard_bounds(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys and return the non-empty shard ids and their boundary offsets."""
    shard_ids = ((sorted_keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(shard_ids))


def pack_counts_by_shard(partial_counts: Counts, num_shards: int) -> pa.RecordBatch:
    """Pack a task's sorted partial counts into one row per shard."""
    keys, counts = partial_counts
    shard_ids, bounds = get_shard_bounds(keys, num_shards)
    packed = byte_strings(keys, 8 * bounds), byte_strings(
        counts.astype(np.uint32), 4 * bounds
    )
    return pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])


def build_shards(partial_counts: DataFrame) -> DataFrame:
    """Sum the counts from :func:`pack_counts_by_shard`, then size and build a filter per shard."""
    ship_package(partial_counts.sparkSession)
    return partial_counts.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_pending = [], 0
    for batch in batches:
        buffer.append(
            (_unpack(batch["keys"], np.uint64), _unpack(batch["counts"], np.uint32))
        )
        num_pending += len(buffer[-1][0])
        # Merge incrementally so that keys emitted by every task do not accumulate in memory.
        if num_pending >= KEYS_AT_ONCE:
            buffer, num_pending = [merge_counts(buffer)], 0
    yield pa.record_batch(
        {"shard": batch["shard"][:1], "bits": [fill(*merge_counts(buffer)).tobytes()]}
    )


def fill(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter from distinct keys and their counts, as an array of 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 8, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(words, *_get_word_and_mask(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def probe(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level in a single filter, or 0 if the key is absent."""
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys) if len(words) else 0)
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_idx):
            break
        word_idx, mask = _get_word_and_mask(keys[active_idx], level, len(words))
        active_idx = active_idx[words[word_idx] & mask == mask]
        levels[active_idx] = level
    return levels


def probe_shards(
    get_bits: Callable[[int], bytes], num_shards: int, sorted_keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in the shard that covers it."""
    levels = np.zeros(len(sorted_keys), np.int8)
    shard_ids, bounds = get_shard_bounds(sorted_keys, num_shards)
    for shard, start, end in zip(shard_ids.tolist(), bounds, bounds[1:]):
        levels[start:end] = probe(
            np.frombuffer(get_bits(shard), np.uint64), sorted_keys[start:end]
        )
    return levels


def build_lookup_requests(
    requester_id: int, keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Deduplicate the keys and pack them into one request row per target shard."""
    keys = np.unique(keys, return_counts=True)[0]
    shard_ids, bounds = get_shard_bounds(keys, num_shards)
    columns = [
        shard_ids,
        byte_strings(keys, 8 * bounds),
        np.full(len(shard_ids), requester_id),
    ]
    return pa.record_batch(columns, ["shard", "keys", "asker"])


def process_lookup_requests(questions: DataFrame, shards: DataFrame) -> DataFrame:
    """Probe the distributed filter and return each requester's matched keys and their levels."""
    cogrouped = cogroup_with_shards(
        questions, shards, "asker", F.length("keys") / 8, KEYS_AT_ONCE
    )
    return cogrouped.applyInArrow(_process_shard_requests, RESPONSE_SCHEMA)


def _process_shard_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    data, bounds = text_bytes(questions["keys"].combine_chunks())
    keys = data.view(np.uint64)
    levels = probe(_unpack(shard["bits"].combine_chunks(), np.uint64), keys)
    found = levels > 0
    bounds = runs.bounds(found)[bounds // 8]
    packed = byte_strings(keys[found], 8 * bounds), byte_strings(levels[found], bounds)
    return pa.table([questions["asker"], *packed], ["asker", "keys", "levels"])


def build_level_lookup(responses: pa.Table) -> LevelLookup:
    """Build a key-to-level function from one requester's :func:`process_lookup_requests` rows."""
    keys = _unpack(responses["keys"].combine_chunks(), np.uint64)
    levels = _unpack(responses["levels"].combine_chunks(), np.int8)
    order = np.argsort(keys)
    return partial(runs.look_up, keys[order], levels[order], absent=0)


def _unpack(column: pa.Array, kind: type) -> np.ndarray:
    return text_bytes(column)[0].view(kind)


def _get_word_and_mask(
    keys: np.ndarray, level: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = runs.splitmix64(keys + _LEVEL_SALTS[level])
    mask = np.zeros_like(hashes)
    for hash_idx in range(NUM_HASHES):
        mask |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64), mask
