"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

Texts are read once and never shuffled. Fingerprints are deduplicated before the join, so its cost
does not depend on the number of exact duplicates.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import runs
from staycast.llm.components import connected_components
from staycast.llm.corpus import DOCUMENT_KEY, document_key, join_decisions
from staycast.llm.trie_join import BITS, KEYS_PER_TASK, find_hamming_links
from staycast.llm.words import chunk_texts, split_words
from staycast.operators.sizing import attach
from staycast.session import ship_package
from staycast.sources.files import stage_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long), ``component_id`` (the
    group's smallest id), ``root`` (its smallest fingerprint) and the document key.

    A text shorter than ``shingle_words`` is treated as one shingle. Null and blank texts have
    fingerprint zero and are grouped normally. Rows with a null id are included; ``component_id``
    is null only if every id in the group is null. Duplicate rows get identical results.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [fingerprints(chunk, shingle_words) for chunk in chunk_texts(texts)]
            )
        )

    fingerprinted = docs.select(
        "doc_id", *document_key(), fingerprint("text").alias("fingerprint")
    )
    fingerprinted = stage_table(fingerprinted, "fingerprints")
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    distinct_fingerprints = stage_table(distinct_fingerprints, "distinct-fingerprints")
    links = find_hamming_links(
        distinct_fingerprints.select("fingerprint"), max_distance, keys_per_task
    )
    groups = _get_duplicate_groups(distinct_fingerprints, connected_components(links))
    return attach(fingerprinted, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
        *DOCUMENT_KEY,
    )


def _get_duplicate_groups(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``fingerprint``, ``root`` and ``component_id`` for groups with more than one row."""
    members = components.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    )
    duplicates = (
        distinct_fingerprints.join(members.distinct(), "fingerprint", "left")
        .filter(F.col("root").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"
        )
    )
    component_ids = duplicates.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return attach(duplicates.drop("first_id"), component_ids, ["root"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. If the selected row has exact duplicates, only one copy is kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOCUMENT_KEY, "count")
    representatives = (
        groups.groupBy("root", "doc_id", *DOCUMENT_KEY)
        .count()
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    representatives = stage_table(representatives, "representatives")
    unique_docs, duplicated_docs = (
        join_decisions(
            docs, representatives.filter(condition).select(*DOCUMENT_KEY), "left_semi"
        )
        for condition in (F.col("count") == 1, F.col("count") > 1)
    )
    return unique_docs.unionByName(duplicated_docs.dropDuplicates(DOCUMENT_KEY)).select(
        "row.*"
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = runs.ranges(runs.bounds(word_counts)[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    # Join all words with single spaces so that every shingle is a slice of one string.
    joined = (
        pc.binary_join(runs.to_lists(words, [len(words)]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    offsets = runs.bounds(pc.binary_length(words).to_numpy() + 1)
    slices = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    digests = map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED))
    hashes = np.fromiter(digests, np.uint64, len(starts))
    majority = 2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _count_set_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Count how many of each text's hashes have each bit set.

    Each addition updates eight one-byte counters packed into a uint64. Hashes are summed in blocks
    of at most 255 so that the counters cannot overflow.
    """
    block_counts = -(-shingle_counts // 255)
    starts = np.repeat(
        runs.bounds(shingle_counts)[:-1], block_counts
    ) + 255 * runs.ranges(0, block_counts)
    bit_counts = np.empty((len(starts), BITS), np.int32)
    for bit in range(8):
        packed = np.add.reduceat(
            (hashes >> bit) & np.uint64(0x0101010101010101), starts
        )
        bit_counts[:, bit::8] = packed.astype("<u8").view(np.uint8).reshape(-1, 8)
    return runs.sums(bit_counts, block_counts)
