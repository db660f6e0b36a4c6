"""Hamming distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs. Descending to children on opposite sides adds one mismatched
bit, and a pair is pruned as soon as it exceeds the error budget. Spark traverses the top of the
trie until a pair's subtries fit in one task, which then traverses the remaining levels.

The error budget grows with depth. Split the 64 bits into ``d + 1`` blocks arranged in a ring. If
two fingerprints differ in at most ``d`` bits, then from some starting block they have no mismatch
in the first block, at most one in the first two, and so on (the pigeonring principle; Qin and
Xiao, 2018). Building one trie per starting block therefore prunes most pairs without losing links.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.components import LINK_SCHEMA, build_star_links
from staycast.operators.sizing import attach, local_table
from staycast.session import checkpoint, ship_package

BITS = 64
KEYS_PER_TASK = 200_000
LEVELS_PER_STEP = 4
_PAIR_BATCH_SIZE = 100_000


def error_budget(depth: int, max_distance: int) -> int:
    """Return the number of mismatches allowed in the first ``depth`` bits of a node pair."""
    return sum(start < depth for start in _block_starts(max_distance)[1:])


def _block_starts(max_distance: int) -> list[int]:
    return [block * BITS // (max_distance + 1) for block in range(max_distance + 1)]


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Return links that connect all fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must have a single long column with no duplicates, and is scanned several
    times. Each task reduces its matches to star graphs, so it emits no more links for a dense
    cluster than the cluster has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    ship_package(fingerprints.sparkSession)
    fingerprint = F.col(fingerprints.columns[0])
    rotations = [
        F.struct(
            F.lit(shift).alias("turn"), _rotate_left(fingerprint, shift).alias("key")
        )
        for shift in _block_starts(max_distance)
    ]
    keys = fingerprints.select(F.inline(F.array(*rotations)))

    def link_subtries(group_key: tuple, group: pa.Table) -> pa.Table:
        shift, _, left_node, right_node = (value.as_py() for value in group_key)
        trie_keys = group["key"].to_numpy().view(np.uint64)
        is_left = group["on_left"].to_numpy()
        left = np.sort(trie_keys[is_left])
        right = left if left_node == right_node else np.sort(trie_keys[~is_left])
        links = trie_keys[:0], trie_keys[:0]
        for matches in join_tries(left, right, max_distance):
            links = build_star_links(*map(np.concatenate, zip(links, matches)))
        unrotated = [
            ((x >> shift) | (x << (BITS - shift) % BITS)).view(np.int64) for x in links
        ]
        return pa.table(unrotated, ["node", "root"])

    subtries = reduce(
        DataFrame.unionByName, _partition_subtries(keys, max_distance, keys_per_task)
    )
    pairs = subtries.groupBy("turn", "depth", "left", "right")
    return pairs.applyInArrow(link_subtries, LINK_SCHEMA)


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (BITS - shift) % BITS)
    )


def _partition_subtries(
    keys: DataFrame, max_distance: int, keys_per_task: int
) -> Iterator[DataFrame]:
    """Traverse the tries top-down, yielding each node pair's keys once they fit in one task."""
    roots = [(shift, 0, 0) for shift in _block_starts(max_distance)]
    pairs = local_table(keys.sparkSession, roots, "turn int, left long, right long")
    for depth in range(LEVELS_PER_STEP, BITS + 1, LEVELS_PER_STEP):
        node_keys = keys.withColumn("node", F.shiftrightunsigned("key", BITS - depth))
        nodes = node_keys.groupBy("turn", "node").count()
        pairs = checkpoint(
            _child_pairs(pairs, nodes, error_budget(depth, max_distance))
        )
        fits_in_task = (F.col("size") <= keys_per_task) | F.lit(depth == BITS)
        assignment = F.struct(
            "left", "right", (F.col("node") == F.col("left")).alias("on_left")
        )
        assignments = (
            pairs.filter(fits_in_task)
            .withColumn("node", F.explode(F.array_distinct(F.array("left", "right"))))
            .groupBy("turn", "node")
            .agg(F.collect_list(assignment).alias("seats"))
        )
        assigned_keys = attach(node_keys, assignments, ["turn", "node"])
        yield assigned_keys.select(
            "turn", F.lit(depth).alias("depth"), "key", F.inline("seats")
        )
        pairs = pairs.filter(~fits_in_task).drop("size")
        if not pairs.count():
            return


def _child_pairs(pairs: DataFrame, nodes: DataFrame, max_errors: int) -> DataFrame:
    """Expand ``pairs`` into pairs of child ``nodes`` within ``max_errors``, with key counts."""
    children = pairs.toDF("turn", "left_parent", "right_parent")
    for side in ("left", "right"):
        level = nodes.select(
            "turn", F.shiftrightunsigned("node", LEVELS_PER_STEP), "node", "count"
        )
        level = level.toDF("turn", f"{side}_parent", side, f"{side}_size")
        children = children.join(level, ["turn", f"{side}_parent"])
    left, right = F.col("left"), F.col("right")
    is_duplicate = (F.col("left_parent") == F.col("right_parent")) & (left > right)
    size = F.col("left_size") + F.when(left != right, F.col("right_size")).otherwise(0)
    is_candidate = (
        ~is_duplicate & (F.bit_count(left.bitwiseXOR(right)) <= max_errors) & (size > 1)
    )
    return children.filter(is_candidate).select(
        "turn", "left", "right", size.alias("size")
    )


def join_tries(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching key pairs from two tries. Pass the same array twice to self-join.

    A trie is a sorted array of distinct keys, and a node is the range of keys that share a prefix.
    Node pairs are processed depth first, in batches of bounded size.
    """
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]]))]
    while stack:
        depth, pairs = stack.pop()
        # Nodes with a single key no longer branch, so compare the two keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        first = left[pairs[0, is_leaf_pair]]
        second = right[pairs[2, is_leaf_pair]]
        is_match = (np.bitwise_count(first ^ second) <= max_distance) & (
            first != second
        )
        if is_match.any():
            yield first[is_match], second[is_match]
        if is_leaf_pair.all():
            continue
        left_start, left_end, right_start, right_end, errors = pairs[:, ~is_leaf_pair]
        left_ranges = _child_ranges(left, left_start, left_end, depth)
        right_ranges = _child_ranges(right, right_start, right_end, depth)
        pairs = np.hstack(
            [
                [
                    *left_ranges[left_bit],
                    *right_ranges[right_bit],
                    errors + (left_bit != right_bit),
                ]
                for left_bit in (0, 1)
                for right_bit in (0, 1)
            ]
        )
        is_candidate = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
        is_candidate &= pairs[4] <= error_budget(depth + 1, max_distance)
        if left is right:
            is_candidate &= pairs[0] <= pairs[2]
        pairs = pairs[:, is_candidate]
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, pairs[:, start : start + _PAIR_BATCH_SIZE]))


def _child_ranges(
    keys: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int
) -> list[tuple]:
    """Return the key ranges of each node's children for bit 0 and bit 1."""
    shift = BITS - 1 - depth
    split = np.searchsorted(keys, ((keys[start] >> shift) | 1) << shift)
    return [(start, split), (split, end)]
