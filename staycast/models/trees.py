"""Binary decision trees, each stored as an array of nodes with the root at index 0."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# A row goes to node ``left + 1`` if its feature ``slot`` is above ``border``, else to ``left``.
# ``cover`` is the training weight that reached the node, and ``gain`` is its split's improvement.
NODE_DTYPE = np.dtype(
    [
        ("slot", "<i4"),
        ("left", "<i4"),
        ("border", "<f8"),
        ("value", "<f8"),
        ("cover", "<f8"),
        ("gain", "<f8"),
    ]
)
# Sentinel ``slot`` values for unsplit nodes: a final leaf, a node not yet evaluated for a split,
# or a placeholder for a branch grown and stored separately. In a forest, such a node stores its
# random seed in ``border``.
LEAF, OPEN, WAITING = -1, -2, -3
# Rows per batch when traversing a large tree, sized to keep the working arrays in the CPU cache.
TRAVERSAL_BATCH_ROWS = 8192


def new_nodes(count: int) -> np.ndarray:
    """Create ``count`` nodes that are open for splitting."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["slot"] = OPEN
    return nodes


def split_nodes(
    tree: np.ndarray,
    nodes: np.ndarray,
    slots: np.ndarray,
    thresholds: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Return a copy of the tree with ``nodes`` split and their children appended in pairs."""
    new_tree = np.concatenate([tree, new_nodes(2 * len(nodes))])
    new_tree["left"][nodes] = len(tree) + 2 * np.arange(len(nodes))
    new_tree["slot"][nodes], new_tree["border"][nodes], new_tree["gain"][nodes] = (
        slots,
        thresholds,
        gains,
    )
    return new_tree


def path_to(tree: np.ndarray, node: int) -> list[int]:
    """Return the node indices on the path from the root to ``node``."""
    path = [node]
    while path[0]:
        is_parent = (tree["slot"] >= 0) & np.isin(path[0] - tree["left"], (0, 1))
        path.insert(0, int(is_parent.argmax()))
    return path


def with_ancestor_path(trunk: np.ndarray, node: int, branch: np.ndarray) -> np.ndarray:
    """Build a tree that evaluates ``branch`` for rows reaching the trunk's ``node``, else outputs 0."""
    path = path_to(trunk, node)
    prefix = np.zeros(2 * len(path) - 1, NODE_DTYPE)
    position = 0
    for level, (parent, child) in enumerate(pairwise(path)):
        left = trunk["left"][parent]
        children = prefix[2 * level + 1 :][:2]
        prefix[position] = trunk[parent]
        prefix["left"][position], prefix["gain"][position] = 2 * level + 1, 0
        children["slot"], children["cover"] = LEAF, trunk["cover"][left : left + 2]
        position = 2 * level + 1 + child - left
    branch = branch.copy()
    branch["left"] += len(prefix) - 1
    prefix[position] = branch[0]
    return np.concatenate([prefix, branch[1:]])


def route(
    tree: np.ndarray, matrix: np.ndarray, split_cache: dict | None = None
) -> np.ndarray:
    """Return each row's terminal node index, given a matrix of slots x rows.

    Pass the same ``split_cache`` for multiple trees to reuse the results of identical splits.
    """
    row_count = matrix.shape[1]
    if len(tree) == 1:
        return np.zeros(row_count, np.intp)
    if len(tree) <= min(255, max(31, row_count // 64)):
        return _route_by_tests(tree, matrix, {} if split_cache is None else split_cache)
    return _route_by_rows(tree, matrix)


def _route_by_tests(
    tree: np.ndarray, matrix: np.ndarray, split_cache: dict
) -> np.ndarray:
    """Evaluate every split on all rows, and resolve the terminal nodes bottom-up."""
    leaves = list(range(len(tree)))
    for node, (slot, left, threshold, *_) in reversed(list(enumerate(tree.tolist()))):
        if slot >= 0:
            if (slot, threshold) not in split_cache:
                split_cache[slot, threshold] = (
                    matrix[slot] > matrix.dtype.type(threshold)
                ).view(np.uint8)
            leaves[node] = split_cache[slot, threshold] * (
                leaves[left] ^ leaves[left + 1]
            )
            leaves[node] ^= leaves[left]
    return leaves[0].astype(np.intp)


def _route_by_rows(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Traverse each row's decision path, periodically dropping finished rows from the active set."""
    row_count = matrix.shape[1]
    is_split = tree["slot"] >= 0
    # Make leaves self-loops: no value exceeds the threshold, and the left child is the leaf.
    thresholds = np.where(is_split, tree["border"], highest(matrix)).astype(
        matrix.dtype
    )
    offsets = np.where(is_split, tree["slot"], 0).astype(np.intp) * row_count
    left_children = np.where(is_split, tree["left"], np.arange(len(tree)))
    values = matrix.ravel()
    leaves = np.zeros(row_count, np.intp)
    for start in range(0, row_count, TRAVERSAL_BATCH_ROWS):
        active = np.arange(start, min(start + TRAVERSAL_BATCH_ROWS, row_count))
        node = np.zeros_like(active)
        while len(active):
            for _ in range(4):
                above = values.take(offsets.take(node) + active) > thresholds.take(node)
                node = left_children.take(node) + above
            leaves[active] = node
            (unfinished,) = is_split.take(node).nonzero()
            active = active.take(unfinished)
            node = node.take(unfinished)
    return leaves


def highest(matrix: np.ndarray) -> float:
    """Return a threshold that no value of the matrix's dtype can exceed."""
    return np.inf if matrix.dtype.kind == "f" else np.iinfo(matrix.dtype).max


def sum_of_leaves(trees: Iterable[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Sum each row's terminal node values, accumulating in the order of ``trees``."""
    total, split_cache = np.zeros(matrix.shape[1]), {}
    for tree in trees:
        total += tree["value"].take(route(tree, matrix, split_cache))
    return total


def sum_gains_by_slot(trees: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Return the total split gain for each of ``width`` slots."""
    gains = np.zeros(width)
    for tree in trees:
        splits = tree[tree["slot"] >= 0]
        gains += np.bincount(splits["slot"], splits["gain"], width)
    return gains


def rows_by_node(node_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group the result of :func:`route` into (node, row indices) pairs."""
    order = np.argsort(node_ids, kind="stable")
    counts = np.bincount(node_ids)
    nodes = np.flatnonzero(counts)
    return zip(nodes.tolist(), np.split(order, counts[nodes].cumsum()[:-1]))
