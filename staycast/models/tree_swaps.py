"""Compute how the output of large trees changes when one input is replaced by a donor row's value.

A swapped row's decision path only diverges at the first split on that input where the donor takes
the other branch. Each baseline path is therefore traversed once, followed by the divergent paths.
For consecutive duplicate rows, divergent paths are traversed once per distinct donor value.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from staycast.models.trees import TRAVERSAL_BATCH_ROWS, highest


class FeatureSwapEvaluator:
    """Evaluate distinct ``swaps`` (each input's slots) on original and donor matrices (slots x rows).

    Tree outputs accumulate in ``totals``. Index 0 holds the baseline output, and index i + 1 holds
    the delta from the baseline under swap i.
    """

    def __init__(
        self, swaps: Sequence[Sequence[int]], originals: np.ndarray, donors: np.ndarray
    ):
        self.totals = np.zeros((originals.shape[1], len(swaps) + 1)).T
        self.line = np.zeros(len(originals), np.intp)
        self.walkers = []
        # Shape is rows x slots x 2, so each original value is adjacent to its replacement.
        self.pairs = originals.T[..., None].repeat(2, axis=2)
        run_ids = _column_change_mask(originals).cumsum()
        for output_id, slots in enumerate(map(list, swaps), 1):
            keys = np.vstack([donors[slots], run_ids])
            order = np.lexsort(keys)
            is_first = _column_change_mask(keys[:, order])
            representative_rows = np.empty(len(order), np.int32)
            unique_rows = order[is_first]
            representative_rows[order] = unique_rows[is_first.cumsum() - 1]
            self.pairs[unique_rows[:, None], slots, 1] = donors[slots][:, unique_rows].T
            self.line[slots] = output_id
            self.walkers.append(representative_rows)

    def add(self, tree: np.ndarray) -> None:
        """Add one tree's baseline outputs and swap deltas to the totals."""
        is_split = tree["slot"] >= 0
        slots = np.maximum(tree["slot"], 0).astype(np.intp)
        # Make leaves self-loops: no value exceeds the threshold, and the left child is the leaf.
        node_arrays = (
            is_split,
            2 * slots,
            self.line[slots],
            np.where(is_split, tree["border"], highest(self.pairs)).astype(
                self.pairs.dtype
            ),
            np.where(is_split, tree["left"], np.arange(len(tree))),
        )
        values = tree["value"].copy()
        row_totals = self.totals.T
        for start in range(0, len(row_totals), TRAVERSAL_BATCH_ROWS):
            pairs, totals = (
                array[start : start + TRAVERSAL_BATCH_ROWS]
                for array in (self.pairs, row_totals)
            )
            leaves, (rows, output_ids, starts) = _trace_baseline_paths(
                node_arrays, pairs, totals.shape[1]
            )
            baseline = values.take(leaves)
            deltas = values.take(
                _route_swapped_rows(node_arrays, pairs, rows, output_ids, starts)
            ) - baseline.take(rows)
            totals[:, 0] += baseline
            np.add.at(totals.ravel(), rows * totals.shape[1] + output_ids, deltas)

    def sums(self) -> Iterator[np.ndarray]:
        """Yield per-row sums of leaf values for the baseline, then for each swap."""
        baseline = self.totals[0].copy()
        yield baseline
        yield from (
            baseline + deltas[indices]
            for deltas, indices in zip(self.totals[1:], self.walkers)
        )


def _column_change_mask(matrix: np.ndarray) -> np.ndarray:
    """Return a mask marking the first column and each column that differs from the previous one."""
    return np.append(True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0))


def _trace_baseline_paths(
    node_arrays: tuple, pairs: np.ndarray, output_count: int
) -> tuple[np.ndarray, list]:
    """Return the baseline leaves, and the row, output index and start node of each divergent path."""
    is_split, offsets, node_output_ids, thresholds, left_children = node_arrays
    values = pairs.ravel()
    rows = np.arange(len(pairs))
    leaves, node = np.zeros((2, len(pairs)), np.intp)
    on_baseline = np.ones(len(pairs) * output_count, bool)
    divergences = []
    while len(rows):
        row_offsets = rows * pairs[0].size
        for _ in range(4):
            indices = row_offsets + offsets.take(node)
            threshold = thresholds.take(node)
            left = left_children.take(node)
            above = values.take(indices) > threshold
            donor_above = values[1:].take(indices) > threshold
            (diverging,) = (above != donor_above).nonzero()
            row = rows.take(diverging)
            output_id = node_output_ids.take(node.take(diverging))
            path_ids = row * output_count + output_id
            (newly_diverged,) = on_baseline.take(path_ids).nonzero()
            on_baseline[path_ids], diverging = False, diverging.take(newly_diverged)
            start_nodes = left.take(diverging) + donor_above.take(diverging)
            divergences.append(
                (row.take(newly_diverged), output_id.take(newly_diverged), start_nodes)
            )
            node = left + above
        leaves[rows] = node
        (unfinished,) = is_split.take(node).nonzero()
        rows = rows.take(unfinished)
        node = node.take(unfinished)
    return leaves, [np.concatenate(column) for column in zip(*divergences)]


def _route_swapped_rows(
    node_arrays: tuple,
    pairs: np.ndarray,
    rows: np.ndarray,
    output_ids: np.ndarray,
    node: np.ndarray,
) -> np.ndarray:
    """Return the leaf each row reaches from ``node`` under the swap given by ``output_ids``."""
    is_split, offsets, node_output_ids, thresholds, left_children = node_arrays
    id_dtype = np.min_scalar_type(node_output_ids.max())
    values, row_offsets, node_output_ids = (
        pairs.ravel(),
        rows * pairs[0].size,
        node_output_ids.astype(id_dtype),
    )
    leaves, active, output_ids = (
        np.empty_like(node),
        np.arange(len(node)),
        output_ids.astype(id_dtype),
    )
    while len(active):
        for _ in range(4):
            indices = row_offsets + offsets.take(node)
            indices += node_output_ids.take(node) == output_ids
            node = left_children.take(node) + (
                values.take(indices) > thresholds.take(node)
            )
        leaves[active] = node
        (unfinished,) = is_split.take(node).nonzero()
        active, node, row_offsets, output_ids = (
            a.take(unfinished) for a in (active, node, row_offsets, output_ids)
        )
    return leaves
