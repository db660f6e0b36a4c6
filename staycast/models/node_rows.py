"""Training rows of a partially grown tree, grouped by open node."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from staycast.models.binning import Binning
from staycast.models.trees import OPEN

# Chunk size in bytes for packing indicator features into bitsets.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True, eq=False)
class NodeRows:
    """Packed rows (bytes x rows), stored in contiguous runs by open node and sample kind.

    Each run has an entry in ``sizes``, ``places`` (its node's index among the open nodes) and
    ``kinds``, so node attributes are looked up once per run rather than once per row.
    """

    binning: Binning
    packed: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    kinds: np.ndarray

    @cached_property
    def _ends(self) -> np.ndarray:
        return self.sizes.cumsum()

    def bins(self, runs: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the rows' bin indices for each (run, feature slot) pair, concatenated in order."""
        binning, sizes = self.binning, self.sizes[runs]
        offsets = (
            binning.byte[slots] * self.packed.shape[1]
            + self._ends[runs]
            - sizes.cumsum()
        )
        positions = offsets.repeat(sizes)
        positions += np.arange(len(positions))
        values = self.packed.take(positions)
        return (values >> binning.shift[slots].repeat(sizes)) & binning.mask[
            slots
        ].repeat(sizes)

    def ones(self, runs: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Count the rows in the upper bin for each (run, binary feature slot) pair."""
        binning = self.binning
        num_rows = self.packed.shape[1]
        is_used = np.bincount(slots) > 0
        used_slots = np.flatnonzero(is_used)
        bitset_indices = is_used.cumsum()[slots] - 1
        words = np.zeros((len(used_slots), num_rows // 64 + 1), "<u8")
        step = 1 + _CHUNK_BYTES // (num_rows + 1)
        for start in range(0, len(used_slots), step):
            chunk = used_slots[start : start + step]
            flags = (
                self.packed[binning.byte[chunk]] & (1 << binning.shift[chunk])[:, None]
            )
            bits = np.packbits(flags, axis=1, bitorder="little")
            words.view(np.uint8)[start : start + step, : bits.shape[1]] = bits
        cumulative_counts = np.bitwise_count(words).cumsum(axis=1, dtype=int)

        def count_ones_before(positions: np.ndarray) -> np.ndarray:
            word_indices = bitset_indices * words.shape[1] + (positions >> 6)
            remaining_bits = words.take(word_indices) >> (positions & 63).astype(
                np.uint64
            )
            return cumulative_counts.take(word_indices) - np.bitwise_count(
                remaining_bits
            )

        return count_ones_before(self._ends[runs]) - count_ones_before(
            (self._ends - self.sizes)[runs]
        )

    def descend(self, tree: np.ndarray, nodes: np.ndarray) -> "NodeRows":
        """Route rows from the previously open ``nodes`` to open children, dropping the rest."""
        slot, left, border = (
            tree[name][nodes][self.places] for name in ("slot", "left", "border")
        )
        bins = self.bins(np.arange(len(slot)), np.maximum(slot, 0))
        is_right = bins > border.astype(np.uint8).repeat(self.sizes)
        is_open = tree["slot"] == OPEN
        row_indices, sizes = [], []
        for side, side_mask in enumerate((~is_right, is_right)):
            has_open_child = (slot >= 0) & is_open.take(left + side, mode="clip")
            row_indices.append(
                np.flatnonzero(side_mask & has_open_child.repeat(self.sizes))
            )
            sizes.append(np.diff(row_indices[-1].searchsorted(self._ends), prepend=0))
        sizes = np.concatenate(sizes)
        children = np.concatenate([left, left + 1])[sizes > 0]
        return NodeRows(
            self.binning,
            self.packed.take(np.concatenate(row_indices), axis=1),
            sizes[sizes > 0],
            is_open.cumsum()[children] - 1,
            np.tile(self.kinds, 2)[sizes > 0],
        )


def select_open_node_rows(
    binning: Binning,
    tree: np.ndarray,
    packed: np.ndarray,
    rows: np.ndarray,
    kinds: np.ndarray,
    node_ids: np.ndarray,
) -> NodeRows:
    """Select the sampled ``rows`` of ``packed`` in open nodes, grouped by node and kind (0-3)."""
    is_open = tree["slot"] == OPEN
    closed_key = 4 * int(is_open.sum())
    base_keys = np.where(is_open, 4 * (is_open.cumsum() - 1), closed_key)
    sort_keys = (
        base_keys.astype(np.min_scalar_type(closed_key + 3)).take(node_ids) + kinds
    )
    sizes = np.bincount(sort_keys)[:closed_key]
    order, (run_keys,) = (
        sort_keys.argsort(kind="stable")[: sizes.sum()],
        sizes.nonzero(),
    )
    return NodeRows(
        binning,
        packed.take(rows.take(order), axis=1),
        sizes[run_keys],
        *divmod(run_keys, 4)
    )
