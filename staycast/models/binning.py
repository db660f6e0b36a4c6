"""Binning and bit-packing of encoded features for tree models."""

from collections.abc import Sequence

import numpy as np


class Binning:
    """Maps each feature value to its bin index, the number of bin borders below the value.

    Bin indices are bit-packed into bytes. Most features are one-bit indicators, so a row of 70
    features shrinks to about 14 bytes, and one histogram per byte covers all features in it.
    """

    def __init__(self, borders: Sequence[np.ndarray]):
        self.bins = np.array([len(edges) + 1 for edges in borders], dtype=int)
        self.borders = np.concatenate([*borders, []])
        self.first_border = (self.bins - 1).cumsum() - (self.bins - 1)
        bit_widths = np.array([len(edges).bit_length() for edges in borders], dtype=int)
        self.mask = ((1 << bit_widths) - 1).astype(np.uint8)
        self.byte = np.zeros(len(borders), int)
        self.shift = np.zeros(len(borders), np.uint8)
        used_bits = np.zeros(len(borders), int)
        for slot in np.argsort(-bit_widths, kind="stable"):
            byte = np.argmax(used_bits + bit_widths[slot] <= 8)
            self.byte[slot], self.shift[slot] = byte, used_bits[byte]
            used_bits[byte] += bit_widths[slot]
        self.row_bytes = int(self.byte.max(initial=0)) + 1

    def pack(self, matrix: np.ndarray) -> np.ndarray:
        """Convert encoded values (slots x rows) to packed bin indices (bytes x rows)."""
        packed = np.zeros((self.row_bytes, matrix.shape[1]), np.uint8)
        for slot, values in enumerate(matrix):
            edges = self.borders[self.first_border[slot] :][: self.bins[slot] - 1]
            bins = (
                values > edges[0] if len(edges) == 1 else np.searchsorted(edges, values)
            )
            packed[self.byte[slot]] |= bins.astype(np.uint8) << self.shift[slot]
        return packed

    def unpack(
        self, packed: np.ndarray, slots: Sequence[int] | None = None
    ) -> np.ndarray:
        """Unpack bin indices from (bytes x rows) to (slots x rows), for all or the given slots."""
        selected = slice(None) if slots is None else slots
        bins = packed[self.byte[selected]]
        bins >>= self.shift[selected, None]
        bins &= self.mask[selected, None]
        return bins

    def with_real_borders(self, tree: np.ndarray) -> np.ndarray:
        """Copy the tree, converting its split thresholds from bin indices to encoded values."""
        tree = tree.copy()
        is_split = tree["slot"] >= 0
        index = self.first_border[tree["slot"][is_split]] + tree["border"][
            is_split
        ].astype(int)
        tree["border"][is_split] = self.borders[index]
        return tree
