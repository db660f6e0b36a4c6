"""Helpers for ragged arrays, stored as a flat array of values plus the length of each run."""

import numpy as np
import pyarrow as pa


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each run."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce(
    operation: np.ufunc, values: np.ndarray, lengths: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each run with ``operation``, returning ``fill_value`` for empty runs."""
    reduced = operation.reduceat(values, bounds(lengths)[:-1][lengths > 0])
    result = np.full((len(lengths), *values.shape[1:]), fill_value, reduced.dtype)
    result[lengths > 0] = reduced
    return result


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run."""
    return reduce(np.add, values, lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert the runs to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, absent: float
) -> np.ndarray:
    """Return the value of each ``wanted`` key, or ``absent`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(wanted), absent, values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], absent)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
