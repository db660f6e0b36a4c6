"""A gap-weighted subsequence kernel for short strings, and an SVM using its Nystroem approximation.

Similarity is based on shared subsequences, with a decay applied for each skipped character (Lodhi
et al., 2002). Subsequences that skip more than ``MAX_SKIPPED`` characters contribute little and
are pruned (Seewald and Kleedorfer, 2007). Each string gets a boundary character at both ends, and
the kernel is normalised by string length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm import runs
from staycast.llm.fitting import minimize
from staycast.llm.words import text_bytes

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.7
# Width of the hash that identifies a subsequence.
HASH_BITS = 21

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRING_BATCH_SIZE = 4_000


@dataclass(frozen=True)
class StringKernelSVM:
    """An SVM whose decision function is a weighted sum of landmark kernel values, minus 1.

    The sum is precomputed as one weight per subsequence, so inference cost does not depend on the
    number of landmarks.
    """

    subsequences: np.ndarray
    weights: np.ndarray

    def margins(self, strings: pa.Array) -> np.ndarray:
        weight_table = np.zeros(1 << HASH_BITS, np.float32)
        weight_table[self.subsequences] = self.weights
        margins = np.empty(len(strings))
        for start in range(0, len(strings), _STRING_BATCH_SIZE):
            buffer = _CodePointBuffer(strings[start : start + _STRING_BATCH_SIZE])
            scores = np.zeros(len(buffer.codes), np.float32)
            for hashes, weights in buffer.subsequences():
                scores += weight_table.take(hashes) * weights
            margins[start : start + _STRING_BATCH_SIZE] = runs.sums(
                scores, buffer.lengths
            )
        return margins - 1


def fit_svm(
    strings: pa.Array, signs: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> StringKernelSVM:
    """Minimise the squared hinge loss, weighted by ``costs``, in the span of the landmarks.

    The Nystroem features of a string are its kernel values with the landmarks, whitened by the
    landmark kernel matrix (Williams and Seeger, 2001). The intercept is fixed so that a string
    with no similarity to any landmark lies on the negative margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    signed_features = kernel_matrix(strings, landmarks) @ whitening * signs[:, None]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 + signs - signed_features @ weights, 0)
        return (
            weights @ weights / 2 + costs @ slack**2,
            weights - 2 * (costs * slack) @ signed_features,
        )

    solution = minimize(objective, np.zeros(signed_features.shape[1]), tolerance=1e-5)
    landmark_idx, hashes, weights = _CodePointBuffer(landmarks).occurrences()
    subsequences, inverse = np.unique(hashes, return_inverse=True)
    subsequence_weights = np.bincount(
        inverse, (whitening @ solution)[landmark_idx] * weights
    )
    return StringKernelSVM(subsequences, subsequence_weights)


def kernel_matrix(strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel value for every (string, landmark) pair."""
    landmark_idx, landmark_hashes, landmark_weights = _CodePointBuffer(
        landmarks
    ).occurrences()
    order = np.argsort(landmark_hashes)
    landmark_idx = landmark_idx[order]
    landmark_hashes = landmark_hashes[order]
    landmark_weights = landmark_weights[order]
    matrix = np.zeros((len(strings), len(landmarks)))
    batch_size = 250
    for start in range(0, len(strings), batch_size):
        string_idx, hashes, weights = _CodePointBuffer(
            strings[start : start + batch_size]
        ).occurrences()
        first_match = np.searchsorted(landmark_hashes, hashes)
        match_counts = np.searchsorted(landmark_hashes, hashes, "right") - first_match
        match_idx = runs.ranges(first_match, match_counts)
        block = matrix[start : start + batch_size]
        flat_idx = (
            np.repeat(string_idx, match_counts) * len(landmarks)
            + landmark_idx[match_idx]
        )
        block.flat = np.bincount(
            flat_idx,
            np.repeat(weights, match_counts) * landmark_weights[match_idx],
            block.size,
        )
    return matrix


class _CodePointBuffer:
    """The concatenated code points of a batch of strings, each wrapped in newline markers."""

    def __init__(self, strings: pa.Array):
        delimited = pc.binary_join_element_wise(
            "\n", strings.cast(pa.string()), "\n", ""
        )
        text = text_bytes(delimited)[0].tobytes().decode()
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(delimited).to_numpy()

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the subsequence hash and weight at every position, for each gap pattern."""
        size = len(self.codes)
        max_length = max(SUBSEQUENCE_LENGTHS)
        padded = np.pad(self.codes, (0, max_length + MAX_SKIPPED))
        weights = self._weights()
        stack = [(1, 0, self.codes * _HASH_MULTIPLIER)]
        while stack:
            length, skipped, hashes = stack.pop()
            if length in SUBSEQUENCE_LENGTHS:
                yield hashes >> 32 - HASH_BITS, weights[length, skipped]
            if length < max_length:
                mixed = hashes ^ hashes >> 15
                for gaps in range(skipped, MAX_SKIPPED + 1):
                    next_codes = padded[length + gaps :][:size]
                    stack.append(
                        (length + 1, gaps, (mixed + next_codes) * _HASH_MULTIPLIER)
                    )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, hash and weight of every subsequence occurrence."""
        hashes, weights = map(np.stack, zip(*self.subsequences()))
        string_idx = np.broadcast_to(runs.run_ids(self.lengths), hashes.shape)
        return (
            string_idx[weights > 0],
            hashes[weights > 0],
            weights[weights > 0].astype(float),
        )

    def _weights(self) -> dict[tuple[int, int], np.ndarray]:
        """Map (length, skipped) to normalised per-position weights, 0 where out of bounds."""
        length_skip_pairs = [
            (length, skipped)
            for length in SUBSEQUENCE_LENGTHS
            for skipped in range(MAX_SKIPPED + 1)
        ]
        squared_norms = sum(
            math.comb(length + skipped - 2, skipped)
            * DECAY ** (2 * skipped)
            * np.maximum(self.lengths - length - skipped + 1, 0)
            for length, skipped in length_skip_pairs
        )
        scale = np.repeat(
            np.maximum(squared_norms, 1).astype(np.float32) ** -0.5, self.lengths
        )
        remaining_chars = (-runs.ranges(-self.lengths, self.lengths)).astype(np.int32)
        return {
            (n, gaps): scale * (remaining_chars >= n + gaps) * np.float32(DECAY**gaps)
            for n, gaps in length_skip_pairs
        }
