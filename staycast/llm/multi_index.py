"""An inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own k-means codebook, and a pair of centroids is a cell of their
product grid. The distance to a cell is the sum of the distances of the two halves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

KMEANS_ITERATIONS = 12
CALIBRATION_LINKS = 2_000
_ROW_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size ``k``. Cell ``i * k + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, rng: np.random.Generator) -> "MultiIndex":
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_kmeans(half, min(k, len(sample)), rng) for half in halves))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's nearest cell, then its second nearest, and so on.

        This is the multi-sequence algorithm. With both halves' centroids sorted by distance, each
        row of the grid is a sorted sequence, and the next cell is the nearest of their heads.
        """
        k = len(self.first)
        vector_ids = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        first_order, second_order = (
            np.argsort(d, axis=1, kind="stable") for d in distances
        )
        first_dist, second_dist = (np.sort(d, axis=1) for d in distances)
        second_dist = np.column_stack([second_dist, np.full(len(vectors), np.inf)])
        heads = first_dist + second_dist[:, :1]
        next_col = np.zeros(first_dist.shape, int)
        for step in range(k * k):
            row = heads[:, : step + 1].argmin(axis=1)
            col = next_col[vector_ids, row]
            yield first_order[vector_ids, row] * k + second_order[vector_ids, col]
            next_col[vector_ids, row] = col + 1
            heads[vector_ids, row] = (
                first_dist[vector_ids, row] + second_dist[vector_ids, col + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return each vector's ``depth`` nearest cells in order; it is indexed in the first."""
        return np.vstack(
            [
                np.column_stack([*islice(self.traverse(batch), depth)])
                for batch in _split_batches(vectors)
            ]
        )

    def depth_for_recall(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to reach ``recall`` on the given pairs.

        A pair is found when either vector probes the cell in which the other is indexed.
        """
        required_depths = []
        for left_batch, right_batch in zip(_split_batches(left), _split_batches(right)):
            assigned_cells = None
            depths = np.zeros(len(left_batch), int)
            for depth, cells in enumerate(
                zip(self.traverse(left_batch), self.traverse(right_batch)), 1
            ):
                assigned_cells = assigned_cells or cells
                depths[
                    (depths == 0)
                    & (
                        (cells[0] == assigned_cells[1])
                        | (cells[1] == assigned_cells[0])
                    )
                ] = depth
                if depths.all():
                    break
            required_depths.append(depths)
        return int(
            np.quantile(np.concatenate(required_depths), recall, method="higher")
        )

    def calibrate_depth(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Return a probe depth that reaches ``recall`` on both synthetic and real similar pairs.

        Synthetic pairs are made by rotating vectors to the similarity threshold. On their own they
        overestimate recall for a codebook that is overfitted to a few vectors. The real pairs are
        found by brute-force search within ``sample``.
        """
        depth = self.depth_for_recall(
            sample, perturb_vectors(sample, threshold, rng), recall
        )
        similar_pairs = np.flatnonzero(np.triu(sample @ sample.T >= threshold, 1))
        if not len(similar_pairs):
            return depth
        left, right = np.divmod(
            rng.permutation(similar_pairs)[:CALIBRATION_LINKS], len(sample)
        )
        return max(depth, self.depth_for_recall(sample[left], sample[right], recall))


def perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector so that its cosine similarity to the original is exactly ``cosine``.

    The rotation follows the difference of two other vectors, because the directions in which the
    data varies cross the most cell boundaries.
    """
    directions = rng.permutation(vectors) - rng.permutation(vectors)
    directions += 1e-3 * rng.standard_normal(vectors.shape)
    directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions


def _split_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_batches(points)
            ]
        )
        sizes = np.bincount(labels, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
