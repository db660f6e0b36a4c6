"""Fitted classifiers: model parameters and the batch inference that runs inside tasks.

``output`` takes an encoded matrix of shape (slots x rows). The summation order is fixed for every
row, so identical inputs get exactly the same score.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from staycast.models.trees import sum_gains_by_slot, sum_of_leaves


class Classifier:
    """Base class for scoring encoded features, in log-odds unless ``gives_log_odds`` is false."""

    gives_log_odds = True

    def slots(self) -> list[int]:
        """Return the indices of the features that the output depends on."""
        raise NotImplementedError

    def output(self, matrix: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def terms_using(self, slots: Sequence[int]) -> "Classifier":
        """Return a possibly cheaper classifier with the same output delta when ``slots`` change."""
        return self


@dataclass(frozen=True, eq=False)
class Constant(Classifier):
    """Predicts the same probability for every row."""

    probability: float
    gives_log_odds = False

    def slots(self) -> list[int]:
        return []

    def output(self, matrix: np.ndarray) -> np.ndarray:
        return np.full(matrix.shape[1], self.probability)


@dataclass(frozen=True, eq=False)
class Linear(Classifier):
    """A linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: np.ndarray

    def slots(self) -> list[int]:
        return np.flatnonzero(self.coefficients).tolist()

    def output(self, matrix: np.ndarray) -> np.ndarray:
        terms = (self.coefficients[slot] * matrix[slot] for slot in self.slots())
        return sum(terms, np.full(matrix.shape[1], self.intercept))


@dataclass(frozen=True, eq=False)
class GaussianClasses(Classifier):
    """Naive Bayes with an independent normal distribution per class and feature."""

    prior_log_odds: float
    means: np.ndarray
    variances: np.ndarray

    def slots(self) -> list[int]:
        return list(range(self.means.shape[1]))

    def output(self, matrix: np.ndarray) -> np.ndarray:
        log_std_ratio = np.log(self.variances[0] / self.variances[1]).sum() / 2
        log_odds = np.full(matrix.shape[1], self.prior_log_odds + log_std_ratio)
        for values, means, variances in zip(matrix, self.means.T, self.variances.T):
            neg_term, pos_term = (
                (values - m) ** 2 / (2 * v) for m, v in zip(means, variances)
            )
            log_odds += neg_term - pos_term
        return log_odds


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Classifier):
    """Predicts an intercept plus ``scale`` times the sum of one leaf value per tree."""

    trees: Sequence[np.ndarray]
    intercept: float = 0.0
    scale: float = 1.0
    gives_log_odds: bool = True

    def slots(self) -> list[int]:
        node_slots = np.concatenate([*(tree["slot"] for tree in self.trees), [-1]])
        return np.unique(node_slots[node_slots >= 0]).tolist()

    def output(self, matrix: np.ndarray) -> np.ndarray:
        return self.intercept + self.scale * sum_of_leaves(self.trees, matrix)

    def terms_using(self, slots: Sequence[int]) -> "TreeEnsemble":
        slot_set = set(slots)
        return replace(
            self, trees=[t for t in self.trees if slot_set & set(t["slot"].tolist())]
        )

    def gains(self, num_features: int) -> np.ndarray:
        """Return the total split gain for each feature."""
        return sum_gains_by_slot(self.trees, num_features)
