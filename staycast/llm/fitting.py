"""Optimisation routines for models trained on a bounded sample or small summary statistics."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, x0: np.ndarray, max_iter: int = 200, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=12)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = next_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        converged = value - next_value <= tolerance * abs(value)
        x = x + step
        value = next_value
        gradient = next_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> "Calibration":
        """Fit to labelled scores, optionally weighted by ``counts``.

        Uses Platt's target smoothing, so the slope stays finite for perfectly separable classes.
        If either class is missing, the curve is constant at the smoothed positive rate.
        """
        counts = np.ones(len(scores)) if counts is None else counts.astype(float)
        positives = counts[labels == 1].sum()
        negatives = counts[labels != 1].sum()
        prior_logit = np.log((positives + 1) / (negatives + 1))
        if not positives or not negatives:
            return cls(0.0, float(prior_logit))
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weights = counts / counts.sum()

        def log_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ parameters
            loss = weights @ (np.logaddexp(0, logits) - targets * logits)
            return loss, inputs.T @ (weights * (_sigmoid(logits) - targets))

        return cls(*minimize(log_loss, np.array([0.0, prior_logit])).tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * scores + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
