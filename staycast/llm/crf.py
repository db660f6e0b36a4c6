"""A linear-chain conditional random field with two states (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from staycast.llm import runs
from staycast.llm.fitting import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with emission ``weights`` for state 1 and a 2x2 ``transitions`` score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences to one state per item. Ties resolve to state 1."""
        emissions = (features @ self.weights).tolist()
        (off_to_off, off_to_on), (on_to_off, on_to_on) = self.transitions.tolist()
        states = [False] * len(emissions)
        offsets = runs.bounds(lengths[lengths > 0]).tolist()
        for start, end in zip(offsets, offsets[1:]):
            off, on, backpointers = 0.0, emissions[start], []
            for emission in emissions[start + 1 : end]:
                to_off = (off + off_to_off, on + on_to_off)
                to_on = (off + off_to_on, on + on_to_on)
                backpointers.append((to_off[1] >= to_off[0], to_on[1] >= to_on[0]))
                off, on = max(to_off), max(to_on) + emission
            states[end - 1] = on >= off
            for i in range(end - 2, start - 1, -1):
                states[i] = backpointers[i - start][states[i + 1]]
        return np.array(states, bool)


def fit_crf(
    features: np.ndarray, states: np.ndarray, lengths: np.ndarray, penalty: float = 0.1
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``states`` with an L2 ``penalty``."""
    lengths, states = lengths[lengths > 0], states.astype(int)
    starts = runs.bounds(lengths)[:-1]
    ends = runs.bounds(lengths)[1:]
    # Vectorise across sequences: one array of item indices for each time step after the first.
    steps = [starts[lengths > t] + t for t in range(1, lengths.max(initial=0))]
    non_starts = np.setdiff1d(np.arange(len(states)), starts)
    observed_transitions = np.bincount(
        2 * states[non_starts - 1] + states[non_starts], minlength=4
    )
    observed = np.concatenate([states @ features, observed_transitions])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.column_stack([np.zeros(len(states)), features @ parameters[:-4]])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in steps:
            path_scores = forward[indices - 1, :, None] + transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(steps):
            path_scores = (
                transitions + (emissions[indices] + backward[indices])[:, None]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[..., 0], path_scores[..., 1]
            )
        log_z = np.logaddexp(*forward[ends - 1].T)
        forward -= np.repeat(log_z, lengths)[:, None]
        log_pairwise = (
            forward[non_starts - 1, :, None]
            + transitions
            + (emissions + backward)[non_starts, None]
        )
        marginals = np.exp(forward[:, 1] + backward[:, 1])
        expected = np.concatenate(
            [marginals @ features, np.exp(log_pairwise).sum(axis=0).ravel()]
        )
        loss = (
            log_z.sum() - parameters @ observed + penalty * parameters @ parameters / 2
        )
        return loss, expected - observed + penalty * parameters

    parameters = minimize(objective, np.zeros(len(observed)), tolerance=1e-5)
    return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
