"""A linear-chain conditional random field (CRF) with labels bad (0) and good (1), vectorized across sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

L2_PENALTY = 3.0
MAX_STEPS = 80
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-5


class Chains:
    """Indices for a batch of sequences concatenated into one flat array. All lengths must be positive."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lasts = np.cumsum(lengths) - 1
        self.firsts = self.lasts - lengths + 1
        longest_first = self.firsts[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))
        self.steps = [
            longest_first[: batch_sizes[step]] + step
            for step in range(1, len(batch_sizes) - 1)
        ]
        self.followers = np.delete(np.arange(lengths.sum()), self.firsts)

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next items' features to each row, zero-padded at sequence boundaries."""
        prev_features = np.roll(features, 1, axis=0)
        next_features = np.roll(features, -1, axis=0)
        prev_features[self.firsts] = next_features[self.lasts] = 0
        return np.hstack((features, prev_features, next_features))


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of ``features @ weights + bias`` for each item labelled good and
    ``transitions[previous, current]`` for each pair of adjacent labels.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, chains: Chains
    ) -> LinearChainCRF:
        """Fit the model by maximum likelihood with L2 regularization."""
        observed_transitions = np.bincount(
            2 * labels[chains.followers - 1] + labels[chains.followers], minlength=4
        )
        observed = np.concatenate(
            (labels @ features, [labels.sum()], observed_transitions)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, transition_counts, log_normalizer = cls._of(params).expectations(
                features, chains
            )
            expected = np.concatenate(
                (marginals @ features, [marginals.sum()], transition_counts.ravel())
            )
            loss = (
                log_normalizer - observed @ params + L2_PENALTY * (params @ params) / 2
            )
            return loss, expected - observed + L2_PENALTY * params

        return cls._of(_minimize_lbfgs(objective, np.zeros(len(observed))))

    @classmethod
    def _of(cls, params: np.ndarray) -> LinearChainCRF:
        return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each item is good, given its full sequence."""
        forward, backward = self._messages(features, chains)
        return _sigmoid(forward + backward)

    def expectations(
        self, features: np.ndarray, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, the expected transition counts and the log normalizer."""
        forward, backward = self._messages(features, chains)
        marginals = _sigmoid(forward + backward)
        prev_forward = forward[chains.followers - 1]
        p_current = np.stack(
            (1 - marginals[chains.followers], marginals[chains.followers]), axis=1
        )
        p_prev_good = _sigmoid(
            prev_forward[:, None] + self.transitions[1] - self.transitions[0]
        )
        counts = np.stack(
            (
                (p_current * (1 - p_prev_good)).sum(axis=0),
                (p_current * p_prev_good).sum(axis=0),
            )
        )
        log_scales = np.logaddexp(
            self.transitions[0, 0], prev_forward + self.transitions[1, 0]
        )
        return (
            marginals,
            counts,
            log_scales.sum() + np.logaddexp(0, forward[chains.lasts]).sum(),
        )

    def _messages(
        self, features: np.ndarray, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward and backward messages as log odds. Only the forward message includes the current item."""
        emissions = features @ self.weights + self.bias
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in chains.steps:
            forward[indices] += _propagate_message(
                forward[indices - 1], self.transitions
            )
        for indices in reversed(chains.steps):
            backward[indices - 1] = _propagate_message(
                backward[indices] + emissions[indices], self.transitions.T
            )
        return forward, backward


def _propagate_message(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[0, 1], log_odds + scores[1, 1]) - np.logaddexp(
        scores[0, 0], log_odds + scores[1, 0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` must be strictly convex and return (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_newton_direction(gradient, history)
        if -(gradient @ step) <= TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
