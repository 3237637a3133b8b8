"""A binary linear-chain conditional random field, vectorised across sequences (Lafferty et al., 2001).

With two labels each forward or backward message is a single log-odds value, so long sequences do not overflow.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import iter_lockstep_positions


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each element's forward message: the log-odds of label 1 from all earlier elements in its sequence."""
    messages = np.zeros(len(emissions))
    steps = iter_lockstep_positions(offsets)
    next(steps, None)
    for positions in steps:
        belief = messages[positions - 1] + emissions[positions - 1]
        label_scores = np.logaddexp(transitions[0], belief[:, None] + transitions[1])
        messages[positions] = label_scores[:, 1] - label_scores[:, 0]
    return messages


@dataclass(frozen=True)
class ChainCRF:
    """``weights`` score label 1 against label 0 from an element's features; ``transitions[a, b]`` scores b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, parameters: np.ndarray) -> "ChainCRF":
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def _forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        forward = _forward_messages(emissions, self.transitions, offsets)
        backward = _forward_messages(
            emissions[::-1], self.transitions.T, offsets[-1] - offsets[::-1]
        )[::-1]
        return forward, backward

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given emission scores ``features @ weights``."""
        return _sigmoid(emissions + sum(self._forward_backward(emissions, offsets)))

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of non-empty labelled sequences, and its gradient."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, offsets)
        pair_ends = np.delete(np.arange(len(labels)), offsets[:-1])
        left = (forward + emissions)[pair_ends - 1]
        right = (emissions + backward)[pair_ends]

        log_partition = np.logaddexp(
            self.transitions[0, 0], left + self.transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, (forward + emissions)[offsets[1:] - 1]).sum()
        transition_counts = np.bincount(
            2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4
        )
        loss = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ transition_counts
        )

        pair_scores = np.stack(
            [np.zeros(len(pair_ends)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        residuals = _sigmoid(forward + emissions + backward) - labels
        return loss, np.append(
            residuals @ features,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - transition_counts,
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth, strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=20)
    value, gradient = objective(point)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] <= 1e-6 * max(value, 1):
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> ChainCRF:
    """Fit a CRF by minimising the negative log-likelihood plus ``l2_penalty / 2`` times the squared parameter norm."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = ChainCRF.from_vector(parameters).loss(
            features, offsets, labels
        )
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    return ChainCRF.from_vector(
        _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
    )
