"""A binary linear-chain conditional random field, vectorised over many sequences.

See Lafferty, McCallum and Pereira, "Conditional random fields", 2001. With two labels, emission
scores and messages are scalars: the log-odds of label 1. Sequences are concatenated and delimited
by offsets.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` map features to emission scores; ``transitions[i, j]`` scores label j after i."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> ChainCrf:
        """Fit the model by maximising the L2-regularised conditional log-likelihood."""

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels, offsets)
            return (
                loss + l2_penalty / 2 * params @ params,
                gradient + l2_penalty * params,
            )

        return build_model(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 4)))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        marginals = _sigmoid(forward + backward - emissions)
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets, assume_unique=False)

        # Given the previous label, a label depends only on the emissions from its position onward.
        transition_logits = self.transitions[:, 1] - self.transitions[:, 0]
        logits = backward.copy()
        logits[non_initial] += transition_logits[labels[non_initial - 1]]
        loss = (np.logaddexp(0, logits) - labels * logits).sum()

        prev_probs = np.stack(
            [1 - marginals[non_initial - 1], marginals[non_initial - 1]]
        )
        to_one = (
            prev_probs * _sigmoid(backward[non_initial] + transition_logits[:, None])
        ).sum(axis=1)
        expected = np.column_stack([prev_probs.sum(axis=1) - to_one, to_one]).ravel()
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        return loss, np.concatenate(
            [(marginals - labels) @ features, expected - observed]
        )

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return emission, forward and backward log-odds. Both passes include the local emission."""
        emissions = features @ self.weights
        lengths = np.diff(offsets)
        return [
            emissions,
            _pass_messages(emissions, offsets[:-1], lengths, 1, self.transitions),
            _pass_messages(emissions, offsets[1:] - 1, lengths, -1, self.transitions.T),
        ]


def _pass_messages(
    emissions: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    step: int,
    transitions: np.ndarray,
) -> np.ndarray:
    logits = emissions.copy()
    for t in range(1, lengths.max(initial=0)):
        positions = positions[lengths > t]
        lengths = lengths[lengths > t]
        to_zero, to_one = np.logaddexp(
            transitions[0, :, None], transitions[1, :, None] + logits[positions]
        )
        positions = positions + step
        logits[positions] += to_one - to_zero
    return logits


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex function until relative improvement is within ``tolerance``."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=40)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step

        new_value, new_gradient = objective(params + direction)
        while new_value > value + 1e-4 * (gradient @ direction):
            direction /= 2
            new_value, new_gradient = objective(params + direction)
        if value - new_value <= tolerance * abs(value):
            return params + direction
        history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
