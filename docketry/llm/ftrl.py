"""Multinomial logistic regression by FTRL-Proximal (McMahan et al., KDD 2013), and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 20, 301)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization (``l1``, ``l2``).

    The state has shape (features, 2, classes) and holds z, the adjusted sum of gradients, and n,
    the sum of squared gradients. The per-feature learning rate is ``alpha / (beta + sqrt(n))``.
    A weight is exactly 0 while ``abs(z) <= l1``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state[:, 0], state[:, 1]
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one example, modifying only its active features."""
        active_state = state[features]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sum_squares = active_state[:, 1] + gradient**2
        active_state[:, 0] += (
            gradient
            - (np.sqrt(sum_squares) - np.sqrt(active_state[:, 1]))
            / self.alpha
            * weights
        )
        active_state[:, 1] = sum_squares
        state[features] = active_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, labels are smoothed by an amount that shrinks as the sample grows.
    Otherwise, a perfectly classified sample would push the probabilities to 0 and 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = np.where(
        np.arange(num_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(_TEMPERATURES, key=loss))
