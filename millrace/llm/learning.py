"""Model-fitting utilities shared by the trainable operators."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a copy of ``weights``."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights.copy()
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def linear(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the logit for each row of ``features``. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float | np.ndarray = 1.0
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with a per-feature ridge ``penalty``.

    Returns weights for ``linear``. They are always finite, even for single-class data, and are all
    zero for empty input.
    """
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.broadcast_to(penalty, features.shape[1]), 0.01)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + ridge * weights
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        weights = min(
            (weights - step * step_size for step_size in (2, 1, 1 / 4, 1 / 32)),
            key=loss,
        )
        if step @ gradient < 1e-4:
            break
    return weights
