"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with the Adam optimizer.

    The learning rate decays linearly from ``rate`` toward zero over the second half of the steps.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (steps + 1 - step) / steps) / (1 - 0.9**step)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax of ``logits`` along ``axis``."""
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs
