"""Shared utilities for the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser with per-parameter step sizes (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros(param.shape), np.zeros(param.shape))
            for param in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Apply one gradient descent step, changing each weight by at most roughly the learning rate ``lr``."""
        self._n_steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (np.square(gradient) - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._n_steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._n_steps)) + 1e-8)
            )
