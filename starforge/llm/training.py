"""Gradient descent utilities for training small networks on bounded samples."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_layer_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize weights with LeCun normal scaling, which preserves the input variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)


def optimize_adam(
    weights: Weights,
    grad_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update weights in place using AdamW, with a learning rate that decays linearly to zero."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        lr = rate * (1 - (step - 1) / steps)
        for name, gradient in grad_fn().items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            rms = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= lr * (
                first_moment[name] / (1 - 0.9**step) / rms + decay * weights[name]
            )
