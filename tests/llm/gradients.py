"""Finite-difference checks for analytic gradients."""

import numpy as np
import pytest


def assert_gradients(weights, predict_proba, compute_gradients, labels) -> None:
    """Check each gradient at perturbed weights using central differences in a random direction."""
    rng = np.random.default_rng(0)
    for name, value in weights.items():
        weights[name] = value + 0.1 * rng.standard_normal(value.shape)

    def compute_loss() -> float:
        return -np.log(
            np.where(labels > 0, predict_proba(), 1 - predict_proba())
        ).mean()

    for name, gradient in compute_gradients().items():
        base_weight = weights[name]
        direction = rng.standard_normal(gradient.shape)
        weights[name] = base_weight + 1e-5 * direction
        loss_plus = compute_loss()
        weights[name] = base_weight - 1e-5 * direction
        numerical_derivative = (loss_plus - compute_loss()) / 2e-5
        weights[name] = base_weight
        assert numerical_derivative == pytest.approx(
            (gradient * direction).sum(), rel=1e-2, abs=2e-4
        ), name
