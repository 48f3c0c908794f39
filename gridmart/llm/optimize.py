"""Limited-memory BFGS (L-BFGS) for fitting small convex models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss: Loss, prior: np.ndarray, penalty: float | np.ndarray, max_steps: int
) -> np.ndarray:
    """Find the weights that minimize ``loss`` (which returns value and gradient) plus an L2 penalty around ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        penalty_gradient = penalty * (weights - prior)
        return (
            value + penalty_gradient @ (weights - prior) / 2,
            gradient + penalty_gradient,
        )

    weights, history = prior, deque(maxlen=8)
    value, gradient = objective(weights)
    for _ in range(max_steps):
        if not gradient.any():
            break
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(weights + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not value - new_value > 1e-7 * max(abs(value), 1):
            break
        history.append((step, new_gradient - gradient))
        weights, value, gradient = weights + step, new_value, new_gradient
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
