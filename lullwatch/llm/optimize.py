"""Numerical optimization for fitting small, smooth models on data reduced to a bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Find a local minimizer with L-BFGS, starting from ``x0``. ``objective`` must return its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        for _ in range(30):
            next_value, next_gradient = objective(x + direction)
            if next_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return x
        if value - next_value <= 1e-7 * abs(value):
            return x + direction
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        x = x + direction
        value = next_value
        gradient = next_gradient
    return x
