"""Numerical optimization helpers for training the lightweight classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from recent curvature pairs using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    max_evals: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with backtracking line search.

    ``objective`` returns the loss and gradient, and is called at most ``max_evals`` times.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history, step_size = deque(maxlen=10), 1.0
    for _ in range(max_evals - 1):
        if not gradient.any():
            break
        step = step_size * _compute_search_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        if not new_loss <= loss + 1e-4 * (gradient @ step):
            step_size /= 3
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
        if improvement <= tolerance * abs(loss):
            break
    return params
