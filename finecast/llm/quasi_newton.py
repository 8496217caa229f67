"""L-BFGS optimiser for losses and gradients computed in Spark, needing few passes over the training data."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_passes: int,
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS, starting from zero and backtracking if a step doesn't reduce the loss."""
    weights = np.zeros(size)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    loss, gradient = objective(weights)
    tolerance = 1e-3 * np.linalg.norm(gradient)
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) <= tolerance:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        if new_loss < loss:
            history.append((step, new_gradient - gradient))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from past steps and gradient deltas (two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        gradient = gradient + step * (
            alphas.pop() - grad_delta @ gradient / (step @ grad_delta)
        )
    return gradient
