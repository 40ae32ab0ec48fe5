"""Utilities for fitting small convex models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to `margins` (positive means correct)."""
    return float(np.logaddexp(0, -margins).sum()), -sigmoid(-margins)


def minimize(
    objective: Objective, num_params: int, tolerance: float = 1e-10
) -> np.ndarray:
    """Find the minimizer of a smooth, convex, non-negative objective that returns its value and gradient.

    Runs L-BFGS from zero until the relative improvement of a step falls below `tolerance`.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    while gradient.any():
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not improvement > tolerance * max(loss, 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
