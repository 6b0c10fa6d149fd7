"""L-BFGS minimization of smooth functions, for models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective`` from ``x0`` until the relative improvement is at most ``tolerance``.

    ``objective`` returns the value and the gradient at a point.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
