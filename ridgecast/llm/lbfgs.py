"""Limited-memory BFGS (L-BFGS), for fitting models on samples of bounded size."""

from collections import deque
from collections.abc import Callable
from warnings import warn

import numpy as np

# Maximum change to any parameter in one step, which keeps exponentials of the parameters from overflowing.
_MAX_STEP = 4.0


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 300,
) -> np.ndarray:
    """Return the minimiser of a strictly convex ``loss_fn``, which returns (loss, gradient). Warn if it does not converge."""
    history = deque(maxlen=10)
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        direction = direction * (
            step @ grad_delta / max(grad_delta @ grad_delta, 1e-300)
        )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -(gradient @ direction) < 1e-5 * max(1.0, loss):
            return params
        direction = direction * min(1.0, _MAX_STEP / np.abs(direction).max())
        while not (trial := loss_fn(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    warn(f"A fit did not converge in {max_iter} steps.", stacklevel=2)
    return params
