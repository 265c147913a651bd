"""Mini-batch gradient descent for small models whose training data fits in one process."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def adam(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with an L2 penalty and linear learning rate decay to zero."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grad_fn(weights).items():
            grad = grad + l2_penalty * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
