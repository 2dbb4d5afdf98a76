"""Shared training utilities for the small models: the sigmoid function and the Adam optimiser."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser that updates ``parameters`` in place. See Kingma and Ba, 2015."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
