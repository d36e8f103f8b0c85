"""The optimizer of Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015)."""

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.learning_rate = learning_rate
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.n_steps = 0

    def step(self, gradient: np.ndarray) -> None:
        # Add an epsilon so the moments of unused parameters don't decay into slow subnormal floats.
        gradient = gradient + 1e-15
        self.n_steps += 1
        self.mean += (1 - MEAN_DECAY) * (gradient - self.mean)
        self.square += (1 - SQUARE_DECAY) * (gradient * gradient - self.square)
        bias_correction = (1 - SQUARE_DECAY**self.n_steps) ** 0.5 / (
            1 - MEAN_DECAY**self.n_steps
        )
        self.values -= (
            self.learning_rate
            * bias_correction
            * self.mean
            / (np.sqrt(self.square) + 1e-8)
        )

    def step_rows(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a sparse update to distinct ``rows``, at a cost independent of the total rows."""
        subset = Adam(self.values.take(rows, axis=0), self.learning_rate)
        subset.mean, subset.square = self.mean.take(rows, axis=0), self.square.take(
            rows, axis=0
        )
        subset.n_steps = self.n_steps
        subset.step(gradient)
        self.values[rows], self.mean[rows], self.square[rows] = (
            subset.values,
            subset.mean,
            subset.square,
        )
        self.n_steps = subset.n_steps
