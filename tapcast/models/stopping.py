"""Early stopping for iteratively trained estimators."""

import numpy as np

VALIDATION_FRACTION = 0.1
PATIENCE = 10
TOLERANCE = 1e-4


class EarlyStopping:
    """Holds out a random validation set and monitors its mean squared error."""

    def __init__(self, n_rows: int, rng: np.random.Generator):
        self.held_back, self.fitted = np.split(
            rng.permutation(n_rows), [max(1, int(n_rows * VALIDATION_FRACTION))]
        )
        self.step = 0
        self.best_step = 1
        self._best_error = np.inf

    def has_stalled(self, residuals: np.ndarray) -> bool:
        """Record a step's validation loss and return whether `PATIENCE` steps have passed without improvement."""
        self.step += 1
        mse = np.square(residuals).mean()
        if mse < self._best_error - TOLERANCE:
            self.best_step, self._best_error = self.step, mse
        return self.step - self.best_step >= PATIENCE
