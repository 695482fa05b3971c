"""Newton's method for L2-regularised logistic regression. The caller aggregates over the data."""

import warnings

import numpy as np

MAX_ITERATIONS = 1000

# The solver has converged when the next step would reduce the summed log loss by less than this.
_CONVERGENCE_TOLERANCE = 1e-9


class NewtonSearch:
    """Minimises `c` times the summed log loss plus half the sum of squared feature weights.

    A parameter vector is an intercept followed by the weights of the features, centred on `centre`.
    Until ``is_done``, the caller evaluates the log loss at ``trial`` and passes it to `advance`.
    """

    def __init__(self, centre: np.ndarray, c: float = 1.0):
        self._centre = centre
        self._c = c
        self._penalty = np.r_[0.0, np.ones(len(centre))]
        self._best = self.trial = np.zeros(len(centre) + 1)
        self._iterations = 0
        self.objective = np.inf
        self.is_done = False

    @property
    def weights(self) -> list[float]:
        """The final intercept and weights, adjusted for uncentred features."""
        intercept, *weights = self.trial.tolist()
        return [intercept - float(self._centre @ weights), *weights]

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Update ``trial`` given its summed log loss, gradient and Hessian (`curvature`)."""
        self._iterations += 1
        self._step(loss, gradient, curvature)
        if self._iterations >= MAX_ITERATIONS and not self.is_done:
            self.trial, self.is_done = self._best, True
            message = f"No convergence in {MAX_ITERATIONS} steps; the best point so far is used."
            warnings.warn(message, RuntimeWarning, stacklevel=2)

    def _step(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        objective = self._c * loss + self._penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.trial = (self.trial + self._best) / 2
            return
        gradient = self._c * gradient + self._penalty * self.trial
        curvature = self._c * curvature + np.diag(self._penalty)
        # Slight damping keeps the Hessian invertible when very large features are collinear.
        step = np.linalg.solve(
            curvature + np.diag(curvature.diagonal() * 1e-13), gradient
        )
        self._best, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.is_done = gradient @ step / 2 < self._c * _CONVERGENCE_TOLERANCE
