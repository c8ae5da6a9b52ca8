"""Batched L-BFGS for many independent problems (Nocedal and Wright, "Numerical Optimization", 7.2).

MLlib's optimizer fits one model at a time, so K classifiers need K times as many passes over the data. Here
one pass evaluates the trial points of all problems. Row k of every public array corresponds to problem k;
private arrays hold only the active problems, so slow-converging problems add no work for the finished ones.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
# There is no curvature estimate before the first step, and overshooting costs more than a conservative step.
INITIAL_STEP_SIZE = 0.25
SUFFICIENT_DECREASE = 1e-4
EPSILON = 1e-30


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("kd,kd->k", left, right)[:, None]


class BatchedLbfgs:
    """L-BFGS optimizer for a batch of independent problems.

    Evaluate ``trial[active]``, pass the results to :meth:`update`, and repeat while any problem is active.
    ``precondition`` multiplies gradients by an approximate inverse Hessian. A problem has converged when the
    expected loss decrease of its next step is below ``tolerance``; its solution is then its row of ``point``.
    """

    def __init__(
        self,
        initial_point: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
        max_iterations: int,
        tolerance: float,
    ):
        self.point = initial_point.copy()
        self.trial = initial_point.copy()
        self.active = np.ones(len(initial_point), dtype=bool)
        self._precondition = precondition
        self._iterations_left = max_iterations
        self._tolerance = tolerance
        self._loss = np.full((len(initial_point), 1), np.inf)
        self._gradient = np.zeros_like(initial_point)
        self._step_size = np.ones((len(initial_point), 1))
        self._initial_scale = np.full((len(initial_point), 1), INITIAL_STEP_SIZE)
        self._history = deque(maxlen=HISTORY_SIZE)

    def update(self, active_loss: np.ndarray, active_gradient: np.ndarray) -> None:
        """Accept each problem's trial point if it meets the Armijo condition; otherwise halve its step size."""
        active_indices = np.flatnonzero(self.active)
        loss = active_loss[:, None]
        point = self.point[active_indices]
        trial = self.trial[active_indices]
        step = trial - point
        self._remember(step, active_gradient - self._gradient)

        is_accepted = loss <= self._loss + SUFFICIENT_DECREASE * _rowwise_dot(
            step, self._gradient
        )
        point = self.point[active_indices] = np.where(is_accepted, trial, point)
        self._loss = np.where(is_accepted, loss, self._loss)
        self._gradient = np.where(is_accepted, active_gradient, self._gradient)
        self._step_size = np.where(is_accepted, 1.0, self._step_size / 2)

        direction = self._newton_direction()
        expected_decrease = _rowwise_dot(direction, self._gradient)[:, 0] / 2
        still_active = (expected_decrease > self._tolerance) & (
            self._iterations_left > 0
        )
        self._iterations_left -= 1
        self.trial[active_indices] = (
            point - self._step_size * direction * still_active[:, None]
        )
        if not still_active.all():
            self.active = np.isin(
                np.arange(len(self.active)), active_indices[still_active]
            )
            self._keep(still_active)

    def _keep(self, mask: np.ndarray) -> None:
        self._loss, self._gradient = self._loss[mask], self._gradient[mask]
        self._step_size, self._initial_scale = (
            self._step_size[mask],
            self._initial_scale[mask],
        )
        for _ in range(len(self._history)):
            self._history.append(
                tuple(array[mask] for array in self._history.popleft())
            )

    def _remember(self, step: np.ndarray, gradient_delta: np.ndarray) -> None:
        """Record a step's curvature pair, even if the step is rejected. Zero-length steps get a no-op entry."""
        curvature = _rowwise_dot(step, gradient_delta)
        has_positive_curvature = curvature > EPSILON
        self._history.append(
            (
                step,
                gradient_delta,
                has_positive_curvature / np.maximum(curvature, EPSILON),
            )
        )
        scale = curvature / np.maximum(
            _rowwise_dot(gradient_delta, self._precondition(gradient_delta)), EPSILON
        )
        self._initial_scale = np.where(
            has_positive_curvature, scale, self._initial_scale
        )

    def _newton_direction(self) -> np.ndarray:
        direction, alphas = self._gradient.copy(), []
        for step, gradient_delta, inverse_curvature in reversed(self._history):
            alphas.append(inverse_curvature * _rowwise_dot(step, direction))
            direction -= alphas[-1] * gradient_delta
        direction = self._initial_scale * self._precondition(direction)
        for step, gradient_delta, inverse_curvature in self._history:
            direction += (
                alphas.pop()
                - inverse_curvature * _rowwise_dot(gradient_delta, direction)
            ) * step
        return direction
