"""Logistic regression with sparse features and non-negative weights, fitted by the projected Newton method."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 300

# The fit has converged when every component of the projected gradient is smaller than this in magnitude.
TOLERANCE = 1e-5

_MAX_GRADIENT_STEPS = 200

# Matrix products process this many entries at a time to bound the size of temporary arrays.
STRIP_CELLS = 1 << 17


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class DesignMatrix:
    """Training ``labels`` and a sparse feature matrix in COO format (``rows``, ``columns``, ``values``)."""

    labels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.rows, self.columns, self.values

    def strips(self) -> Iterator[list[np.ndarray]]:
        for start in range(0, len(self.rows), STRIP_CELLS):
            yield [array[start : start + STRIP_CELLS] for array in self.cells]


@dataclass(frozen=True)
class Penalty:
    """Regularization: ``l1`` * sum(w) + ``l2`` * sum(w^2), plus w'Mw with ``matrix`` M over the indices ``places``."""

    l1: float
    l2: float
    places: np.ndarray
    matrix: np.ndarray


class _Objective:
    """Total log loss plus the penalty. The last weight is the intercept, whose feature is constant.

    A pseudo-example with no features and a label of 0.25 keeps the intercept finite when a class is missing.
    """

    def __init__(self, design: DesignMatrix, penalty: Penalty, size: int) -> None:
        self._labels = np.append(design.labels, 0.25)
        self._penalty = penalty
        self._size = size
        self._design = design
        self.is_bounded = np.arange(size) < size - 1

    def within(self, is_active: np.ndarray) -> "_Objective":
        """Restrict the objective to the active features, which needs far fewer entries. Other weights must be 0."""
        keep_mask = is_active[self._design.columns]
        design = DesignMatrix(
            self._design.labels, *[array[keep_mask] for array in self._design.cells]
        )
        return _Objective(design, self._penalty, self._size)

    def _logits(self, weights: np.ndarray) -> np.ndarray:
        logits = np.full(len(self._labels), weights[-1])
        for rows, columns, values in self._design.strips():
            logits += np.bincount(rows, weights.take(columns) * values, len(logits))
        return logits

    def _per_feature(self, per_example: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.zeros(self._size - 1)
        for rows, columns, values in self._design.strips():
            sums += np.bincount(
                columns, per_example.take(rows) * values**power, len(sums)
            )
        return np.append(sums, per_example.sum())

    def _quadratic(self, weights: np.ndarray) -> np.ndarray:
        product = self._penalty.l2 * weights * self.is_bounded
        product[self._penalty.places] += (
            self._penalty.matrix @ weights[self._penalty.places]
        )
        return product

    def value(self, weights: np.ndarray) -> float:
        logits = self._logits(weights)
        penalties = self._quadratic(weights) + self._penalty.l1 * self.is_bounded
        return (
            np.sum(np.logaddexp(0, logits) - self._labels * logits)
            + weights @ penalties
        )

    def slopes(self, weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(self._logits(weights)) - self._labels
        return (
            self._per_feature(errors)
            + 2 * self._quadratic(weights)
            + self._penalty.l1 * self.is_bounded
        )

    def curvature(
        self, weights: np.ndarray
    ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
        """Return a Hessian-vector product function and the Hessian diagonal."""
        probabilities = sigmoid(self._logits(weights))
        variances = probabilities * (1 - probabilities) + 1e-12
        diagonal = (
            self._per_feature(variances, power=2)
            + 2 * self._penalty.l2 * self.is_bounded
            + 1e-12
        )
        diagonal[self._penalty.places] += 2 * np.diag(self._penalty.matrix)
        return (
            lambda vector: self._per_feature(variances * self._logits(vector))
            + 2 * self._quadratic(vector),
            diagonal,
        )


def _solve_conjugate_gradient(
    times: Callable[[np.ndarray], np.ndarray],
    preconditioner: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``times(x) = rhs`` by conjugate gradients. x stays 0 wherever ``preconditioner`` is 0."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = preconditioner * rhs
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_GRADIENT_STEPS):
        if sq_norm <= 1e-4 * initial_sq_norm:
            break
        product = times(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (preconditioner * residual), sq_norm
        direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
    return solution


def fit(
    design: DesignMatrix, penalty: Penalty, initial_weights: np.ndarray
) -> np.ndarray:
    """Return the optimal weights, with the intercept last as in ``initial_weights``. Raises on non-convergence."""
    objective = _Objective(design, penalty, len(initial_weights))
    weights = initial_weights
    lower_bounds = np.where(objective.is_bounded, 0, -np.inf)
    for _ in range(MAX_STEPS):
        grad = objective.slopes(weights)
        if (
            np.abs(np.where(weights > lower_bounds, grad, np.minimum(grad, 0))).max()
            < TOLERANCE
        ):
            return weights
        subproblem = objective.within((weights > lower_bounds) | (grad < 0))
        hessian_product, diagonal = subproblem.curvature(weights)
        # Weights that a scaled gradient step takes to 0 are updated independently. The rest take a joint Newton step.
        is_free = weights - grad / diagonal > lower_bounds
        step = np.where(
            is_free,
            _solve_conjugate_gradient(hessian_product, is_free / diagonal, grad),
            grad / diagonal,
        )
        loss = subproblem.value(weights) * (1 + 1e-14)
        while subproblem.value(
            trial := np.maximum(weights - step, lower_bounds)
        ) > loss - 1e-4 * grad @ (weights - trial):
            step /= 2
        weights = trial
    raise ArithmeticError(f"the fit did not converge in {MAX_STEPS} steps")
