"""Compute the leading singular vectors of a tall distributed matrix X by Golub-Kahan-Lanczos bidiagonalisation.

Starting from a unit vector v, the recurrences

    alpha * u' = X v - beta * u        beta' * v' = X^T u' - alpha * v

build orthonormal bases U and V in which X is bidiagonal, with the alphas and betas as its entries. The SVD of that
small matrix gives singular values and vectors of X. Each new u and v is reorthogonalised against all earlier ones.

A vector u has one entry per row, so it is never materialized. It is represented by the short vector w with u = X w, and
one pass over the rows computes both u and X^T u. These w would grow without bound if X were rank-deficient, so X is
damped, as in LSQR, by appending the rows of a scaled identity matrix. This shifts all squared singular values equally.
"""

from collections.abc import Callable

import numpy as np

# Maps w to the squared norm of u = X w, and X^T u.
Products = Callable[[np.ndarray], tuple[float, np.ndarray]]

# A singular vector has converged when its residual is at most this fraction of the largest singular value.
TOLERANCE = 1e-14

# Squared singular values below this fraction of their sum are indistinguishable from rounding error.
NEGLIGIBLE_THRESHOLD = 1e-11


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


class Bidiagonalisation:
    """The state of a Lanczos run from ``initial_vector``, in the orthogonal complement of the rows of ``locked``.

    The rows of ``right`` are the vectors v. The rows of ``left`` are the vectors w that represent the vectors u.
    """

    def __init__(
        self,
        products: Products,
        damping: float,
        initial_vector: np.ndarray,
        locked: np.ndarray,
    ) -> None:
        self._products = products
        self._damping = damping
        self._locked = locked
        self.right = self.left = self._transposed = np.empty((0, len(initial_vector)))
        self.alphas, self.betas = [], []
        self._next = _orthogonalize(initial_vector, locked)

    def step(self) -> None:
        """Extend the bases by one u and one v, using a single pass over the rows."""
        v = self._next / np.linalg.norm(self._next)
        w = v - self.betas[-1] * self.left[-1] if self.betas else v
        squared_norm, xt_u = self._products(w)
        squared_norm = squared_norm + self._damping * (w @ w)
        xt_u = xt_u + self._damping * w

        # The inner product of u with an earlier vector X w equals the inner product of X^T u with that w.
        projections = self.left @ xt_u
        self.alphas.append(alpha := np.sqrt(squared_norm - projections @ projections))
        self.left = np.vstack([self.left, (w - projections @ self.left) / alpha])
        self._transposed = np.vstack(
            [self._transposed, (xt_u - projections @ self._transposed) / alpha]
        )
        self.right = np.vstack([self.right, v])
        self._next = _orthogonalize(
            self._transposed[-1] - alpha * v, np.vstack([self._locked, self.right])
        )
        self.betas.append(np.linalg.norm(self._next))

    def matrix(self) -> np.ndarray:
        return np.diag(self.alphas) + np.diag(self.betas[:-1], 1)

    def estimates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return squared singular values in descending order, their right vectors as rows, and convergence flags."""
        left, values, right = np.linalg.svd(self.matrix())
        residuals = self.betas[-1] * np.abs(left[-1])
        return (
            values**2 - self._damping,
            right @ self.right,
            residuals <= TOLERANCE * values[0],
        )


def top_singular_vectors(
    products: Products, n_cols: int, sum_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` of the largest non-negligible squared singular values and their right vectors as rows.

    ``sum_squares`` is the squared Frobenius norm of X. A single run finds only one vector for a repeated singular
    value, so converged vectors are locked and the iteration restarts until a run finds no larger value.
    """
    rng = np.random.default_rng(0)
    values = np.empty(0)
    vectors = np.empty((0, n_cols))
    while sum_squares > 0 and (remaining_dims := n_cols - len(values)):
        solver = Bidiagonalisation(
            products, sum_squares / n_cols, rng.standard_normal(n_cols), vectors
        )
        n_needed = max(k - len(values), 1)
        kth_value = values[k - 1] if len(values) >= k else 0
        for n_steps in range(1, remaining_dims + 1):
            solver.step()
            ritz_values, ritz_vectors, has_converged = solver.estimates()
            # Past half of the remaining dimensions, finishing this run takes fewer passes than restarting.
            if has_converged.all() or (
                has_converged[:n_needed].all() and 2 * n_steps < remaining_dims
            ):
                break
        n_new = k if has_converged.all() or n_steps == remaining_dims else n_needed
        values = np.append(values, ritz_values[:n_new])
        vectors = np.vstack([vectors, ritz_vectors[:n_new]])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
        if (
            n_steps == remaining_dims
            or ritz_values[0] <= kth_value + NEGLIGIBLE_THRESHOLD * sum_squares
        ):
            break
    is_significant = values[:k] > NEGLIGIBLE_THRESHOLD * sum_squares
    return values[:k][is_significant], vectors[:k][is_significant]
