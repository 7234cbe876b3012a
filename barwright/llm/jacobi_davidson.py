"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements a block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). The correction
equations of all unconverged pairs share each MINRES step, because a matrix product costs one pass
over the data regardless of the number of vectors.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(float).eps
# A pair has converged once its residual is within this multiple of a product's rounding error.
_ROUNDOFF_FACTOR = 64
# Solving the correction equations more accurately than this does not help the outer iteration.
_INNER_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    matmul: MatrixProduct, dimensions: int, count: int, inner_steps: int = 4
) -> Eigenpairs:
    """Return the `count` largest eigenpairs of a positive semi-definite operator.

    Pairs are computed to double precision, in a subspace of at most `max(3 * count, 12)` vectors.
    A pair is locked once it and all larger ones have converged, and later vectors are
    orthogonalized against it.
    """
    rng = np.random.default_rng(0)
    count = min(count, dimensions)
    max_basis_size = min(dimensions, 3 * max(count, 4))
    locked = np.empty((dimensions, 0))
    max_eigenvalue = 0.0
    basis = _orthonormalize(rng.standard_normal((dimensions, max_basis_size)), locked)

    for _ in range(_MAX_ITERATIONS):
        values, vectors, residuals = _rayleigh_ritz(
            basis, _project_out(locked, matmul(basis))
        )
        max_eigenvalue = max(max_eigenvalue, values[0])
        num_remaining = count - locked.shape[1]
        # After deflation, only part of the locked vectors' rounding error remains in a product.
        roundoff = EPSILON * np.sqrt(
            max_eigenvalue
            * np.maximum(values[:num_remaining], EPSILON * max_eigenvalue)
        )
        converged = (
            np.linalg.norm(residuals[:, :num_remaining], axis=0)
            <= _ROUNDOFF_FACTOR * roundoff
        )
        num_to_lock = int(np.cumprod(converged).sum())
        locked = np.hstack([locked, vectors[:, :num_to_lock]])
        if num_to_lock == num_remaining:
            return _compute_rayleigh_quotients(locked, matmul(locked))

        pending = np.flatnonzero(~converged)[: max_basis_size - count]
        restart_basis = vectors[:, num_to_lock : len(values) - len(pending)]
        deflation_basis = np.hstack([locked, restart_basis])
        corrections = _solve_correction_equations(
            matmul, deflation_basis, values[pending], residuals[:, pending], inner_steps
        )
        basis = _orthonormalize(np.hstack([restart_basis, corrections]), locked)
    raise ArithmeticError(f"{count - locked.shape[1]} eigenpairs have not converged")


def minres(
    operator: MatrixProduct, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric system for each column of `rhs` with MINRES (Paige and Saunders, 1975).

    Each solution minimizes the residual over its Krylov subspace. Stops after `max_steps` products,
    or once all relative residuals are within `tolerance`. The systems may be indefinite.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    residual = rhs_norm
    lanczos = _safe_divide(rhs, rhs_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(rhs_norm)
    cosine = prev_cosine = np.ones_like(rhs_norm)

    for _ in range(max_steps):
        if np.all(np.abs(residual) <= tolerance * rhs_norm):
            break
        next_lanczos = operator(lanczos) - beta * prev_lanczos
        alpha = np.sum(lanczos * next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)

        # Apply the last two Givens rotations to the new column of the tridiagonal matrix, then
        # compute a third to eliminate its subdiagonal entry.
        second_superdiag = prev_sine * beta
        rotated_beta = prev_cosine * beta
        superdiag = cosine * rotated_beta + sine * alpha
        pivot = cosine * alpha - sine * rotated_beta
        gamma = np.hypot(pivot, next_beta)
        prev_sine, prev_cosine = sine, cosine
        sine = _safe_divide(next_beta, gamma)
        cosine = _safe_divide(pivot, gamma)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, gamma
        )
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve P (A - shift) P t = -residual for each pair, where P projects out `deflation_basis`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator,
        -_project_out(deflation_basis, residuals),
        max_steps,
        _INNER_TOLERANCE,
    )


def _compute_rayleigh_quotients(
    vectors: np.ndarray, products: np.ndarray
) -> Eigenpairs:
    """Compute a Rayleigh quotient per vector, so small eigenvalues stay accurate next to large ones."""
    values = np.sum(vectors * products, axis=0)
    order = np.argsort(-values, kind="stable")
    residuals = np.linalg.norm(products - vectors * values, axis=0)
    return Eigenpairs(values[order], vectors[:, order], residuals[order])


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values and vectors for `basis`, largest first, and their residual vectors."""
    projected_matrix = basis.T @ products
    values, rotation = (
        array[..., ::-1]
        for array in np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    )
    vectors = basis @ rotation
    return values, vectors, products @ rotation - vectors * values


def _orthonormalize(vectors: np.ndarray, locked: np.ndarray) -> np.ndarray:
    """Orthonormalize `vectors` against `locked` and each other.

    A linearly dependent vector is replaced by an arbitrary new direction, preserving the count.
    """
    return np.linalg.qr(np.hstack([locked, vectors])).Q[:, locked.shape[1] :]


def _project_out(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - directions @ (directions.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
