"""The Jacobi-Davidson method (Sleijpen and van der Vorst, 1996) for the largest eigenpairs of a covariance matrix.

The solver is matrix-free: it only calls `multiply`, which applies the matrix to a block of column vectors. Each
call costs one pass over the data regardless of the number of columns, so all Ritz pairs are corrected in one batch.
"""

from collections.abc import Callable

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Extra Ritz pairs refined beyond those requested, so that clustered eigenvalues do not slow convergence.
GUARD_VECTORS = 6
# The search space is restarted from its leading Ritz vectors before it exceeds this many blocks.
MAX_BLOCKS = 5
INNER_STEPS = 3
INNER_TOLERANCE = 1e-2


def residual_bound(dimension: int) -> float:
    """Return the residual bound for float64 rounding error in a matrix product, relative to the largest eigenvalue."""
    return 16 * np.sqrt(dimension) * np.finfo(float).eps


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project each vector onto the orthogonal complement of an orthonormal basis."""
    return vectors - basis @ (basis.T @ vectors)


def minres(
    multiply: Multiply, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column using MINRES (Paige and Saunders, 1975).

    Stops after `max_steps` matrix products, or once every residual norm is at most `tolerance` times the norm of
    its right-hand side.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    solution, prev_vector, direction, prev_direction = np.zeros((4, *rhs.shape))
    vector = _safe_divide(rhs, rhs_norm)
    residual = rhs_norm
    beta = 0.0
    sine = 0.0
    prev_sine = 0.0
    cosine = 1.0
    prev_cosine = 1.0
    for _ in range(max_steps):
        # Each Lanczos step adds a column to a tridiagonal matrix, which Givens rotations reduce to triangular form.
        product = multiply(vector) - beta * prev_vector
        alpha = np.sum(vector * product, axis=0)
        product -= alpha * vector
        next_beta = np.linalg.norm(product, axis=0)
        rotated_diag = cosine * alpha - prev_cosine * sine * beta
        superdiag1 = sine * alpha + prev_cosine * cosine * beta
        superdiag2 = prev_sine * beta
        pivot = np.hypot(rotated_diag, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(rotated_diag, pivot)
        sine = _safe_divide(next_beta, pivot)

        direction, prev_direction = (
            _safe_divide(
                vector - superdiag1 * direction - superdiag2 * prev_direction, pivot
            ),
            direction,
        )
        solution += cosine * residual * direction
        residual = -sine * residual
        if np.all(np.abs(residual) <= tolerance * rhs_norm):
            break
        vector, prev_vector, beta = _safe_divide(product, next_beta), vector, next_beta
    return solution


def _orthonormalise_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise the candidates against an orthonormal `basis`, dropping linearly dependent directions."""
    unit_vectors = _safe_divide(candidates, np.linalg.norm(candidates, axis=0))
    directions, singular_values, _ = np.linalg.svd(
        _project_out(unit_vectors, basis), full_matrices=False
    )
    return np.linalg.qr(_project_out(directions[:, singular_values > 1e-8], basis))[0]


def _solve_correction_equations(
    multiply: Multiply, basis: np.ndarray, shifts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual for each Ritz pair, where P projects out `basis`."""

    def multiply_projected(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, basis)
        return _project_out(multiply(vectors) - shifts * vectors, basis)

    return minres(
        multiply_projected,
        -_project_out(residuals, basis),
        INNER_STEPS,
        INNER_TOLERANCE,
    )


def largest_eigenpairs(
    multiply: Multiply,
    dimension: int,
    count: int,
    seed: int = 0,
    max_iterations: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the `count` largest eigenpairs of a positive semi-definite matrix.

    Returns the eigenvalues in descending order and their unit eigenvectors as columns. A leading Ritz pair is
    locked once its residual is within `residual_bound`, and the search continues in its orthogonal complement.
    Raises RuntimeError if any requested pair has not converged after `max_iterations`.
    """
    count, block_size = min(count, dimension), min(count + GUARD_VECTORS, dimension)
    eigenvalues = np.empty(0)
    locked = np.empty((dimension, 0))
    basis = _orthonormalise_against(
        np.random.default_rng(seed).standard_normal((dimension, block_size)), locked
    )
    products = multiply(basis)
    for _ in range(max_iterations):
        ritz_values, rotation = np.linalg.eigh(
            (basis.T @ products + products.T @ basis) / 2
        )
        ritz_values = ritz_values[::-1]
        basis = basis @ rotation[:, ::-1]
        products = products @ rotation[:, ::-1]
        residuals = _project_out(products - basis * ritz_values, locked)
        residual_norms = np.linalg.norm(residuals, axis=0)

        converged = (
            residual_norms
            <= residual_bound(dimension)
            * np.abs(np.append(eigenvalues, ritz_values)).max()
        )
        num_to_lock = min(np.cumprod(converged).sum(), count - len(eigenvalues))
        eigenvalues = np.append(eigenvalues, ritz_values[:num_to_lock])
        locked = np.hstack([locked, basis[:, :num_to_lock]])
        if len(eigenvalues) == count:
            descending_order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[descending_order], locked[:, descending_order]

        # Shift each Ritz value up by its residual norm to bias the correction towards the largest eigenvalues.
        active = slice(num_to_lock, num_to_lock + block_size - len(eigenvalues))
        retained = slice(num_to_lock, num_to_lock + (MAX_BLOCKS - 1) * block_size)
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            multiply,
            deflation_basis,
            (ritz_values + residual_norms)[active],
            residuals[:, active],
        )
        basis = basis[:, retained]
        products = products[:, retained]
        full_basis = np.hstack([locked, basis])
        new_vectors = _orthonormalise_against(corrections, full_basis)
        if not new_vectors.size:
            new_vectors = _orthonormalise_against(residuals[:, active], full_basis)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
    raise RuntimeError(
        f"only {len(eigenvalues)} of {count} eigenpairs converged in {max_iterations} iterations"
    )
