"""Compute the leading eigenpairs of a small symmetric matrix.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds
only the requested eigenvalues, and inverse iteration finds their eigenvectors (Golub and Van Loan,
chapter 8).
"""

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvectors whose eigenvalues are closer than this fraction of the matrix norm are explicitly
# reorthogonalised; inverse iteration alone would lose their orthogonality.
CLUSTER_GAP = 1e-3
BISECTION_STEPS = 110
INVERSE_ITERATIONS = 5


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return float(
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, as the negative pivots of the shifted matrix."""
        min_pivot = np.finfo(float).tiny * max(self.norm**2, 1)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diag_entry, off_diag_squared in zip(self.diagonal, [0.0, *self.beside**2]):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, k: int) -> np.ndarray:
        """Return the ``k`` largest eigenvalues in descending order, using vectorised bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -2 * self.norm)
        high = np.full(k, 2 * self.norm)
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > n_smaller
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return high

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows, given ``eigenvalues`` in descending order."""
        vectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, value in enumerate(eigenvalues):
            if shift - value > CLUSTER_GAP * self.norm:
                cluster_start = i
            # Perturb repeated shifts, which would otherwise amplify the same direction again.
            shift = min(value, shift - 10 * EPSILON * self.norm)
            vector = vectors[i]
            cluster = vectors[cluster_start:i]
            for _ in range(INVERSE_ITERATIONS):
                vector[:] = self.solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= (cluster @ vector) @ cluster
                vector /= np.linalg.norm(vector)
        return vectors

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift) x = rhs`` with partial pivoting, clamping pivots away from zero."""
        size, min_pivot = len(rhs), EPSILON * self.norm
        diagonal = self.diagonal - shift
        off_diag = np.append(self.beside, 0.0)
        # Each row holds three coefficients, starting at the diagonal, and its right-hand side.
        upper = np.empty((size, 4))
        row = np.array([diagonal[0], off_diag[0], 0.0, rhs[0]])
        for i in range(size - 1):
            next_row = np.array(
                [off_diag[i], diagonal[i + 1], off_diag[i + 1], rhs[i + 1]]
            )
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper[i] = row
            reduced = next_row - next_row[0] / row[0] * row if row[0] else next_row
            row = np.array([reduced[1], reduced[2], 0.0, reduced[3]])
        upper[-1] = row
        x = np.zeros(size + 2)
        for i in reversed(range(size)):
            pivot, superdiag1, superdiag2, value = upper[i]
            pivot = np.copysign(max(abs(pivot), min_pivot), pivot)
            x[i] = (value - superdiag1 * x[i + 1] - superdiag2 * x[i + 2]) / pivot
        return x[:size]


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the Householder vectors that produce it.

    A Householder vector of length m acts on the last m coordinates.
    """
    work, reflectors = np.array(matrix, float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        reflector = subcolumn / np.abs(subcolumn).max()
        reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector /= np.linalg.norm(reflector)
        subcolumn -= 2 * (reflector @ subcolumn) * reflector
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= (
            2 * np.column_stack([reflector, update]) @ np.vstack([update, reflector])
        )
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get orthogonal vectors.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(k)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        tail = vectors[:, -len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    signs = np.sign(vectors[np.arange(k), np.abs(vectors).argmax(axis=1)])
    return values * scale, vectors * signs[:, None]
