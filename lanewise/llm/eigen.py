"""Compute only the leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then isolates
each requested eigenvalue, and inverse iteration finds its eigenvector (Golub and Van Loan, Matrix
Computations, sections 8.3.1 and 8.4).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvectors are explicitly orthogonalised when their eigenvalues are within this fraction of the matrix norm.
_CLUSTER_GAP = 1e-3
_BISECTIONS, _INVERSE_ITERATIONS = 64, 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), an upper bound on the eigenvalues."""
        padded = np.abs(np.pad(self.beside, 1))
        return (np.abs(self.diagonal) + padded[:-1] + padded[1:]).max()

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the negative pivots of the shifted matrix (Sturm count)."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        min_pivot = _EPSILON**2 * self.norm
        for entry, off_diag_sq in zip(self.diagonal, np.append(0, self.beside) ** 2):
            pivots = entry - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def leading_values(self, k: int) -> np.ndarray:
        """Return the ``k`` largest eigenvalues in descending order, using vectorised bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -self.norm)
        high = np.full(k, self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > ranks
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return (low + high) / 2

    def vectors_of(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows for descending ``eigenvalues``, orthogonal even for repeated values."""
        vectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        norm = self.norm
        cluster_start, shift = 0, np.inf
        for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, vectors)):
            if shift - eigenvalue > _CLUSTER_GAP * norm:
                cluster_start = i
            # Perturb equal shifts, which would otherwise amplify a direction that orthogonalisation then removes.
            shift = min(eigenvalue, shift - 10 * _EPSILON * norm)
            cluster_vectors = vectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self._solve(shift, vector)
                # A second Gram-Schmidt pass removes the rounding error left by the first.
                for _ in range(2):
                    vector -= cluster_vectors @ vector @ cluster_vectors
                vector /= np.linalg.norm(vector)
        return vectors

    def _solve(self, shift: float, rhs: np.ndarray) -> list[float]:
        """Solve the shifted system by Gaussian elimination with partial pivoting, clamping near-zero pivots."""
        diagonal = (self.diagonal - shift).tolist()
        off_diag = [*self.beside.tolist(), 0.0]
        min_pivot = _EPSILON * self.norm
        # Each row holds its pivot, the next two entries, and its right-hand side.
        rows = []
        upper = (diagonal[0], off_diag[0], 0.0, rhs[0])
        for lower in zip(off_diag, diagonal[1:], off_diag[1:], rhs[1:].tolist()):
            if abs(lower[0]) > abs(upper[0]):
                upper, lower = lower, upper
            rows.append(upper)
            factor = lower[0] / upper[0] if upper[0] else 0.0
            upper = (
                lower[1] - factor * upper[1],
                lower[2] - factor * upper[2],
                0.0,
                lower[3] - factor * upper[3],
            )
        solution = [0.0, 0.0]
        for pivot, second, third, row_rhs in reversed([*rows, upper]):
            pivot = pivot if abs(pivot) > min_pivot else min_pivot
            solution.append(
                (row_rhs - second * solution[-1] - third * solution[-2]) / pivot
            )
        return solution[:1:-1]


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit normals of the Householder reflections."""
    work, normals = matrix.astype(float), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        normal = column / (np.abs(column).max() or 1)
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        normal /= np.linalg.norm(normal) or 1
        column -= 2 * (normal @ column) * normal
        update = 2 * (submatrix @ normal)
        update -= (normal @ update) * normal
        submatrix -= np.column_stack([normal, update]) @ np.vstack([update, normal])
        normals.append(normal)
    return Tridiagonal(work.diagonal(), work.diagonal(-1)), normals


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues (descending) and unit eigenvectors (rows, largest-magnitude entry positive)."""
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, normals = tridiagonalise(matrix / scale)
    eigenvalues = tridiagonal.leading_values(k)
    vectors = tridiagonal.vectors_of(eigenvalues)
    for normal in reversed(normals):
        tails = vectors[:, -len(normal) :]
        tails -= 2 * np.outer(tails @ normal, normal)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenvalues * scale, vectors * np.sign(largest_entries)
