"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections. Sturm counts say how
many eigenvalues lie below a number, so bisection finds any of them without the others;
inverse iteration then gives its vector. Vectors of eigenvalues that lie close together are
made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
CLUSTER_GAP = 1e-3  # of the largest eigenvalue; closer ones count as one cluster
INVERSE_STEPS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and rotation Q of the tridiagonal Q' matrix Q."""
    a = np.array(matrix, float)
    rotation = np.eye(len(a))
    for k in range(len(a) - 2):
        normal = a[k + 1:, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        if length == 0:
            continue
        normal /= length
        a[k + 1:] -= 2 * np.outer(normal, normal @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ normal, normal)
        rotation[:, k + 1:] -= 2 * np.outer(rotation[:, k + 1:] @ normal, normal)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rotation


def count_below(diagonal: np.ndarray, off: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number."""
    least = EPSILON ** 2 * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    pivot = diagonal[0] - numbers
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - numbers - e * e / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, to the last bits that bisection can tell apart."""
    radius = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    high += EPSILON * np.abs(high)
    wanted = len(diagonal) - np.arange(count)  # so many lie below a number above the k-th largest
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, off, rotation = tridiagonal(matrix)
    size = len(diagonal)
    values = leading_eigenvalues(diagonal, off, min(count, size))
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(values).max(initial=0) or 1.0
    start = np.random.default_rng(1).standard_normal((size, len(values)))
    vectors = np.zeros((size, len(values)))
    for k, value in enumerate(values):
        near = vectors[:, :k][:, values[:k] - value <= CLUSTER_GAP * scale]
        shifted = whole - (value + (k + 2) * EPSILON * scale) * np.eye(size)  # never singular
        vector = start[:, k]
        for _ in range(INVERSE_STEPS):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector - near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, rotation @ vectors
