"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections. Bisection on Sturm counts finds the leading
eigenvalues one by one, however close they lie, and inverse iteration their vectors; vectors of a
cluster of eigenvalues are made orthogonal to each other after every step. All wanted eigenvalues
go through each step together.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
#: Eigenvalues closer than this share of the matrix's norm are a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, first to last."""
    work, mirrors = np.array(matrix, np.float64), []
    for column in range(len(work) - 2):
        mirror = np.zeros(len(work))
        mirror[column + 1:] = work[column + 1:, column]
        size = np.linalg.norm(mirror)
        if np.linalg.norm(mirror[column + 2:]) <= EPS * EPS * size or not size:
            continue
        mirror[column + 1] += size if mirror[column + 1] >= 0 else -size
        mirror /= np.linalg.norm(mirror)
        image = 2 * (work @ mirror)
        image -= (mirror @ image) * mirror
        work -= np.outer(mirror, image) + np.outer(image, mirror)
        mirrors.append(mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    least = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    term = diagonal[0] - points
    count = (term < 0).astype(int)
    for entry, beside in zip(diagonal[1:], off):
        term = entry - points - beside * beside / np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, to the last bit that the counts can tell apart."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    rank = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += EPS * np.abs(high) * len(diagonal)
    while True:
        middle = low + (high - low) / 2
        if not ((middle > low) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """For each shift and its column of ``right``: (matrix - shift) x = right, with row exchanges."""
    size, beyond = len(diagonal), np.append(off, 0)
    rows, here = [], (diagonal[0] - shifts, np.full(len(shifts), beyond[0]), right[0])
    for i in range(size - 1):
        main, beside, value = here
        below = (np.full_like(main, off[i]), diagonal[i + 1] - shifts, np.full_like(main, beyond[i + 1]), right[i + 1])
        swap = np.abs(off[i]) > np.abs(main)
        top = [np.where(swap, b, a) for a, b in zip((main, beside, np.zeros_like(main), value), below)]
        rest = [np.where(swap, a, b) for a, b in zip((main, beside, np.zeros_like(main), value), below)]
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = rest[0] / top[0]
        here = tuple(b - factor * a for a, b in zip(top[1:], rest[1:]))
        rows.append(top)
    main, _, value = here
    solved = np.zeros((size + 2, len(shifts)))
    solved[size - 1] = value / np.where(np.abs(main) < least, least, main)
    for i in range(size - 2, -1, -1):
        main, beside, second, value = rows[i]
        solved[i] = (value - beside * solved[i + 1] - second * solved[i + 2]) / main
    return solved[:size]


def leading_eigenvectors(matrix: np.ndarray, count: int, steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns."""
    count = min(count, len(matrix))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    least = EPS * norm + np.finfo(np.float64).tiny
    vectors = np.random.default_rng(0).standard_normal((len(matrix), count))
    for _ in range(steps):
        vectors = _solve(diagonal, off, values, vectors / np.linalg.norm(vectors, axis=0), least)
        vectors /= np.abs(vectors).max(axis=0)
        first = 0
        for i in range(count):
            if i and values[i - 1] - values[i] > CLUSTER * norm:
                first = i
            for _ in range(2):  # once more takes away what rounding left
                vectors[:, i] -= vectors[:, first:i] @ (vectors[:, first:i].T @ vectors[:, i])
            vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for mirror in reversed(mirrors):
        vectors -= 2 * np.outer(mirror, mirror @ vectors)
    return values, vectors
