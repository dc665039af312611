"""The largest eigenvalues of a symmetric matrix and their vectors, by spectrum slicing.

The LDLᵀ factors of a matrix less a shift have as many negative pivots as the matrix has
eigenvalues below the shift. Such counts halve an interval around each wanted eigenvalue until
no other one shares it. Rayleigh quotient iteration then converges to the eigenvalue within, each
step tripling the right digits, and counts on both sides of the result prove its number.

The matrix is first brought to tridiagonal form by reflections, which keep its eigenvalues. Its
factors are then a short recurrence, which counts for many shifts at once.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the one beside it of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[k:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the LDLᵀ factors."""
    least = EPS**2 * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny / EPS**2)
    above, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal, np.concatenate([[0.0], beside]), strict=True):
        pivot = d - shifts - b * b / pivot
        pivot[np.abs(pivot) < least] = -least  # A zero pivot may count on either side.
        above += pivot > 0
    return above


def _improved(matrix: np.ndarray, low: float, high: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray] | None:
    """An eigenvalue in an interval and its vector, at right angles to those ``found``; none if it went astray."""
    size = len(matrix)
    vector = np.random.default_rng(len(found)).normal(size=size)
    value = (low + high) / 2
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # The shift is the eigenvalue to the last digit.
            vector = np.linalg.solve(matrix - (value + 4 * EPS * scale) * np.eye(size), vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step > 1:  # The first steps keep to the middle of the interval.
            value = vector @ matrix @ vector
        rest = np.linalg.norm(matrix @ vector - value * vector)
        if step > 2 and rest <= 2 * EPS * scale:
            break
    margin = 8 * size * EPS * scale
    return (value, vector) if low - margin <= value <= high + margin else None


def leading(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` positive eigenvalues of a covariance, the largest first, and a unit vector for each, as rows.

    Eigenvalues that rounding can't tell from zero are left out. Equal ones get vectors at right angles to each other.
    """
    size = len(matrix)
    scale = float(np.linalg.norm(matrix)) if size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((0, size))
    diagonal, beside = tridiagonal(matrix)
    margin = 8 * size * EPS * scale
    wanted = min(wanted, int(count_above(diagonal, beside, np.array([margin]))[0]))
    # One more than wanted, if there is one, so that the last has an interval of its own.
    number = np.arange(1, min(wanted + 1, size) + 1)
    low, high = np.full(len(number), -2 * margin), np.full(len(number), scale + margin)

    def halve() -> None:
        middle = (low + high) / 2
        up = count_above(diagonal, beside, middle) >= number
        low[up], high[~up] = middle[up], middle[~up]

    while ((high[1:] > low[:-1]) & (high[1:] - low[1:] > margin)).any():
        halve()
    values, vectors = np.zeros(0), np.zeros((0, size))
    while len(values) < wanted:
        k = len(values)
        result = _improved(matrix, low[k], high[k], vectors, scale)
        if result is None:
            halve()
            continue
        value, vector = result
        sides = count_above(diagonal, beside, np.array([value - 2 * margin, value + 2 * margin]))
        if not sides[0] >= k + 1 > sides[1]:
            raise ArithmeticError(f"eigenvalue {k + 1} has another number: {sides}")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
