"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

Around an interval of eigenvalues, the resolvent is integrated by quadrature: a few
solves with complex shifts give a filter that keeps eigenvectors inside and fades all
others. Filtering a random subspace and solving the small problem in it (Rayleigh-Ritz)
is repeated until the pairs are exact. Inertia counts say how many eigenvalues an
interval holds, so none is missed.

The matrix has a row per dimension, so it fits one machine however many vectors there are.
"""

from __future__ import annotations

import numpy as np

# Shifts on the half circle; the other half mirrors it.
SHIFTS = 16
TURNS = 40
EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and secondary diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: the positive pivots of the shifted matrix."""
    diagonal, beside = bands
    pivots = diagonal[0] - shifts
    above = (pivots > 0).astype(int)
    for value, side in zip(diagonal[1:], beside):
        pivots = value - shifts - side**2 / np.where(pivots == 0, EPSILON, pivots)
        above += pivots > 0
    return above


def located(bands: tuple[np.ndarray, np.ndarray], bound: float) -> np.ndarray:
    """All eigenvalues, falling and rough, by halving intervals."""
    ranks = np.arange(len(bands[0]))
    low, high = np.full(len(ranks), -bound), np.full(len(ranks), bound)
    for _ in range(50):
        middle = (low + high) / 2
        higher = count_above(bands, middle) > ranks
        low, high = np.where(higher, middle, low), np.where(higher, high, middle)
    return (low + high) / 2


def intervals(values: np.ndarray, wanted: int) -> list[tuple[float, float]]:
    """Intervals from the top that hold the ``wanted`` largest of ``values``, parted at wide gaps."""
    out, first, top = [], 0, values[0] + 0.1 * abs(values[0])
    gaps = np.append(values[:-1] - values[1:], values[-1] + abs(values[0]))
    while first < wanted:
        last = first
        while last < wanted - 1 and values[last + 1] > values[first] / 3:
            last += 1
        last += int(np.argmax(gaps[last:] > 1e-9 * values[0]))  # equal eigenvalues stay together
        last += int(np.argmax(gaps[last : last + 6]))
        low = values[last] - gaps[last] / 2
        out.append((low, top))
        first, top = last + 1, low
    return out


def pairs_within(matrix: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """The ``expected`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    size, scale, unit = len(matrix), np.abs(matrix).sum(axis=1).max(), np.eye(len(matrix))
    centre, radius = (low + high) / 2, (high - low) / 2
    around = radius * np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    kept = sum((step * np.linalg.solve((centre + step) * unit - matrix, unit)).real for step in around) / SHIFTS
    width = min(size, 2 * expected + 8)
    while True:
        space = np.random.default_rng(width).standard_normal((size, width))
        for _ in range(TURNS):
            space = np.linalg.qr(kept @ space)[0] if width < size else unit
            values, turned = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ turned
            inside = (values > low) & (values < high)
            found = space[:, inside]
            missing = np.abs(matrix @ found - found * values[inside]).max(initial=0)
            if inside.sum() == expected and missing <= 8 * EPSILON * scale:
                return found
        if width == size:
            raise ArithmeticError(f"{inside.sum()} eigenvalues found between {low} and {high}, {expected} counted")
        width = min(size, 2 * width)


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from 0 are left out.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.zeros(0), np.zeros((len(matrix), 0))
    bands = tridiagonal(matrix)
    values = located(bands, 1.01 * bound)
    rank = int((values > 4 * len(matrix) * EPSILON * bound).sum())
    wanted = min(wanted, rank)
    parts = []
    for low, high in intervals(values, wanted):
        above = count_above(bands, np.array([low, high]))
        parts.append(pairs_within(matrix, low, high, int(above[0] - above[1])))
    space = np.linalg.qr(np.concatenate(parts, axis=1))[0]
    values, turned = np.linalg.eigh(space.T @ matrix @ space)
    return values[::-1][:wanted], (space @ turned)[:, ::-1][:, :wanted]
