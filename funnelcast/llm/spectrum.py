"""Leading eigenvectors of a symmetric matrix by contour integration."""

from __future__ import annotations

import numpy as np

NODES = 8  # quadrature points on half a circle around an interval
FEW = 8  # eigenvalues that one interval should hold at most
ROUNDS = 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            inner = a[k + 1 :, k + 1 :]
            p = 2 * (inner @ v) / size
            p -= v * (p @ v) / size
            inner -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] -= v[0] * 2 * (v @ a[k + 1 :, k]) / size
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], value: float) -> int:
    """How many eigenvalues exceed ``value``: the positive pivots of the matrix less ``value``, by Sylvester's law."""
    diagonal, beside = bands
    least = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, beside), strict=True):
        pivot = d - value - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _intervals(bands: tuple[np.ndarray, np.ndarray], low: float, high: float, scale: float) -> list[tuple[float, float, int]]:
    """Intervals, falling, that together hold the eigenvalues from ``low`` to ``high``, with how many each has.

    Each holds ``FEW`` at most, unless they lie too close to cut between. No cut is made next to an eigenvalue.
    """
    n = count_above(bands, low) - count_above(bands, high)
    if n == 0:
        return []
    if n > FEW and high - low > 1e-9 * scale:
        width = high - low
        for share in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9):
            cut = low + share * width
            if count_above(bands, cut - 1e-3 * width) == count_above(bands, cut + 1e-3 * width):
                return _intervals(bands, cut, high, scale) + _intervals(bands, low, cut, scale)
    return [(low, high, n)]


def _within(matrix: np.ndarray, low: float, high: float, n: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues between ``low`` and ``high``, with their vectors.

    The integral of the shifted inverse around the interval projects on what is wanted. Each point of the
    quadrature is a complex solve; Rayleigh-Ritz then takes the vectors out of the projected space. A space
    that does not yield as many as the inertia counts promise is made larger.
    """
    d = len(matrix)
    x, weight = np.polynomial.legendre.leggauss(NODES)
    turn = (high - low) / 2 * np.exp(1j * np.pi / 2 * (1 + x))
    enough = 16 * np.finfo(float).eps * d**0.5 * scale
    width = min(d, 2 * n + FEW)
    while True:
        space = np.random.default_rng(0).standard_normal((d, width))
        for _ in range(ROUNDS):
            solved = [w / 2 * (t * np.linalg.solve(((low + high) / 2 + t) * np.eye(d) - matrix, space)).real for t, w in zip(turn, weight, strict=True)]
            basis, _ = np.linalg.qr(sum(solved))
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ inner
            wanted = (values > low) & (values <= high) & (np.linalg.norm(matrix @ space - space * values, axis=0) <= enough)
            if wanted.sum() == n:
                return values[wanted], space[:, wanted]
        if width == d:
            raise ArithmeticError(f"found {wanted.sum()} of {n} eigenvalues from {low} to {high}")
        width = min(d, 2 * width)


def leading_components(matrix: np.ndarray, most: int, smallest: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as columns.

    Those below ``smallest`` times the largest possible one are rounding and are left out, so there may be fewer.
    """
    scale = float(np.abs(matrix).sum(1).max(initial=0.0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    bands = tridiagonal(matrix / scale)
    low, high = smallest, 1 + 1e-9
    if count_above(bands, low) > most:
        top = high  # narrow down to a cut below the last one wanted
        while top - low > 1e-6 * top and count_above(bands, low) > most + FEW:
            middle = (low * top) ** 0.5 if low > 0 else top / 2
            low, top = (middle, top) if count_above(bands, middle) >= most else (low, middle)
    found = [_within(matrix / scale, *interval, 1.0) for interval in _intervals(bands, low, high, 1.0)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([u for _, u in found], axis=1)
    order = np.argsort(-values, kind="stable")[:most]
    basis, upper = np.linalg.qr(vectors[:, order])
    return values[order] * scale, basis * np.sign(upper.diagonal())
