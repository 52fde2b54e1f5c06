"""The largest eigenvalues of a symmetric matrix and their eigenvectors, by contour integration.

The spectrum is cut into intervals with few eigenvalues each.  For an interval, a
circle is drawn around it in the complex plane.  Solving shifted systems at points
of the circle and adding up the solutions keeps of any vector only what lies in the
interval's eigenvectors.  A small problem in the space left gives them.  How many
there must be is known beforehand from the inertia of the shifted matrix.
"""

from __future__ import annotations

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = mirror @ mirror
        if size:
            inner = a[k + 1 :, k:]
            inner -= np.outer(2 / size * mirror, mirror @ inner)
            inner = a[k:, k + 1 :]
            inner -= np.outer(inner @ mirror, 2 / size * mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each of ``shifts``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count = np.zeros(len(shifts), np.int64)
    pivot = np.ones(len(shifts))
    for value, beside in zip(diagonal, np.r_[0.0, side], strict=True):
        pivot = value - shifts - beside**2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def located(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` largest eigenvalues lie, falling, found by halving intervals."""
    reach = np.abs(diagonal).max() + 2 * np.abs(np.r_[0.0, side]).max()
    low, high, wanted = np.full(k, -reach), np.full(k, reach), np.arange(1, k + 1)
    for _ in range(60):
        middle = (low + high) / 2
        above = count_above(diagonal, side, middle) >= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def in_interval(matrix: np.ndarray, low: float, high: float, expected: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues between ``low`` and ``high``, falling, and their vectors as columns."""
    n, scale = len(matrix), np.abs(matrix).sum(1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi / 2 * (NODES + 1))
    solvers = [np.linalg.inv((middle + t) * np.eye(n) - matrix) for t in turns]
    keep = sum((w / 2 * t * s).real for w, t, s in zip(WEIGHTS, turns, solvers, strict=True))
    space = np.random.default_rng(seed).standard_normal((n, min(n, expected + max(4, expected // 2))))
    best = np.inf
    for _ in range(60):
        basis, _ = np.linalg.qr(keep @ space)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        errors = np.abs(matrix @ space - space * values).max(0) / scale
        # Directions that the filter emptied may mix vectors from outside; their errors stay large.
        inside = np.flatnonzero((values > low) & (values < high) & (errors < 1e-8))[::-1]
        left = errors[inside].max(initial=0)
        if len(inside) == expected and (left < 1e-15 or (left < 1e-12 and left > best / 2)):
            return values[inside], space[:, inside]
        best = left if len(inside) == expected else np.inf
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


def largest(matrix: np.ndarray, k: int, most: int = 8, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors as columns.

    Eigenvalues up to ``least`` of the trace count as zero and are left out.
    Intervals hold ``most`` eigenvalues at most, unless more of them are equal.
    """
    n, trace = len(matrix), float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, side = tridiagonal(matrix / trace)
    places = located(diagonal, side, min(n, k + 2 * most))
    k = min(k, int((places > least).sum()))
    gaps = places - np.r_[places[1:], places[-1] - 1 if len(places) == n else places[-1]]
    vectors, at, above = [], 0, np.inf
    while at < k:
        end = at + int(np.argmax(gaps[at : at + most]))
        if gaps[end] < 1e-10:  # a group of equal ones goes as a whole
            end = at + most + int(np.argmax(np.r_[gaps[at + most :] >= 1e-10, True]))
            if end >= len(places):
                return largest_by_all(matrix, k)
        # The circle stays close to its eigenvalues, so that those outside are far off for its size.
        margin = min(gaps[end] / 2, max(places[at] - places[end], above))
        vectors.append(in_interval(matrix / trace, places[end] - margin, places[at] + min(margin, above), end + 1 - at)[1])
        at, above = end + 1, margin
    # Vectors of neighbouring intervals may lean on each other; one small problem over all of them settles that.
    basis, _ = np.linalg.qr(np.hstack([*vectors, np.zeros((n, 0))]))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:k], (basis @ turned)[:, ::-1][:, :k]


def largest_by_all(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``largest``, with one interval around the whole spectrum."""
    reach = np.abs(matrix).sum(1).max() * 1.01
    values, vectors = in_interval(matrix, -reach / 100, reach, len(matrix))
    return values[:k], vectors[:, :k]
