"""The largest eigenpairs of a symmetric matrix by contour integration.

The part of a space that belongs to the eigenvalues inside a circle is an integral of shifted solves around
it. A few points on the circle suffice to filter a block of random vectors; repeated, this leaves the wanted
part alone. The signs of pivots tell beforehand how many eigenvalues an interval holds, so that a missing
one is noticed.
"""

from __future__ import annotations

import numpy as np

#: Points on the upper half of the circle around an interval.
NODES = 8
#: Eigenvalues sought in one interval at most, unless they lie too close together to part them.
PER_INTERVAL = 8
MAX_ROUNDS = 40
#: Eigenvalues below this share of the largest one, for each dimension, are rounding noise.
NOISE = 4 * np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the same eigenvalues, made by reflections."""
    rest = matrix.copy()
    for step in range(len(rest) - 2):
        mirror = rest[step + 1 :, step].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest[step + 1 :] -= 2 * np.outer(mirror, mirror @ rest[step + 1 :])
            rest[:, step + 1 :] -= 2 * np.outer(rest[:, step + 1 :] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy()


class Inertia:
    """Counts eigenvalues above a bound: as many as the shifted matrix has positive pivots."""

    def __init__(self, matrix: np.ndarray):
        main, side = tridiagonal(matrix)
        self.main, self.squares = main.tolist(), [0.0, *(side**2).tolist()]
        self.tiny = float(np.abs(matrix).max()) * np.finfo(float).eps ** 2 or 1.0

    def above(self, bound: float) -> int:
        count, pivot = 0, 1.0
        for entry, square in zip(self.main, self.squares):
            pivot = entry - bound - square / pivot
            pivot = pivot if abs(pivot) > self.tiny else -self.tiny
            count += pivot > 0
        return count

    def parting(self, outside: float, inside: float, count: int) -> float:
        """A bound with `count` eigenvalues above it, like `outside`, but half-way to the next eigenvalue in
        the direction of `inside`: far from those on either side."""
        near, far = outside, inside
        while abs(far - near) > 0.1 * abs(near - outside) and abs(far - near) > 1e-13 * abs(inside):
            middle = (near + far) / 2
            near, far = (middle, far) if self.above(middle) == count else (near, middle)
        return (outside + near) / 2


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that together hold at least the `wanted` largest eigenvalues above the noise, each with the number
    of eigenvalues in it. Their ends keep a distance from all eigenvalues where there is room."""
    if not matrix.any():
        return []
    inertia = Inertia(matrix)
    top = float(np.abs(matrix).sum(1).max()) * 1.01
    floor = top * NOISE * len(matrix)
    total = inertia.above(floor)
    wanted = min(wanted, total)
    found: list[tuple[float, float, int]] = []
    waiting = [(floor, top, 0, total)]
    while waiting:  # the upper half is always looked at first
        low, high, above, down_to = waiting.pop()
        if above == down_to or above >= wanted:
            continue
        if (down_to - above <= PER_INTERVAL and down_to <= wanted + PER_INTERVAL) or high - low <= 1e-10 * top:
            found.append((inertia.parting(low, high, down_to), inertia.parting(high, low, above), down_to - above))
            continue
        middle = (low + high) / 2
        between = inertia.above(middle)
        waiting += [(low, middle, between, down_to), (middle, high, above, between)]
    return found


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues from `low` to `high` and their unit vectors, as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (1 - points) / 2)
    block = np.random.default_rng(11).standard_normal((size, min(size, count + count // 2 + 4)))
    best = None
    for _ in range(MAX_ROUNDS):
        filtered = np.zeros_like(block)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, block.astype(complex))
            filtered += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(filtered)[0]
        basis = np.linalg.qr(basis)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        inside = np.flatnonzero((values > low) & (values <= high))
        # Vectors that the filter has nearly removed can have values inside by chance; they fit badly.
        inside = np.sort(inside[np.argsort(errors[inside], kind="stable")[:count]])
        if len(inside) == count:
            worst = errors[inside].max()
            if best is not None and worst >= best[0] / 2 and best[0] <= 1e-11 * scale:
                break
            if best is None or worst < best[0]:
                best = worst, values[inside], block[:, inside]
    if best is None or best[0] > 1e-9 * scale:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")
    return best[1], best[2]


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `wanted` largest eigenvalues above the rounding noise in falling order, and their unit vectors as
    columns. The largest entry of each vector is positive."""
    parts = [eigenpairs_between(matrix, *interval) for interval in intervals(matrix, wanted)]
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts], 1)
    order = np.argsort(-values, kind="stable")[:wanted]
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(values))] < 0, -1, 1)
