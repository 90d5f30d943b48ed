"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections. The differential quotient
difference algorithm with shifts (dqds) then finds the singular values, each to high
relative accuracy, and a twisted factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-4
"""Eigenvalues nearer to each other than this part of the largest are a cluster,
whose vectors are made orthogonal to one another."""


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V with orthonormal columns, so that
    ``matrix`` is U B V' for some orthogonal U."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector of the reflection that leaves only the first entry of x."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform, and the sum of 1/d over its pivots d. With a shift of 0
    this is the trace of the inverse. Nothing if the shift exceeds an eigenvalue."""
    new_q, new_e, inverse = [], [], 0.0
    d = q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / d if d else np.inf
        pivot = d + off
        ratio = q[k + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = (d * ratio if pivot else q[k + 1]) - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, inverse + (1 / d if d else np.inf)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first.

    A sweep without a shift shows a bound that the smallest eigenvalue can't be
    below; the sweep after it is shifted by that bound. The last entry so falls to
    the smallest eigenvalue, is split off, and the rest goes on.
    """
    out = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (moved + min(q[k], q[k + 1]))), None)
            if cut == len(q) - 2 or len(q) == 1:
                out.append(moved + q.pop())
                e = e[: len(q) - 1] if q else []
                continue
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, inverse = _sweep(q, e, 0.0)
            shift = (1 - 4 * len(q) * EPS) / inverse
            while shift > EPS * moved and shift > 0:
                shifted = _sweep(q, e, shift)
                if shifted:
                    q, e, moved = shifted[0], shifted[1], moved + shift
                    break
                shift /= 2
    return np.sort(out)[::-1]


def _solve_twisted(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray | None = None) -> np.ndarray:
    """The eigenvector of a symmetric tridiagonal matrix for an eigenvalue.

    The matrix less ``value`` is factorised from the top and from the bottom; both
    meet where their pivots show the vector to be large. With ``right``, the system
    is solved for it instead, as a step of inverse iteration.
    """
    n = len(diagonal)
    tiny = EPS * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0)
    shifted = diagonal - value
    down, up = shifted.copy(), shifted.copy()
    for k in range(n - 1):
        down[k] = down[k] if abs(down[k]) > tiny else tiny
        down[k + 1] = shifted[k + 1] - off[k] ** 2 / down[k]
    for k in range(n - 1, 0, -1):
        up[k] = up[k] if abs(up[k]) > tiny else tiny
        up[k - 1] = shifted[k - 1] - off[k - 1] ** 2 / up[k]
    meeting = down + up - shifted
    twist = int(np.argmin(np.abs(meeting)))
    out = np.zeros(n)
    if right is None:
        out[twist] = 1.0
        known = np.zeros(n)
    else:
        known = right.copy()
        for k in range(twist):
            known[k + 1] -= off[k] / down[k] * known[k]
        at_twist, known[twist] = known[twist], right[twist]
        for k in range(n - 1, twist, -1):
            known[k - 1] -= off[k - 1] / up[k] * known[k]
        pivot = meeting[twist] if abs(meeting[twist]) > tiny else tiny
        out[twist] = (known[twist] + at_twist - right[twist]) / pivot
    for k in range(twist - 1, -1, -1):
        out[k] = (known[k] - off[k] * out[k + 1]) / down[k]
    for k in range(twist + 1, n):
        out[k] = (known[k] - off[k - 1] * out[k - 1]) / up[k]
    return out / np.linalg.norm(out)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The right singular vectors of a bidiagonal matrix for the first of its squared
    singular values, in columns."""
    main, off = diagonal**2, diagonal[:-1] * above
    main[1:] += above**2
    noise, columns, first = np.random.default_rng(1), [], 0
    for k, value in enumerate(squares):
        if k and squares[k - 1] - value > CLOSE * squares[0]:
            first = k
        vector = _solve_twisted(main, off, value)
        near = np.array(columns[first:]).reshape(-1, len(main)).T
        if near.size:
            vector = noise.standard_normal(len(main))
            for _ in range(4):
                vector -= near @ (near.T @ vector)
                vector = _solve_twisted(main, off, value, vector)
            for _ in range(2):
                vector -= near @ (near.T @ vector)
            vector /= np.linalg.norm(vector)
        columns.append(vector)
    return np.array(columns).reshape(-1, len(main)).T


def leading_right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, largest first, and the right
    singular vectors of the first ``most`` of them, in columns."""
    diagonal, above, right = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    return squares, right @ right_vectors(diagonal, above, squares[:most])
