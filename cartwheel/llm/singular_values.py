"""Singular values and right singular vectors of a small square matrix, each to nearly full relative accuracy.

Householder reflections make the matrix bidiagonal. Differential quotient
difference steps with shifts (dqds) then find the squared singular values
without subtracting large numbers, and a twisted factorisation gives each vector.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
_TINY = float(np.finfo(float).tiny)


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of the bidiagonal B, and the orthogonal Q, with matrix = U B Q' for some orthogonal U."""
    b, q = np.array(matrix, float), np.eye(len(matrix))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(len(b)):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < len(b):
            v = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), q


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the new q and e, and the d on the way; a negative d means that the shift was too large."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        ds.append(d)
        total = d + off
        new_q.append(total)
        ratio = q[i + 1] / total if total else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix with no zero on its diagonal, largest first."""
    parts, found = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)], []
    while parts:
        q, e, total = parts.pop()
        while len(q) > 1:
            small = [i for i, off in enumerate(e) if off <= _EPS**2 * (total + q[i + 1])]
            if small:
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], total))
                q, e = q[cut:], e[cut:]
                continue
            # The d of a step without shift bound the smallest value from below.
            ds = _step(q, e, 0.0)[2]
            shift = (1 - 1e-10) / sum(1 / max(d, _TINY) for d in ds)
            made = _step(q, e, shift)
            while min(made[2]) < 0:
                shift = shift / 2 if shift > _EPS * total else 0.0
                made = _step(q, e, shift)
            q, e, total = made[0], made[1], total + shift
        found.append(total + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and what remains where they meet at each place."""
    n = len(diagonal)
    d, ratio = diagonal**2, upper / diagonal[:-1]
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i] or _EPS * d[i]
        down[i] = d[i] * ratio[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + p[i + 1] or _EPS * d[i]
        up[i] = ratio[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    return down, up, s + p + value


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for the given eigenvalues, one a column, all orthogonal."""
    n = len(diagonal)
    vectors = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        down, up, rest = _twisted(diagonal, upper, value)
        best = 0.0
        # Nearly equal values give nearly equal vectors at one twist, but different ones at others.
        for twist in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            own = z - vectors[:, :j] @ (vectors[:, :j].T @ z)
            size = np.linalg.norm(own)
            if size > best:
                best = size
                own /= size
                own -= vectors[:, :j] @ (vectors[:, :j].T @ own)
                vectors[:, j] = own / np.linalg.norm(own)
            if best > 0.1:
                break
    return vectors


def principal_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, largest first, and the right singular vectors of the first `most`.

    Vectors are columns. Values that rounding can't tell from 0 have none.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.zeros((len(matrix), 0))
    diagonal, upper, q = bidiagonalised(matrix / scale)
    least = _EPS * np.abs(np.concatenate((diagonal, upper))).max()
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    # The matrix falls apart where the upper diagonal vanishes. Vectors of different parts are orthogonal.
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= _EPS * np.minimum(np.abs(diagonal[:-1]), np.abs(diagonal[1:]))) + 1), len(diagonal)]
    parts = [(slice(a, b), squared_singular_values(diagonal[a:b], upper[a : b - 1])) for a, b in zip(cuts[:-1], cuts[1:])]
    values = np.sort(np.concatenate([found for _, found in parts]))[::-1]
    floor = max(values[min(most, len(values)) - 1], (len(values) * _EPS) ** 2 * values[0])
    axes, owners = [], []
    for place, found in parts:
        chosen = found[found >= floor]
        padded = np.zeros((len(diagonal), len(chosen)))
        padded[place] = right_vectors(diagonal[place], upper[place.start : place.stop - 1], chosen)
        axes.append(padded)
        owners.append(chosen)
    order = np.argsort(-np.concatenate(owners), kind="stable")[:most]
    return values * scale**2, q @ np.concatenate(axes, axis=1)[:, order]
