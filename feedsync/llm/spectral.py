"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix minus a shift has an eigenvalue of 1 for every
eigenvalue above the shift and of -1 for every one below. So half its sum with
the identity projects on the part above, and the matrix falls into two smaller
ones, which are split in the same way until each is a single component.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by the dynamically weighted Halley iteration on QR factors (QDWH).

    The weights follow from a lower bound of the singular values, which starts
    at rounding error, so that about six steps always do.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPS
    for _ in range(20):
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        low = min(low * (a + b * low ** 2) / (1 + c * low ** 2), 1.0)
        moved = np.linalg.norm(following - x)
        x = following
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    values, vectors = [], []
    # Parts still to split, the one with the largest eigenvalues last.
    parts = [np.eye(len(matrix))]
    scale = np.linalg.norm(matrix)
    while parts and len(values) < count:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        middle = np.trace(inner) / max(len(inner), 1)
        if len(inner) <= 1 or np.linalg.norm(inner - middle * np.eye(len(inner))) <= 4 * EPS * scale * len(matrix):
            # One component, or several with the same eigenvalue: any basis will do.
            values += [middle] * basis.shape[1]
            vectors += list(basis.T)
            continue
        upper, lower = _split(inner, middle)
        parts += [basis @ lower, basis @ upper]
    order = np.argsort(values, kind="stable")[::-1][:count]
    return np.array(values)[order], np.array(vectors).reshape(len(values), len(matrix))[order].T


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the parts above and below the shift, the mean eigenvalue, or near it if an eigenvalue is too close to tell."""
    size = len(matrix)
    spread = np.linalg.norm(matrix - shift * np.eye(size))
    start = np.random.default_rng(0).standard_normal((size, size))
    best = None
    for offset in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        projector = (polar_factor(matrix - (shift + offset * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < size:
            continue
        basis = start[:, :rank]
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        # What the split leaves between the two parts is its error.
        error = np.linalg.norm(basis[:, rank:].T @ matrix @ basis[:, :rank])
        if best is None or error < best[0]:
            best = error, basis[:, :rank], basis[:, rank:]
        if error <= 10 * EPS * size * (spread + abs(shift)):
            break
    return best[1], best[2]
