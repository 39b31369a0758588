"""Eigenvectors of a symmetric matrix by spectral divide and conquer with QDWH polar decompositions.

The polar factor of a shifted matrix has the eigenvalues 1 and -1, so it gives
the projector onto all eigenvectors above the shift. Their subspace and its
complement are split again until single components are left.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # below the smallest singular value, unless that is as good as zero
    for _ in range(20):
        square = low * low
        root = np.cbrt(4 * (1 - square) / (square * square))
        f = np.sqrt(1 + root)
        u = f + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * f))
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))
        step = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        step = (step + step.T) / 2
        change = np.linalg.norm(step - x)
        x, low = step, min(low * (u + v * square) / (1 + w * square), 1.0)
        if change <= 10 * EPS * n and 1 - low < 10 * EPS:
            break
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(0)
    size = np.linalg.norm(a)

    def split(part: np.ndarray) -> np.ndarray:
        n = len(part)
        middle = np.trace(part) / n
        if n == 1 or np.linalg.norm(part - middle * np.eye(n)) <= EPS * size:
            return np.eye(n)
        # The mean lies between the eigenvalues; it moves a little if it happens to be one of them.
        spread = np.linalg.norm(part - middle * np.eye(n)) / np.sqrt(n)
        for k in range(20):
            shift = middle + (k + 1) // 2 * (-1) ** k * spread / 97
            projector = (polar_factor(part - shift * np.eye(n)) + np.eye(n)) / 2
            above = round(float(np.trace(projector)))
            if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-12 * n:
                break
        else:
            raise ArithmeticError("no shift separates the eigenvalues")
        mixed = rng.normal(size=(n, n))
        both = np.hstack([projector @ mixed[:, :above], mixed[:, above:] - projector @ mixed[:, above:]])
        basis, _ = np.linalg.qr(both)
        basis, _ = np.linalg.qr(np.hstack([projector @ basis[:, :above], basis[:, above:]]))
        out = []
        for own in (basis[:, :above], basis[:, above:]):
            inner = own.T @ part @ own
            out.append(own @ split((inner + inner.T) / 2))
        return np.hstack(out)

    if not len(a):
        return np.zeros(0), np.zeros((0, 0))
    vectors = split(a)
    values = ((a @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
