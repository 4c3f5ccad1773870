"""Largest eigenpairs of a symmetric matrix that is known by its products only.

The Jacobi-Davidson method keeps a small search space and takes the best
eigenvector estimates from it (Rayleigh-Ritz).  For each estimate that is not
yet exact, a few MINRES steps solve the correction equation, whose matrix
leaves out the vectors found so far, and the solutions widen the space.  The
equations are solved side by side, so each step costs one product with a
block of vectors however many are open.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
_EPS = np.finfo(float).eps


def largest_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 5, most_rounds: int = 200,
                       tolerance: float = 64 * _EPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the positive semi-definite matrix with a block of
    column vectors.  A pair is exact, and locked, once its residual is at most
    ``tolerance`` times the largest eigenvalue, or once rounding in the products
    keeps the residuals from falling any further.
    """
    count = min(count, size)
    most = min(size, max(8 * count, 20))
    rng = np.random.default_rng(1)
    space = np.linalg.qr(rng.standard_normal((size, min(size, 2 * count))))[0]
    image = product(space)
    least, stalled = np.inf, 0
    for _ in range(most_rounds):
        values, inside = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        inside = inside[:, ::-1]
        values, vectors = values[::-1][:count], space @ inside[:, :count]
        residuals = image @ inside[:, :count] - vectors * values
        errors = np.linalg.norm(residuals, axis=0)
        open_pairs = errors > tolerance * max(values[0], 0.0)
        least, stalled = (errors.max(), 0) if errors.max() < least / 2 else (least, stalled + 1)
        if stalled >= 5 and least <= 1e-12 * values[0]:
            return values, vectors
        # A search space that is the whole space gives every pair at once.
        if not open_pairs.any() or space.shape[1] == size:
            return values, vectors
        if space.shape[1] + open_pairs.sum() > most and most < size:
            keep = inside[:, : 2 * count]
            space, image = space @ keep, image @ keep
        steps = _corrections(product, vectors, values[open_pairs], residuals[:, open_pairs], inner_steps)
        fresh = _outside(space, steps)
        if not fresh.shape[1]:
            fresh = _outside(space, rng.standard_normal((size, 1)))
        space, image = np.hstack([space, fresh]), np.hstack([image, product(fresh)])
    raise ArithmeticError(f"no {count} exact eigenpairs after {most_rounds} rounds")


def _outside(space: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Orthonormal columns that ``steps`` add to the orthonormal ``space``."""
    found = np.empty((len(space), 0))
    for step in steps.T[:, :, None]:
        whole = np.hstack([space, found])
        if whole.shape[1] == len(space):
            break
        length = np.linalg.norm(step)
        for _ in range(3):
            step = step - whole @ (whole.T @ step)
            rest = np.linalg.norm(step)
            if rest <= 1e-10 * length or not rest:
                break
            step, length = step / rest, 1.0
        else:
            found = np.hstack([found, step])
    return found


def _corrections(product: Product, known: np.ndarray, shifts: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Columns ``t`` outside ``known`` with ``(A - shift) t`` close to minus their residual, by MINRES."""
    def project(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x == 0, 1.0, x)

    right = project(-residuals)
    beta = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / safe(beta)
    solution, direction, older = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, size = beta.copy(), np.zeros_like(beta)
    cos, sin, cos_older, sin_older = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        # Lanczos: the next basis vector and the new column of the tridiagonal matrix.
        ahead = project(product(now) - now * shifts) - before * size
        diagonal = (now * ahead).sum(axis=0)
        ahead = ahead - now * diagonal
        below = np.linalg.norm(ahead, axis=0)
        # Two earlier rotations act on the column, a new one removes the entry below the diagonal.
        far = sin_older * size
        near = cos_older * size
        upper = cos * near + sin * diagonal
        pivot = -sin * near + cos * diagonal
        length = safe(np.hypot(pivot, below))
        cos_older, sin_older, cos, sin = cos, sin, pivot / length, below / length
        direction, older = (now - direction * upper - older * far) / length, direction
        solution += direction * (cos * rest)
        rest = -sin * rest
        before, now, size = now, ahead / safe(below), below
    return solution
