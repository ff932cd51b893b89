"""Small dense steps on the reduced sums of a regression: solves and sweeps.

These act on a (P + 1) x (P + 1) matrix of sums, whatever the row count, so
they run wherever that one row of sums is: in a task after the aggregate, or
on the Spark driver when the coefficients feed a later scan.
"""

from __future__ import annotations

import numpy as np


class SingularDesign(ValueError):
    """The design has no rows, a column of zeros or linearly dependent columns."""


# Smallest allowed ratio of eigenvalues of the scaled cross-product matrix.
RANK_TOLERANCE = 1e-10


def unpack_gram(sums: dict, size: int) -> np.ndarray:
    """The symmetric matrix from upper-triangle sums named `s_i_j` of `n` rows; all zeros without rows."""
    g = np.zeros((size, size))
    if not sums["n"]:
        return g
    for i in range(size):
        for j in range(i, size):
            v = sums[f"s_{i}_{j}"]
            v = 0.0 if v is None else float(v)  # no row has both values
            if not np.isfinite(v):
                raise ValueError("a predictor or the response holds NaN or infinite values")
            g[i, j] = g[j, i] = v
    return g


def solve_least_squares(xtx: np.ndarray, xty: np.ndarray, n: int) -> np.ndarray:
    """Coefficients from XᵀX β = Xᵀy, after checking rank on the scaled matrix.

    Scaling every column to unit length first keeps the rank test independent
    of units (distance in thousands against dummies).
    """
    if n is None or n == 0:
        raise SingularDesign("no rows to fit")
    d = np.sqrt(np.diag(xtx))
    if np.any(d == 0):
        raise SingularDesign("a design column is all zeros")
    scaled = xtx / np.outer(d, d)
    eig = np.linalg.eigvalsh(scaled)
    if eig[0] <= RANK_TOLERANCE * eig[-1]:
        raise SingularDesign("design columns are linearly dependent")
    return np.linalg.solve(scaled, xty / d) / d


def coordinate_sweeps(xtx: np.ndarray, xty: np.ndarray, n: int, tol: float, max_sweeps: int):
    """Cyclic coordinate descent on the normal equations (Gauss-Seidel).

    β starts at zero; a sweep updates each coordinate in turn from the newest
    values, β_p = (b_p − Σ_{j≠p} G_pj β_j) / G_pp. Yields `(sweep, β, change)`
    after every sweep, change being the L1 distance moved; stops after the
    first sweep with change <= tol, or after `max_sweeps`.
    """
    if n is None or n == 0:
        raise SingularDesign("no rows to fit")
    diag = np.diag(xtx)
    if np.any(diag == 0):
        raise SingularDesign("a design column is all zeros")
    p = len(xty)
    beta = np.zeros(p)
    g = [list(map(float, row)) for row in xtx]
    b = list(map(float, xty))
    for sweep in range(1, max_sweeps + 1):
        old = beta.copy()
        bl = list(map(float, beta))
        for k in range(p):
            row = g[k]
            acc = b[k]
            for j in range(p):
                if j != k:
                    acc -= row[j] * bl[j]
            bl[k] = acc / row[k]
        beta = np.array(bl)
        change = float(np.abs(beta - old).sum())
        yield sweep, beta, change
        if change <= tol:
            return
