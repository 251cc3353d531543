"""Whitening of embeddings: leading principal components by the Jacobi-Davidson method.

The covariance is never formed.  It is only multiplied by a few vectors at a
time, in one pass over the centred data.  A subspace holds approximate components;
each round corrects those that are not yet exact, by solving a projected equation
with a few steps of MINRES, and adds the corrections to the subspace.  A component
whose residual has reached double precision is locked: it stays in the subspace
and is corrected no more.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.whole_vectors import stacked, total, whole_vectors
from tenderclock.session import written as saved

Product = Callable[[np.ndarray], np.ndarray]


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, and zero where ``b`` is zero."""
    return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)


def corrections(product: Product, values: np.ndarray, found: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``P (V - value) P t = right`` for each column by MINRES; ``P`` removes the directions ``found``.

    All columns advance together, so a step is one product with V.
    """
    def project(t: np.ndarray) -> np.ndarray:
        return t - found @ (found.T @ t)

    size = np.linalg.norm(right, axis=0)
    v, v_old, rest = _ratio(right, size), np.zeros_like(right), size
    w, w_old, out = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        moved = project(product(v) - v * values)
        along = (v * moved).sum(axis=0)
        moved -= along * v + size * v_old
        new = np.linalg.norm(moved, axis=0)
        here = cos * along - cos_old * sin * size
        length = np.hypot(here, new)
        step = _ratio(v - sin_old * size * w_old - (sin * along + cos_old * cos * size) * w, length)
        cos, cos_old, sin, sin_old = _ratio(here, length), cos, _ratio(new, length), sin
        out += cos * rest * step
        rest = -sin * rest
        w, w_old, v, v_old, size = step, w, project(_ratio(moved, new)), v, new
    return out


def leading_components(product: Product, dims: int, count: int, steps: int = 4, tolerance: float = 1e-13,
                       most_rounds: int = 200, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    ``product`` multiplies the matrix by some columns.  Residuals end below ``tolerance`` times
    the largest eigenvalue, or at rounding error once the subspace is the whole space.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, min(count, dims))))[0]
    moved = product(basis)
    for _ in range(most_rounds):
        inner = basis.T @ moved
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        ritz = basis @ mix[:, :count]
        residual = moved @ mix[:, :count] - ritz * values[:count]
        unlocked = np.linalg.norm(residual, axis=0) > tolerance * max(values[0], 0)
        if not unlocked.any() or basis.shape[1] == dims:
            return values[:count], ritz
        if basis.shape[1] + count > max(4 * count, 48):  # start anew from the best half
            basis, moved = basis @ mix[:, :2 * count], moved @ mix[:, :2 * count]
        right = residual[:, unlocked] - ritz @ (ritz.T @ residual[:, unlocked])
        new = corrections(product, values[:count][unlocked], ritz, -right, steps)
        new = _ratio(new, np.linalg.norm(new, axis=0))
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        directions, size, _ = np.linalg.svd(new, full_matrices=False)
        new = directions[:, size > 1e-8][:, :dims - basis.shape[1]]
        if not new.shape[1]:
            return values[:count], ritz
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, moved = np.hstack([basis, new]), np.hstack([moved, product(new)])
    raise ArithmeticError("the components did not converge")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    Parts become whole numbers ``x = floor(scale * part) + offset``.  The model is fitted on each distinct
    x once: ``n`` of them with the sums S.  ``deviation`` is the exact sum of ``(n * x - S) ** 2``;
    ``whitened`` is ``x - S / n`` along the component over its standard deviation; ``explained`` is
    the component's share of the whole variance; ``identity_error`` is the largest difference between the
    whitened covariance and the identity.

    Components are numbered from 1 by falling variance; those without any variance are left
    out, so a table with fewer than two distinct vectors gives no rows.  Vectors that are null,
    empty, of another length than most or hold null or non-finite parts get no rows.
    """
    rows, dims = whole_vectors(vectors, scale, offset, id_col, vector_col)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = total(fit, lambda x: x.sum(axis=0)) if n else np.zeros(dims, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return total(fit, lambda x: (y := centred(x)).T @ (y @ columns)) / n

    variance = total(fit, lambda x: np.square(centred(x)).sum()) / n if n else 0.0
    values, axes = np.empty(0), np.empty((dims, 0))
    if variance:
        values, axes = leading_components(product, dims, min(components, dims))
        real = values > values[0] * 1e-12
        values, axes = values[real], axes[:, real]
    to_white = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        def moments(x: np.ndarray) -> np.ndarray:
            white = centred(x) @ to_white
            return np.vstack([white.T @ white, white.sum(axis=0)])
        found = total(fit, moments) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())

    @F.pandas_udf("whitened array<double>, deviation decimal(38,0)")
    def project(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"whitened": [], "deviation": []})
        x = stacked(vectors)
        apart = n * x - sums
        exact = apart if np.square(apart.astype(float)).sum(axis=1).max() < 2.0 ** 62 else apart.astype(object)
        return pd.DataFrame({"whitened": list(centred(x) @ to_white),
                             "deviation": [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]})

    shares = F.array(*[F.lit(float(v / variance)) for v in values]) if len(values) else F.array().cast("array<double>")
    white = rows.select("id", project("x").alias("p")).select(
        "id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return white.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
