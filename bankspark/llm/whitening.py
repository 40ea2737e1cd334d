"""Whitening of vectors: their leading principal components, each scaled to variance one.

The covariance matrix is never formed. A Jacobi-Davidson search needs only its
products with a few vectors, and each product is one pass of all tasks over the
stored, centred rows. The search keeps a subspace: Rayleigh-Ritz gives the best
eigenvectors in it, those with a vanishing residual are locked, and for each of the
others MINRES solves the projected correction equation whose solution widens the
subspace. The driver holds vectors of the subspace, whose size does not depend on
the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Product = Callable[[np.ndarray], np.ndarray]
#: Largest residual of an eigenvector, relative to the largest eigenvalue.
RESIDUAL = 1e-13


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        found, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = found[:, sizes > 1e-10 * max(1.0, sizes[0])] if len(sizes) else new
    return new


def minres(product: Product, right: np.ndarray, steps: int, reduction: float = 0.1) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced by the same products."""
    size = np.linalg.norm(right, axis=0)
    goal, beta, eta = reduction * size, np.zeros_like(size), size.copy()
    v_old, v = np.zeros_like(right), right / np.where(size > 0, size, 1)
    w_old, w, x = (np.zeros_like(right) for _ in range(3))
    c_old, c, s_old, s = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        p = product(v)
        alpha = np.sum(v * p, axis=0)
        p -= alpha * v + beta * v_old
        after = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        rho = np.hypot(delta, after)
        rho = np.where(rho > 0, rho, 1)
        w_old, w = w, (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / rho
        c_old, s_old, c, s = c, s, delta / rho, after / rho
        x += c * eta * w
        eta = -s * eta
        v_old, v, beta = v, p / np.where(after > 0, after, 1), after
        if np.all(np.abs(eta) <= goal):
            break
    return x


def leading_eigenvectors(product: Product, dimensions: int, wanted: int, steps: int = 4,
                         rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric, non-negative operator."""
    wanted = min(wanted, dimensions)
    widest = min(dimensions, 4 * wanted + 16)
    random = np.random.default_rng(0)
    basis = _orthonormal(random.standard_normal((dimensions, min(dimensions, wanted + 8))), np.zeros((dimensions, 0)))
    images = product(basis)
    for _ in range(rounds):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, images @ turn
        residuals = images[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > RESIDUAL * max(values[0], 0)
        if not open_.any():
            return values[:wanted], vectors[:, :wanted]
        if vectors.shape[1] == dimensions:
            # The subspace is the whole space: only the rounding of earlier products is left.
            basis, images = vectors, product(vectors)
            continue
        if vectors.shape[1] + open_.sum() > widest:
            vectors, images = vectors[:, :wanted + 8], images[:, :wanted + 8]
        # Locked vectors take no part in corrections; nor does the vector that is corrected.
        locked, own, shift = vectors[:, :wanted][:, ~open_], vectors[:, :wanted][:, open_], values[:wanted][open_]

        def outside(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - own * np.sum(own * x, axis=0)

        corrections = minres(lambda x: outside(product(x) - shift * x), -outside(residuals[:, open_]), steps)
        new = _orthonormal(np.hstack([corrections, residuals[:, open_]]), vectors)[:, :dimensions - vectors.shape[1]]
        basis, images = np.hstack([vectors, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no convergence after {rounds} rounds")


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    """A batch of vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


@dataclass
class Whitening:
    """What was learned from ``n`` integer vectors with the given sums.

    ``components`` holds one unit vector per column, ``variances`` their
    variances. ``identity_error`` is the largest difference between the whitened
    rows' covariance and the identity matrix.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        return _centring(self.n, self.sums)

    def transform(self, vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """(id, deviation, whitened) of every row.

        ``deviation`` is the sum over dimensions of (n * x - sum)^2, exact, or null where
        it exceeds a long. ``whitened`` has one value per component.
        """
        n, sums, centred = self.n, np.array(self.sums, np.int64), self.centred()
        scaled = self.components / np.sqrt(self.variances)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _rows(batch.column(1), len(sums))
                apart = n * x - sums
                fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                deviation = pa.array(np.square(apart).sum(axis=1), mask=~fits)
                z = centred(x) @ scaled
                ends = np.arange(len(z) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), deviation, pa.ListArray.from_arrays(ends, z.ravel())],
                    [id_col, "deviation", "whitened"])

        kind = vectors.schema[id_col].dataType.simpleString()
        return vectors.select(id_col, vector_col).mapInArrow(
            project, f"{id_col} {kind}, deviation long, whitened array<double>")


def _centring(n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean in two steps, the whole part exactly, so that a large mean costs no digits."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - rest


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 32) -> Whitening | None:
    """Learn a whitening from all rows of ``vectors``, arrays of whole numbers without nulls.

    ``vectors`` should be a stored table, as it is read once per product. All rows
    must have the same length. Directions in which the rows do not vary cannot be
    whitened and are left out. None without rows or without variance.
    """
    dims = F.posexplode(vector_col).alias("dim", "x")
    totals = sorted(vectors.select(dims).groupBy("dim").agg(F.count("*"), F.sum("x")).collect())
    if not totals:
        return None
    n, sums = totals[0][1], [t[2] for t in totals]
    if any(t[1] != n for t in totals):
        raise ValueError("vectors differ in length")
    d, centred = len(sums), _centring(n, sums)

    def summed(scan: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum over all rows of what ``scan`` gives for a batch."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                if batch.num_rows:
                    total += scan(centred(_rows(batch.column(0), d))).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

        sums = vectors.select(vector_col).mapInArrow(partial, "place long, value double").groupBy("place").sum("value")
        return np.array([value for _, value in sorted(sums.collect())])

    def product(q: np.ndarray) -> np.ndarray:
        return summed(lambda x: x.T @ (x @ q), q.size).reshape(q.shape) / n

    trace = summed(lambda x: np.square(x).sum(axis=0), d).sum() / n
    if not trace:
        return None
    variances, found = leading_eigenvectors(product, d, components)
    varied = variances > 1e-12 * trace
    variances, found = variances[varied], found[:, varied]
    scaled = found / np.sqrt(variances)
    covariance = scaled.T @ product(scaled)
    return Whitening(n, sums, found, variances, float(trace), float(np.abs(covariance - np.eye(len(variances))).max()))
