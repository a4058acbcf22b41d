"""Whiten vectors: turn them to their principal components, each with a variance of 1.

Entries are rounded down to steps, so that vectors which are all but equal count
once and all sums are exact, however Spark deals the rows. Spark adds up the
covariance. Its components come from spectral divide and conquer: the orthogonal
polar factor of the covariance, shifted by a value amid its eigenvalues, is 1 on
the components above that value and -1 on those below. That splits the space in
two, and each half is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.runtime import materialize

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps (QDWH).

    ``low`` bounds the singular values from below; seven steps take it from the
    rounding error to 1.
    """
    x, low = a / np.linalg.norm(a), EPS / 4
    for _ in range(7):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1)**2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(len(a))]))[0]
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
    return x


def _halves(a: np.ndarray, noise: float) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first k columns span the components above a shift, and k.

    The mean eigenvalue has some on both sides. Should it be one itself, shifts next to it follow.
    """
    n, best = len(a), None
    mean, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / np.sqrt(n)
    draw = np.random.default_rng(11)
    for step in (0, 0.01, -0.01, 0.1, -0.1, 0.3, -0.3):
        above = (np.eye(n) + polar_factor(a - (mean + step * spread) * np.eye(n))) / 2
        k, mixed = int(round(np.trace(above))), draw.standard_normal((n, n))
        if 0 < k < n:
            basis = np.linalg.qr(np.hstack([above @ mixed[:, :k], mixed[:, k:] - above @ mixed[:, k:]]))[0]
            rest = np.linalg.norm(basis[:, :k].T @ a @ basis[:, k:])
            if best is None or rest < best[0]:
                best = rest, basis, k
            if rest <= noise:
                break
    return best[1:]


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    noise = 8 * len(a) * EPS * np.linalg.norm(a)

    def split(part: np.ndarray) -> np.ndarray:
        if len(part) < 2 or np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= noise:
            return np.eye(len(part))
        basis, k = _halves(part, noise)
        halves = [b @ split(b.T @ part @ b) for b in (basis[:, :k], basis[:, k:])]
        return np.hstack(halves)

    vectors = split(a)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitens vectors of ``size`` entries: how many distinct ones there are, their sums, and their components."""

    size: int
    steps: float
    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    def explained(self) -> list[float]:
        """Each component's part of the whole variance."""
        return (self.variances / max(self.variances.sum(), EPS)).tolist()

    def __call__(self, x: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` components of rows of steps; 0 for those in which the vectors don't differ."""
        varied = self.variances[:k] > 8 * self.size * EPS * self.variances.sum()
        scale = np.where(varied, 1 / np.sqrt(np.where(varied, self.variances[:k], 1)), 0)
        return (x - self.sums / max(self.n, 1)) @ self.axes[:, :k] * scale


def in_steps(rows: DataFrame, vector: str, steps: float, *more: str) -> DataFrame:
    """(x, ...) for the rows whose vector is neither null nor holds null or non-finite entries; x has whole steps."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return rows.filter(finite).select(F.transform(vector, lambda c: F.floor(c.cast("double") * steps)).alias("x"), *more)


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy().reshape(-1, size)


def _products(points: DataFrame, size: int, centred, width: int) -> np.ndarray:
    """The sum of all products of two entries of ``centred(x)``; the driver holds width x width numbers."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _matrices(batches, size):
            y = centred(x)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["place", "value"])

    sums = points.mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy().reshape(width, width) if width else np.zeros((0, 0))


def fit_whitening(rows: DataFrame, vector: str = "embedding", steps: float = 256,
                  check: int = 4) -> tuple[Whitening | None, float]:
    """The whitening of all distinct vectors of ``rows``, and how far it misses.

    The error is the largest entry by which the covariance of the first
    ``check`` whitened components, measured on the vectors, differs from 1 on
    the diagonal and 0 elsewhere; components without variance don't count.
    Vectors of the most frequent length take part (of several, the shortest).
    Without any, there is no whitening.
    """
    points = materialize(in_steps(rows, vector, steps).filter(F.size("x") > 0).distinct())
    sizes = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None, 0.0
    size, n = sizes
    points = points.filter(F.size("x") == size)
    sums = points.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toPandas()
    sums = sums["sum"].to_numpy(np.int64)
    # Whole numbers next to the mean keep the products exact; what they miss of the mean is below 1.
    middle = np.rint(sums / n)
    left = sums / n - middle
    covariance = _products(points, size, lambda x: x - middle, size) / n - np.outer(left, left)
    model = Whitening(size, steps, n, sums, *components(covariance))
    k = min(check, size)
    spread = _products(points, size, lambda x: model(x, k), k) / n
    varied = np.diag(spread) > 0.5
    return model, float(np.abs(spread - np.diag(varied)).max())


def whiten(rows: DataFrame, model: Whitening | None, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) for every row with a usable vector; ``whitened`` has its first ``k`` components.

    deviation is the squared distance to the mean, in steps and times n squared,
    which makes it a whole number; null if that is too large for a long.
    """
    ddl = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return rows.sparkSession.createDataFrame([], ddl)
    width = min(k, model.size)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, model.size):
            rough = np.square(x * float(model.n) - model.sums).sum(1)
            exact = np.square(x * model.n - model.sums).sum(1)
            white = pa.array(model(x, width).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(exact, pa.int64(), mask=rough > 9e18),
                 pa.ListArray.from_arrays(np.arange(0, len(x) * width + 1, width, np.int32), white)],
                ["vec_id", "deviation", "whitened"])

    points = in_steps(rows, vector, model.steps, F.col(vec_id).cast("long").alias("vec_id"))
    return points.filter(F.size("x") == model.size).mapInArrow(turn, ddl)
