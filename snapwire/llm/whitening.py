"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

Each task keeps the mean and the spectrum of the vectors it has seen; a new vector, less the mean,
is a rank-one update of both, solved through the secular equation.  A block of vectors is turned
first into as many as there are dimensions, which have the same covariance.  The spectra of tasks
are merged in a tree: one's components, and the difference of the means, are rank-one updates of
the other.  A last pass over the vectors refines the result in the space of the components
(Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import materialize, read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# so many partial results are merged by one task
MERGED = 32
ROWS = 4096
# entries up to here keep their place on the grid within 64 bits
LARGEST = 2.0**52
_EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + rho * sum(z2 / (d - x))``, one above each of the ascending ``d``.

    Each is given as the index of the nearest ``d`` and the distance from it, which keeps
    differences between roots and ``d`` exact to rounding.
    """
    n = len(d)
    upper = np.append(d[1:], d[-1] + rho * z2.sum())
    gap = upper - d
    middle = 1 + rho * (z2 / (d - (d + gap / 2)[:, None])).sum(axis=1)
    near = np.arange(n) + ((middle < 0) & (np.arange(n) < n - 1))
    poles = d - d[near][:, None]
    # the root lies between these distances from its nearest pole
    low = np.where(near > np.arange(n), -gap / 2, np.where(middle < 0, gap / 2, 0.0))
    high = np.where(near > np.arange(n), 0.0, np.where(middle < 0, gap, gap / 2))
    # the poles around each root, and the sides of the equation that they stand for
    a, b = np.diagonal(poles), np.append(np.diagonal(poles, 1), np.inf)
    left, last = np.tril(np.ones((n, n))), np.arange(n) == n - 1
    far = np.where(last, 0.0, b)
    x = (low + high) / 2
    for _ in range(60):
        away = poles - x[:, None]
        parts = rho * z2 / away
        f = 1 + parts.sum(axis=1)
        open_ = np.abs(f) > 4 * n * _EPS * (1 + np.abs(parts).sum(axis=1))
        if not open_.any():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slopes = parts / away
        s = (slopes * left).sum(axis=1)
        t = slopes.sum(axis=1) - s
        # c + s / (a - y) + t / (b - y), with the value and slopes of both sides at x
        wide = np.where(last, 0.0, b - x)
        c = f - s * (a - x) - t * wide
        s, t = s * (a - x) ** 2, t * wide**2
        p = np.where(last, 0.0, c)
        q = np.where(last, -c, -(c * (a + far) + s + t))
        r = np.where(last, c * a + s, (c * a + s) * far + t * a)
        with np.errstate(all="ignore"):
            h = -(q + np.copysign(np.sqrt(np.maximum(q * q - 4 * p * r, 0)), q)) / 2
            first, second = h / p, r / h
        y = np.where((first > low) & (first < high), first, second)
        y = np.where((y > low) & (y < high), y, (low + high) / 2)
        stuck = (y == x) | (low >= high)
        x = np.where(open_, y, x)
        if (stuck | ~open_).all():
            break
    return near, x


class Spectrum:
    """The number, mean, and covariance of vectors; the last (times their number) as eigenvalues and eigenvectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def update(self, v: np.ndarray, rho: float) -> None:
        """Add ``rho * v v'`` to the covariance."""
        z = v @ self.vectors
        total = rho * (z @ z)
        if not total > 0:
            return
        tolerance = 8 * _EPS * max(self.values[-1], total)
        # deflation: components of equal eigenvalues turn so that only one of them has a part in v
        apart = np.flatnonzero(np.diff(self.values) > tolerance) + 1
        for begin, end in zip(np.append(0, apart), np.append(apart, len(z))) if len(apart) < len(z) - 1 else ():
            length = np.linalg.norm(z[begin:end])
            if end - begin > 1 and length > 0:
                u = z[begin:end].copy()
                u[-1] += np.copysign(length, u[-1])
                part = self.vectors[:, begin:end]
                part -= np.outer(part @ u, 2 / (u @ u) * u)
                z[begin:end - 1], z[end - 1] = 0, -np.copysign(length, z[end - 1])
        # and components without a part in v stay as they are
        open_ = np.flatnonzero(rho * np.abs(z) * np.sqrt(total / rho) > tolerance)
        if not len(open_):
            return
        d, z = self.values[open_], z[open_]
        near, x = secular_roots(d, z * z, rho)
        away = (d - d[near][:, None]) - x[:, None]
        # the update that has exactly these roots: its eigenvectors are orthogonal
        gaps = d - d[:, None]
        np.fill_diagonal(gaps, 1.0)
        exact = -np.diagonal(away) * np.prod(np.where(np.eye(len(d), dtype=bool), 1.0, away / gaps), axis=0) / rho
        vectors = np.copysign(np.sqrt(np.abs(exact)), z) / away
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        self.values[open_] = d[near] + x
        self.vectors[:, open_] = self.vectors[:, open_] @ vectors.T
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _move(self, n: int, mean: np.ndarray) -> None:
        """The part of the covariance that ``n`` further vectors have by their mean."""
        away = mean - self.mean
        self.update(away, self.n * n / (self.n + n))
        self.n += n
        self.mean = self.mean + away * (n / self.n)

    def add(self, rows: np.ndarray) -> None:
        """Take in a block of vectors."""
        mean = rows.mean(axis=0)
        for row in np.linalg.qr(rows - mean, mode="r"):
            self.update(row, 1.0)
        self._move(len(rows), mean)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            self.update(vector, value)
        self._move(other.n, other.mean)


def on_grid(embeddings: pa.Array, size: int) -> np.ndarray:
    """The entries of Arrow vectors as whole numbers on a grid of 1/1024."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, size) + SHIFT


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            yield on_grid(batch.column("embedding").slice(begin, ROWS), size)


def _merged(vectors: DataFrame, part: Callable, merge: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Merge the tasks' partial results in a tree.

    ``part`` makes a task's result, a pair of an integer and a float array, from its batches;
    ``merge`` makes one out of two.
    """
    schema = "task long, whole array<long>, real array<double>"

    def row(task: int, whole: np.ndarray, real: np.ndarray) -> list[pa.Array]:
        return [pa.array([task], pa.int64()), pa.array([whole], pa.list_(pa.int64())), pa.array([real], pa.list_(pa.float64()))]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays(row(0, *found), ["task", "whole", "real"])

    def join(rows: pa.Table) -> pa.Table:
        pairs = zip(*(map(np.array, rows.column(name).to_pylist()) for name in ("whole", "real")))
        return pa.Table.from_arrays(row(rows.column("task")[0].as_py(), *reduce(merge, pairs)), ["task", "whole", "real"])

    parts = materialize(vectors.select("embedding").mapInArrow(first, schema).withColumn("task", F.spark_partition_id().cast("long")), "parts")
    while parts.count() > 1:
        parts = materialize(parts.withColumn("task", F.expr(f"task div {MERGED}")).groupBy("task").applyInArrow(join, schema), "merged")
    whole, real = parts.select("whole", "real").first()
    return np.array(whole), np.array(real)


def fit_spectrum(vectors: DataFrame, size: int) -> tuple[np.ndarray, Spectrum]:
    """The number of vectors and their sums by dimension, exact, in one array; and their spectrum."""

    def part(batches: Iterator[pa.RecordBatch]):
        sums, spectrum = np.zeros(size + 1, np.int64), Spectrum.empty(size)
        for x in _blocks(batches, size):
            sums += [len(x), *x.sum(axis=0)]
            spectrum.add(x.astype(float))
        return (sums, pack(spectrum)) if spectrum.n else None

    def pack(spectrum: Spectrum) -> np.ndarray:
        return np.concatenate([spectrum.mean, spectrum.values, spectrum.vectors.ravel()])

    def unpack(sums: np.ndarray, real: np.ndarray) -> Spectrum:
        return Spectrum(int(sums[0]), real[:size], real[size:2 * size], real[2 * size:].reshape(size, size))

    def merge(one, other):
        spectrum = unpack(*one)
        spectrum.merge(unpack(*other))
        return one[0] + other[0], pack(spectrum)

    sums, real = _merged(vectors, part, merge)
    return sums, unpack(sums, real)


def covariance(vectors: DataFrame, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors' projections on the columns of ``basis``."""
    basis = vectors.sparkSession.sparkContext.broadcast(basis)

    def part(batches: Iterator[pa.RecordBatch]):
        total = np.zeros((basis.value.shape[1],) * 2)
        for x in _blocks(batches, len(sums) - 1):
            own = (x * sums[0] - sums[1:]) / sums[0] @ basis.value
            total += own.T @ own
        return np.zeros(0, np.int64), total.ravel()

    total = _merged(vectors, part, lambda one, other: (one[0], one[1] + other[1]))[1]
    return total.reshape((basis.value.shape[1],) * 2) / sums[0]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector: a row for each of the first ``components`` of its covariance.

    Takes ``embeddings(vec_id, embedding array<float>, ...)``.  Entries count on a grid of 1/1024.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (the vectors), ``deviation``
    (the vector's squared distance from the mean, times n squared; exact, or null beyond 64 bits),
    ``whitened`` (its coordinate, of variance 1), ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all coordinates is from the identity).

    Vectors that are null, hold null, infinite or no numbers, or entries beyond 2**52, are dropped, and so
    are those of another length than most.  Rows that repeat count each time.  Components without
    any variance have no coordinates, so that a table of equal vectors gives no rows.
    """
    usable = embeddings.select("vec_id", "embedding").where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    length = usable.groupBy(F.size("embedding").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = length["size"]
    vectors = usable.where(F.size("embedding") == size)
    sums, spectrum = fit_spectrum(vectors, size)
    inner = covariance(vectors, sums, spectrum.vectors)
    values, turn = np.linalg.eigh(inner)
    # rounding alone leaves this much variance
    kept = np.flatnonzero(values > 64 * size * _EPS * max(values[-1], np.abs(spectrum.mean).max() ** 2 * _EPS))[::-1][:components]
    if not len(kept):
        return embeddings.sparkSession.createDataFrame([], schema)
    basis = spectrum.vectors @ turn[:, kept] / np.sqrt(values[kept])
    explained = values[kept] / np.trace(inner)
    error = float(np.abs(covariance(vectors, sums, basis) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                # differences and their squares are right modulo 2**64, so they are right where the sum fits
                away = on_grid(part.column("embedding"), size) * sums[0] - sums[1:]
                deviation = pa.array((away * away).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) > 2.0**63 * (1 - 1e-9))
                rows = np.repeat(np.arange(len(away)), len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").cast(pa.int64()).take(pa.array(rows)), pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(away))),
                     pa.array(np.full(len(rows), sums[0])), deviation.take(pa.array(rows)), pa.array((away / sums[0] @ basis).ravel()),
                     pa.array(np.tile(explained, len(away))), pa.array(np.full(len(rows), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of the whole ``embeddings`` table."""
    return whiten(read_table(spark, folder, "embeddings"))
