"""Whitening of embeddings: projections on the leading principal components, each with unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

#: Entries are rounded down to multiples of 1 / STEPS, so that sums over any number of tasks are exact.
STEPS = 256
#: Entries of a larger size count as not finite, as they don't fit a long after scaling.
LARGEST = 2.0 ** 54


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix, in extended precision.

    A solver in float32 gives the start. Each step multiplies matrices in extended
    precision to find how far the columns are from orthogonal and from diagonalising
    ``matrix``, and corrects them by that (Ogita and Aishima, 2018); the error is
    squared each time. The correction divides by differences of eigenvalues. Where
    those are within the error, the columns only span the right space: the matrix is
    projected on them, and the small problem is solved by itself, relative to their
    mean eigenvalue (Ogita and Aishima, 2019).
    """
    a = np.asarray(matrix, np.longdouble)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = (a + a.T) / (2 * size)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        x, moved = _corrected(a, x)
        if moved < 1e-17:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    # Of the two signs, the one with a positive largest entry.
    return values[order] * size, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """The columns after one step of refinement, and the largest correction outside of clusters."""
    r = np.eye(len(a), dtype=np.longdouble) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2  # rounding errors that differ between the halves would be divided by small gaps
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    # Rounding errors divided by a smaller gap than 1e-10 would spoil the columns.
    near = max(1e-10, 2 * (np.sqrt((off ** 2).sum()) + np.sqrt((a ** 2).sum()) * np.sqrt((r ** 2).sum())))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > near
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
    x = x + x @ e
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(cluster) > 1:
            own = x[:, cluster]
            inner = own.T @ (a @ own - own * values[cluster].mean())
            if np.abs(inner - np.diag(np.diag(inner))).max() > 1e-18:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * np.abs(inner).max())).astype(np.float64))[1].astype(np.longdouble)
                x[:, cluster] = own @ (turn + turn @ (np.eye(len(turn)) - turn.T @ turn) / 2)
    return x, float(np.abs(e).max())


@dataclass
class Whitening:
    """A fitted whitening: ``sums`` of the ``n`` fitted vectors, and for each component (a row) how it weighs a centred vector."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def steps_of(vector: str) -> Column:
    """The vector in whole steps, or null if it is null, empty or has entries that are null or not finite."""
    fits = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))  # NaN counts as larger than any number
    return F.when(F.forall(vector, fits) & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _products(center: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(center), len(center)))
        for batch in batches:
            if len(batch):
                y = (_matrix(batch["x"]) - center).astype(np.float64)
                total += y.T @ y
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    return run


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit the leading ``components`` to the distinct vectors in column ``x`` (arrays of long of one length); None without vectors.

    Each task sums the products of its centred vectors, so only matrices are
    shuffled, and the driver holds one. Centring subtracts the rounded mean, which
    keeps the products whole numbers and their sums exact; the rest of the mean is
    taken off the finished matrix.
    """
    sums = vectors.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, sums = sums[0].n, [r.total for r in sums]
    center = np.array([round(s / n) for s in sums], np.int64)
    cells = vectors.select("x").mapInArrow(_products(center), "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    moments = np.zeros(len(sums) ** 2, np.longdouble)
    for r in cells.collect():
        moments[r["at"]] = r.total
    rest = np.array([s - n * int(c) for s, c in zip(sums, center, strict=True)], np.longdouble) / n
    covariance = moments.reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, columns = eigenvectors(covariance)
    lead = min(components, len(sums))
    known = values[:lead] > values[0] * 1e-14
    weights = (columns[:, :lead] / np.sqrt(np.where(known, values[:lead], np.nan))).T
    inner = (weights @ covariance @ weights.T)[np.ix_(known, known)]
    trace = np.trace(covariance)
    return Whitening(n, sums, weights.astype(np.float64), [float(v / trace) if trace > 0 else 0.0 for v in values[:lead]],
                     float(np.abs(inner - np.eye(len(inner))).max(initial=0)))


def _projections(fit: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fit.sums, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            largest = fit.n * int(np.abs(x).max()) + int(np.abs(sums).max())
            exact = largest ** 2 * len(sums) < 2 ** 63
            away = x * fit.n - sums if exact else x.astype(object) * fit.n - np.array(fit.sums, object)
            squares = (away ** 2).sum(axis=1)
            whitened = (away.astype(np.float64) / fit.n) @ fit.weights.T
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.array([int(s) if s < 2 ** 63 else None for s in squares], pa.int64()),
                pa.array([[None if np.isnan(w) else w for w in row] for row in whitened.tolist()], pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return run


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """The leading ``components`` principal components of each vector, whitened.

    ``embeddings`` needs ``vec_id`` and the column named by ``vector``. Entries are
    rounded down to multiples of 1/256 and given in such steps. Mean and covariance
    are those of the distinct vectors, so copies don't count twice. Returns for each
    vector and component: vec_id, component (from 1, by falling variance), n (the
    distinct vectors), deviation (squared distance from the mean, times n squared;
    null if it doesn't fit a long), whitened (the projection on the component,
    over its standard deviation), explained (the component's share of the variance)
    and identity_error (how far the whitened covariance is from the identity).

    Vectors that are null or empty, or hold entries that are null, not finite or 2**54
    and larger, have no rows, nor have those of another length than most distinct
    vectors (ties: the longer) have. A component without variance has null in
    ``whitened``. Repeated ids each have their rows. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), steps_of(vector).alias("x")).where("x is not null")
    distinct = Scratch(embeddings.sparkSession, "whitening").keep(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("length")).count().agg(F.max(F.struct("count", "length")).alias("most")).first().most
    length = lengths.length if lengths else 0
    fit = fit_whitening(distinct.where(F.size("x") == length), components) or Whitening(0, [0], np.zeros((0, 1)), [], 0.0)
    scored = rows.where(F.size("x") == length).mapInArrow(_projections(fit), "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*map(F.lit, fit.explained)) if fit.explained else F.array().cast("array<double>")
    return scored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
