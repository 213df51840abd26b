"""Whitening vectors: uncorrelated components of unit variance, from a bidiagonal qd solver.

1. Every task reduces its centred vectors to a triangular factor by QR, and the
   factors are merged in groups until one is left.  No covariance is formed, so
   small singular values keep their digits.
2. Householder reflections turn that factor into a bidiagonal one.
3. The differential qd algorithm with shifts (dqds) finds its singular values,
   and twisted factorizations the directions that belong to them.

The fit counts each distinct vector once.  Vectors that are null, hold null or
non-finite components, or do not have the most common length are left out.
Directions without variance give no component, and a table without two
different vectors gives no rows.  Repeated rows get equal results, and
columns beyond the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table, staged
from gmvkit.llm.vectors import matrix, scaled_vectors
from gmvkit.session import ship_package

SCALE, COMPONENTS = 256, 4
#: Triangular factors merged by one task.
MERGED = 256
EPS = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """Fitted on ``count`` distinct vectors with the given ``sums`` per dimension."""

    count: int
    sums: np.ndarray
    directions: np.ndarray  # a column each, of unit length
    variances: np.ndarray  # along the directions, falling
    trace: float  # variance over all dimensions

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (self.count * points - self.sums) / self.count @ (self.directions / np.sqrt(self.variances))


def bidiagonal(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``B``, and ``V``, with ``factor = U B V'`` for an orthogonal ``U``."""
    b, v = factor.astype(float), np.eye(len(factor))

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit vector whose reflection takes ``x`` to its first axis."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else None

    for k in range(len(b)):
        if (u := reflector(b[k:, k])) is not None:
            b[k:] -= 2 * np.outer(u, u @ b[k:])
        if k + 2 < len(b) and (u := reflector(b[k, k + 1:])) is not None:
            b[:, k + 1:] -= 2 * np.outer(b[:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the next qd array, and its auxiliary numbers, negative if the shift was too large."""
    d, rest, q_next, e_next = q[0] - shift, [q[0] - shift], [], []
    for k, off in enumerate(e):
        q_next.append(d + off)
        ratio = q[k + 1] / q_next[k] if q_next[k] else 0.0
        e_next.append(off * ratio)
        d = d * ratio - shift
        rest.append(d)
    return q_next + [d], e_next, rest


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds.

    The auxiliary numbers of an unshifted step are the inverses of the inverse
    matrix's diagonal, so the inverse of their inverses' sum never exceeds the
    smallest value: a shift that is always safe.
    """
    found, parts = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        small = [k for k, off in enumerate(e) if off <= (10 * EPS) ** 2 * (shifted + min(q[k], q[k + 1])) or off < 1e-300]
        if small:
            k = small[-1]
            parts += [(q[:k + 1], e[:k], shifted), (q[k + 1:], e[k + 1:], shifted)]
            continue
        q, e, rest = _sweep(q, e, 0.0)
        shift = 1 / sum(1 / d for d in rest) if min(rest) > 1e-300 else 0.0
        if shift > EPS * shifted:
            q_next, e_next, rest = _sweep(q, e, shift)
            if min(rest) >= 0:  # else rounding made the shift too large
                q, e, shifted = q_next, e_next, shifted + shift
        parts.append((q, e, shifted))
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for the given squared singular values, a column each.

    ``B'B - value`` is factored from the top and from the bottom; where the two
    meet with the smallest remainder, the vector follows by multiplications.
    Values that agree closely may give nearly equal vectors, so each is made
    orthogonal to the ones before, from another meeting place if need be.
    """
    size, floor = len(diagonal), 1e-290 + EPS ** 2 * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)) ** 2
    d = np.maximum(diagonal ** 2, floor)
    low = np.sign(diagonal + (diagonal == 0)) * np.r_[upper, 0.0] / np.sqrt(d)
    found = np.zeros((size, len(values)))
    for column, value in enumerate(values.tolist()):
        down, up = np.zeros(size), np.zeros(size)  # multipliers from the top and from the bottom
        top, bottom = np.zeros(size), np.zeros(size)
        top[0], bottom[-1] = -value, d[-1] - value
        for k in range(size - 1):
            pivot = top[k] + d[k] or floor
            down[k] = d[k] * low[k] / pivot
            top[k + 1] = down[k] * low[k] * top[k] - value
        for k in range(size - 2, -1, -1):
            ratio = d[k] / (d[k] * low[k] ** 2 + bottom[k + 1] or floor)
            up[k] = low[k] * ratio
            bottom[k] = bottom[k + 1] * ratio - value
        best = None
        for twist in np.argsort(np.abs(top + bottom + value), kind="stable").tolist():
            z = np.zeros(size)
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, size - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            left = z.copy()
            for _ in range(2):
                left -= found[:, :column] @ (found[:, :column].T @ left)
            if best is None or np.linalg.norm(left) > np.linalg.norm(best):
                best = left
            if np.linalg.norm(best) > 0.5:
                break
        found[:, column] = best / np.linalg.norm(best)
    return found


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular QR factor of ``rows``, square also for few rows."""
    if len(rows) < rows.shape[1]:
        rows = np.r_[rows, np.zeros((rows.shape[1] - len(rows), rows.shape[1]))]
    return np.linalg.qr(rows, mode="r")


def _triangular_factor(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The QR factor of all centred vectors: one per task, then merged in groups until one is left."""
    dims = len(sums)
    schema = pa.schema([("part", pa.int64()), ("factor", pa.binary())])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, dims))
        for batch in batches:
            centred = (count * matrix(batch["x"], dims) - sums) / count
            factor = _triangle(np.r_[factor, centred])
        if len(factor):
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([factor.tobytes()], pa.binary())],
                                  schema=schema)

    def merge(rows: pa.Table) -> pa.Table:
        factors = [np.frombuffer(f).reshape(dims, dims) for f in rows["factor"].to_pylist()]
        part = rows["part"][0].as_py() // MERGED
        return pa.table([pa.array([part]), pa.array([_triangle(np.concatenate(factors)).tobytes()], pa.binary())], schema=schema)

    factors = staged(vectors.select("x").mapInArrow(reduce, "part long, factor binary"), "factors")
    while factors.agg(F.max("part")).first()[0] > 0:
        factors = staged(factors.groupBy(F.floor(F.col("part") / MERGED)).applyInArrow(merge, "part long, factor binary"), "factors")
    return np.frombuffer(factors.first()["factor"]).reshape(dims, dims)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on a stored table of distinct vectors ``x`` of one length; None without any variance."""
    ship_package(vectors.sparkSession)
    first = vectors.first()
    if first is None:
        return None
    totals = vectors.agg(F.count("*"), *[F.sum(F.col("x")[k]) for k in range(len(first["x"]))]).first()
    count, sums = totals[0], np.array(totals[1:], np.int64)
    if not len(sums):
        return None
    diagonal, upper, v = bidiagonal(_triangular_factor(vectors, count, sums))
    values = squared_singular_values(diagonal, upper)
    trace = float(values.sum())
    values = values[:components][values[:components] > (EPS * len(sums)) ** 2 * trace]
    if not len(values):
        return None
    return Whitening(count, sums, v @ twisted_vectors(diagonal, upper, values), values / count, trace / count)


def whitened_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, and ``deviation``: the exact squared distance from the mean, times ``count`` squared.

    ``deviation`` is null where it does not fit a long.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            points = matrix(batch["x"], len(model.sums))
            furthest = model.count * int(np.abs(points).max(initial=0)) + int(np.abs(model.sums).max())
            exact = points if len(model.sums) * furthest ** 2 < 1 << 63 else points.astype(object)
            deviation = ((model.count * exact - model.sums.astype(exact.dtype)) ** 2).sum(1).tolist()
            yield pa.record_batch([batch["vec_id"], pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                                   pa.array(model.apply(points).tolist(), pa.list_(pa.float64()))],
                                  names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(whiten, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding, with the share of the variance that each explains."""
    vectors = staged(scaled_vectors(read_table(spark, data_dir, "embeddings"), SCALE), "vectors")
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("x") == (length["length"] if length else 0))
    distinct = staged(vectors.groupBy("x").agg(F.min("vec_id").alias("vec_id")), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(whitened_vectors(distinct, model), len(model.variances))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances])
    return whitened_vectors(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
