"""Whiten embeddings: uncorrelated coordinates of variance one along the principal axes.

Vectors are fixed-point numbers here: an entry ``c`` counts as the integer ``floor(256 c)``.
Sums of integers do not depend on how Spark cuts the table, so mean and covariance are exact,
and every run gives the same axes.

The covariance has one row per dimension and fits the driver.  Its eigenvectors are found in
single precision and then refined by matrix products in extended precision (Ogita and
Aishima), each step squaring their error.  Eigenvalues that lie too close to be told apart at
some step form a cluster; the matrix restricted to their vectors is small and solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root

UNITS = 256
_LONG = 2 ** 63 - 1


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns.  ``mean`` is ``sums / n``; column ``i`` of ``axes``
    belongs to eigenvalue ``i``, largest first."""

    n: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix, as accurate as
    extended precision allows (double precision on machines without it)."""
    a = np.asarray(a, np.longdouble)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a), a.dtype), np.eye(len(a), dtype=a.dtype)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1]
    for kind in (np.float64, np.longdouble):
        x = _refine(a.astype(kind), x.astype(kind))
    x = x / np.sqrt((x * x).sum(axis=0))
    value = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    return value[order] * scale, x[:, order]


def _refine(a: np.ndarray, x: np.ndarray, steps: int = 12) -> np.ndarray:
    """Correct eigenvectors until corrections get no smaller: what is left is rounding."""
    size, norm = len(a), np.linalg.norm(a)
    one, limit = np.eye(size, dtype=a.dtype), size * np.finfo(a.dtype).eps
    before = np.inf
    for _ in range(steps):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # else rounding would cost close vectors their right angle
        value = np.diag(s) / (1 - np.diag(r))
        close = 2 * (np.linalg.norm(s - np.diag(value)) + norm * np.linalg.norm(r))
        apart = value[None, :] - value[:, None]
        clustered = np.abs(apart) <= close
        change = np.where(clustered, r / 2, (s + r * value) / np.where(clustered, 1, apart))
        order = np.argsort(-value, kind="stable")
        x, value = (x + x @ change)[:, order], value[order]
        turned = False
        for group in np.split(np.arange(size), np.flatnonzero(value[:-1] - value[1:] > close) + 1):
            if len(group) > 1:
                turned |= _solve_cluster(a, x, group, limit)
        size_of_change = np.abs(change).max()
        if not turned and (size_of_change <= limit or size_of_change > before / 2):
            break
        before = size_of_change
    return x


def _solve_cluster(a: np.ndarray, x: np.ndarray, group: np.ndarray, limit: float) -> bool:
    """Turn the vectors of a cluster into eigenvectors of the matrix as it acts on them, in place.
    The common part of their eigenvalues is taken off first, so that what tells them apart keeps
    its digits.  Returns whether anything was left to turn."""
    own = x[:, group]
    middle = ((a @ own) * own).sum() / (own * own).sum()
    inner = own.T @ (a @ own - middle * own)
    inner = (inner + inner.T) / 2
    spread = np.abs(inner).max()
    if np.abs(inner - np.diag(np.diag(inner))).max() <= max(limit, 1e-12 * spread):
        return False
    x[:, group] = own @ np.linalg.eigh((inner / spread).astype(np.float64))[1][:, ::-1]
    return True


def _totals(vectors: DataFrame, size: int, kind: str,
            add: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sum ``add(x)``, ``size`` numbers, over all vectors; what travels are the sums of tasks."""
    whole = kind != "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object if whole else np.float64)
        for batch in batches:
            if batch.num_rows:
                total = total + add(_matrix(batch.column(0)))
        values = [str(v) for v in total] if whole else total
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(values)], ["cell", "value"])

    summed = (vectors.select("x").mapInArrow(run, "cell int, value " + ("string" if whole else "double"))
              .groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect())
    out = [0] * size
    for row in summed:
        out[row["cell"]] = int(row["value"]) if whole else row["value"]
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact ``y.T @ y`` of integers: in floating point as long as no sum can be rounded."""
    largest = int(np.abs(y).max())
    if largest * largest * len(y) < 2 ** 53:
        y = y.astype(np.float64)
        return (y.T @ y).astype(np.int64).ravel()
    y = y.astype(object)
    return (y.T @ y).ravel()


def _extended(value: Fraction) -> np.longdouble:
    high = float(value)
    return np.longdouble(high) + np.longdouble(float(value - Fraction(high)))


def _fixed_point(rows: DataFrame, vector: str) -> DataFrame:
    """Usable rows with their vector in whole units, ``x``; all of the most common length."""
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(finite & (F.size(entries) > 0))
    return usable.withColumn("x", F.transform(entries, lambda c: F.floor(c * UNITS).cast("long")))


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """Principal axes of the different vectors of a table, each counted once; None without any."""
    checkpoint_root(rows.sparkSession)
    different = _fixed_point(rows, vector).select("x").distinct().checkpoint()
    lengths = different.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return None
    d, n = lengths
    # A task adds up d * d products; it should read more numbers than that.
    different = different.where(F.size("x") == d).coalesce(max(1, n // (8 * d)))
    sums = _totals(different, d, "decimal(38,0)", lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() > 2 ** 40
                   else x.sum(axis=0))
    middle = [round(Fraction(s, n)) for s in sums]
    shift = np.array(middle, np.int64)
    products = _totals(different, d * d, "decimal(38,0)", lambda x: _products(x - shift))
    # What centring in whole units leaves over is taken off exactly.
    rest = [s - n * m for s, m in zip(sums, middle)]
    covariance = np.array([[_extended(Fraction(n * products[i * d + j] - rest[i] * rest[j], n * n))
                            for j in range(d)] for i in range(d)])
    eigenvalues, axes = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    k = min(components, d)
    found = Whitening(n, sums, axes[:, :k].astype(np.float64), eigenvalues[:k].astype(np.float64), trace, 0.0)
    project = _projection(found)

    def moments(x: np.ndarray) -> np.ndarray:
        w = project(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    measured = np.array(_totals(different, k + k * k, "double", moments)) / n
    mean, square = measured[:k], measured[k:].reshape(k, k)
    return found._replace(identity_error=float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max()))


def _projection(model: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    """Whitened coordinates of vectors in whole units; 0 along an axis without variance."""
    middle = [round(Fraction(s, model.n)) for s in model.sums]
    shift = np.array(middle, np.int64)
    rest = np.array([float(Fraction(s, model.n) - m) for s, m in zip(model.sums, middle)])
    flat = model.eigenvalues <= 1e-15 * model.trace
    scaled = np.where(flat, 0.0, model.axes / np.sqrt(np.where(flat, 1.0, model.eigenvalues)))
    return lambda x: ((x - shift) - rest) @ scaled


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of ``(n x - sums) ** 2`` of each row; None where it exceeds 64 bits."""
    largest = n * int(np.abs(x).max()) + max(abs(s) for s in sums)
    if largest * largest * len(sums) <= _LONG:
        away = n * x - np.array(sums, np.int64)
        return (away * away).sum(axis=1).tolist()
    away = n * x.astype(object) - np.array(sums, object)
    return [v if v <= _LONG else None for v in (away * away).sum(axis=1)]


def whiten(rows: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``id, component, n, deviation, whitened, explained,
    identity_error``.

    Components count from 1 by falling variance; ``explained`` is their share of all variance,
    ``deviation`` the squared distance from the mean in units of ``1 / n`` (null beyond 64 bits),
    and ``identity_error`` how far the whitened coordinates are from uncorrelated unit variance.
    Vectors that are null or empty, hold a null or non-finite number, or are not of the length
    that most vectors have, are left out.  Along an axis without variance ``whitened`` is 0.
    """
    usable = _fixed_point(rows, vector).select(F.col(id_col).alias("id"), "x")
    kind = usable.schema["id"].dataType.simpleString()
    result = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return usable.where("false").select(F.col("id").alias(id_col), *[
            F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in result.split(", ")])
    k = len(model.eigenvalues)
    share = model.eigenvalues / model.trace if model.trace else np.zeros(k)
    project = _projection(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), model.n)),
                pa.array(_deviation(x, model.n, model.sums), pa.int64()).take(pa.array(row)),
                pa.array(project(x).ravel()), pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(row), model.identity_error))],
                ["id", *[c.split()[0] for c in result.split(", ")]])

    return (usable.where(F.size("x") == len(model.sums)).mapInArrow(run, f"id {kind}, {result}")
            .withColumnRenamed("id", id_col))
