"""Whitening against numpy, on vectors drawn for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlink.llm.whitening import fit_whitening, refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def orthogonal(rng: np.random.Generator, size: int) -> np.ndarray:
    q = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (np.longdouble(1.5) * np.eye(size, dtype=q.dtype) - q.T @ q / 2)
    return q


def test_eigenvectors_of_close_and_equal_eigenvalues():
    """A double-precision solver would lose half of the digits of the first three vectors."""
    rng = np.random.default_rng(1)
    values = np.array([5, 5 - 1e-7, 5 - 3e-7, 3, 3, 3, *np.linspace(2, 0.1, 20), 0, 0], np.longdouble)
    q = orthogonal(rng, len(values))
    a = (q * values) @ q.T
    found, x = refined_eigenvectors((a + a.T) / 2)
    exact = len(values) * np.finfo(np.longdouble).eps
    assert np.abs(found - values).max() < 50 * exact
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 50 * exact
    for i in (0, 1, 2, *range(6, 26)):
        assert np.abs(x[:, i] * np.sign(x[:, i] @ q[:, i]) - q[:, i]).max() < 1e9 * exact
    assert refined_eigenvectors(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]


@pytest.mark.parametrize("shift", [0, 1e5])
def test_whitened_vectors_equal_numpy(spark, shift):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + shift).tolist()
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors + vectors[:50] * 3)]
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] * 7, [1.0] * 6]
    frame = spark.createDataFrame(rows + [(1000 + i, v, "x", "y") for i, v in enumerate(odd)], SCHEMA).repartition(3)
    got = whiten(frame, fit_whitening(frame)).toPandas()
    assert len(got) == 4 * len(rows)

    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    wanted = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((whitened * wanted).sum(axis=0))
    assert np.abs(whitened - wanted * signs).max() < 1e-7
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert first.n.unique().tolist() == [n]
    assert first.explained.iloc[0] == pytest.approx(values[-1] / values.sum(), rel=1e-9)
    assert got.identity_error.max() < 1e-9


def test_tables_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", ""), (3, None, "", "")], SCHEMA)
    got = whiten(frame, fit_whitening(frame)).collect()
    assert [(r["vec_id"], r["whitened"], r["explained"], r["deviation"]) for r in got] == [
        (1, 0, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0), (2, 0, 0, 0)]
    for none in (frame.limit(0), frame.where("vec_id = 3")):
        assert fit_whitening(none) is None and whiten(none, None).count() == 0


def test_numbers_beyond_64_bits(spark):
    frame = spark.createDataFrame([(1, [1e15, 1.0], "", ""), (2, [-1e15, 1.0], "", "")], SCHEMA)
    got = whiten(frame, fit_whitening(frame)).where("component = 1").collect()
    assert [r["deviation"] for r in got] == [None, None]
    assert sorted(r["whitened"] for r in got) == pytest.approx([-1, 1])
