"""Whitening against exact fractions and double-precision eigenvectors."""

import numpy as np
import pytest

from tabrisk.llm import whitening
from tabrisk.llm.whitening import fit_whitening, symmetric_eigenvectors, whiten

SCHEMA = "vec_id long, vector array<long>, whitened string"


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        basis = basis @ (3 * np.eye(40, dtype=np.longdouble) - basis.T @ basis) / 2
    values = np.sort(np.concatenate([[5, 5 + 1e-7, 5 + 2e-7, 5 + 1e-12, 3, 3], rng.uniform(0, 2, 34)]))[::-1].astype(np.longdouble)
    found, vectors = symmetric_eigenvectors((basis * values) @ basis.T)
    assert np.abs(found - values).max() < 1e-17 * 40
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-16
    overlap = np.abs((basis.T @ vectors).astype(float))
    single = [i for i in range(40) if not 2.9 < values[i] < 3.1]
    # Gaps of 1e-7 still leave double precision; the one of 1e-12 a little less.
    assert np.abs(overlap[single, single] - 1).max() < 1e-10
    wide = [i for i in single if values[i] < 2.9]
    assert np.abs(overlap[:, wide] - np.eye(40)[:, wide]).max() < 1e-14


@pytest.mark.parametrize("size", [1, 3])
def test_eigenvectors_of_constant_matrices(size):
    for a in (np.zeros((size, size)), np.eye(size)):
        values, vectors = symmetric_eigenvectors(a.astype(np.longdouble))
        assert values.tolist() == np.diag(a).tolist() and np.abs(vectors.T @ vectors - np.eye(size)).max() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_whitening_matches_double_precision(spark, monkeypatch, parts):
    monkeypatch.setattr(whitening, "SLICE", 50)
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, (400, 6)) * [9, 5, 3, 2, 1, 0] + [1000, 0, -7, 0, 0, 5]
    points[200:330] = points[3]
    rows = [(i, [int(x) for x in p], "old") for i, p in enumerate(points)]
    rows += [(400, None, None), (401, [1, None, 2, 3, 4, 5], None), (None, rows[0][1], None), (402, [7], None), (402, [7], None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    model = fit_whitening(table)
    points = np.vstack([points, [[7, 0, 0, 0, 0, 0]]])
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-12
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.allclose(model.explained, values[::-1][:4] / np.trace(covariance), rtol=1e-12)
    got = whiten(table, model).collect()
    assert len(got) == 403 and sorted(r.vec_id is None for r in got)[-2:] == [False, True]
    signs = np.sign((vectors[:, ::-1][:, :4] * model.components).sum(axis=0))
    for r in got:
        point = points[min(r.vec_id or 0, 400)]
        assert int(r.deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(point, sums))
        expected = (point - sums / n) @ vectors[:, ::-1][:, :4] * signs / np.sqrt(values[::-1][:4])
        assert np.allclose(r.whitened, expected, atol=1e-9)


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [4, 2], ""), (2, [4, 2], "")], SCHEMA)
    model = fit_whitening(table)
    assert model.n == 1 and model.identity_error is None
    assert [(int(r.deviation), r.whitened) for r in whiten(table, model).collect()] == [(0, [None, None])] * 2
    assert fit_whitening(table.where("false")) is None
    large = spark.createDataFrame([(i, [i * 2**23, 1], "") for i in range(2)], SCHEMA)
    assert [int(r.deviation) for r in whiten(large, fit_whitening(large)).collect()] == [2**46] * 2
