"""Whitening against numpy's eigenvalues, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm.bidiagonal import bidiagonal, singular_pairs, squared_singular_values
from tessella.llm.whitening import whiten

RNG = np.random.default_rng(5)
TURNED = np.linalg.qr(RNG.normal(size=(20, 20)))[0]


@pytest.mark.parametrize("matrix", [
    RNG.normal(size=(1, 1)), RNG.normal(size=(2, 2)), RNG.normal(size=(40, 40)), np.eye(9), np.zeros((5, 5)),
    TURNED @ np.diag([5.0] * 5 + [3.0] * 5 + [1.0] * 10), TURNED @ np.diag(10.0 ** -np.arange(20)) @ TURNED,
    TURNED @ np.diag(1 + 1e-9 * np.arange(20)) @ TURNED, RNG.normal(size=(12, 3)) @ RNG.normal(size=(3, 12)),
    np.diag(np.abs(np.arange(21) - 10.0) + 1) + np.diag(np.ones(20), 1)], ids=range(10))
def test_singular_pairs(matrix):
    values, vectors = singular_pairs(matrix, 8)
    expected = np.linalg.svd(matrix)[1] ** 2
    scale = expected[0] or 1.0
    assert np.abs(squared_singular_values(*bidiagonal(matrix)[:2]) - expected).max() < 1e-13 * scale
    assert np.abs(values - expected[:8]).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-12 * scale


def test_whole_numbers_far_from_zero(spark):
    x = np.floor(RNG.normal(size=(900, 12)) @ np.diag(range(20, 260, 20))).astype(int) + 100_000
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)]
    odd = [(-1, None), (-2, []), (-3, [1, None] + [5] * 10), (-4, [7] * 11)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumns({c: F.lit(0) for c in ("at", "m", "value")})
    got = whiten(table.repartition(7)).orderBy("vec_id", "component").toPandas()
    assert len(got) == 900 * 8 and set(got.n) == {900} and set(got.vec_id) == set(range(900))
    assert got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = got.whitened.to_numpy().reshape(900, 8)
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-8
    assert np.allclose(got.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-10)
    assert list(got.deviation[::8]) == [int(((900 * row - x.sum(axis=0)) ** 2).sum()) for row in x]


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert whiten(table([])).isEmpty() and whiten(table([(1, None)])).isEmpty()
    assert whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).isEmpty()
    line = whiten(table([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])])).collect()
    assert [(r["vec_id"], r["component"], r["n"]) for r in sorted(line)] == [(1, 1, 3), (2, 1, 3), (2, 1, 3)]
    assert all(abs(r["explained"] - 1) < 1e-12 and r["identity_error"] < 1e-12 for r in line)
