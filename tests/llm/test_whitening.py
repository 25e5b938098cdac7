from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from plandelta.llm.whitening import eigen, pivoted_cholesky, whiten


def test_factor_and_eigenvalues():
    r = np.random.default_rng(3)
    for size, rank in ((1, 1), (2, 2), (7, 7), (8, 5), (40, 40), (6, 0)):
        half = r.normal(size=(size, rank)) * 10.0 ** r.integers(-2, 3, rank)
        matrix = half @ half.T
        factor, order = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(np.triu(factor, 1), 0)
        assert np.allclose(factor @ factor.T, matrix[order][:, order])
        values, vectors = eigen(matrix)
        want = np.linalg.eigvalsh(matrix)[::-1][:rank]
        assert np.allclose(values, want, rtol=1e-9) and np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * matrix.max(initial=1))
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)


def test_equals_exact_sums(spark):
    r = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in r.normal(size=(60, 5)) @ r.normal(size=(5, 5))] + [[0.5] * 5] * 3
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]  # left out
    rows = [(i, v, "x") for i, v in enumerate(vectors + bad)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4), components=4).collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums)] for v in x])
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    white = {(r.vec_id, r.component): r for r in got}
    for k in range(4):
        value, direction = values[::-1][k], directions[:, ::-1][:, k]
        want, have = centred @ direction / value ** 0.5, np.array([white[i, k + 1].whitened for i in range(n)])
        assert np.allclose(have, want * np.sign(want[0] * have[0]), atol=1e-9)
        assert abs(white[0, k + 1].explained - value / covariance.trace()) < 1e-12
    assert all(white[i, 1].deviation == sum((n * c - s) ** 2 for c, s in zip(x[i], sums)) for i in range(n))
    assert 0 <= got[0].identity_error < 1e-9


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0  # no variance
    far = whiten(spark.createDataFrame([(None, [1e12]), (2, [-1e12]), (2, [-1e12])], schema)).collect()
    assert len(far) == 3 and all(r.deviation is None and r.component == 1 for r in far)
