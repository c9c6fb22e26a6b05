"""Whitening against a plain eigenvalue computation, and its solver on awkward matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chillwatch.llm import whitening
from chillwatch.llm.singular import right_singular

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def test_matches_an_eigenvalue_computation(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [0.0] * 5]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(made)]
    rows += [(0, made[0].tolist(), None, None), (None, made[1].tolist(), None, None)]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov((fit - fit.mean(0)).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * 302 and {r.n for r in found} == {n}
    sign = {}
    for r in found:
        row = x[r.vec_id if r.vec_id is not None else 1]
        k = r.component - 1
        want = (row - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        sign.setdefault(k, math.copysign(1, want * r.whitened))
        assert r.whitened * sign[k] == pytest.approx(want, abs=1e-8)
        assert r.deviation == sum(int(d) ** 2 for d in n * row - sums)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(3)], SCHEMA)).count() == 0


def test_triangles_are_merged_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(rng.normal(size=(200, 3)))], SCHEMA)
    fit = whitening.grid_vectors(df, "embedding", 64, 0).repartition(7)
    model = whitening.fit_whitening(fit, 3)
    assert whitening.identity_error(fit, model) < 1e-9


@pytest.mark.parametrize("matrix", [
    np.eye(9), np.zeros((4, 4)), np.diag([3, 3, 3, 2, 2, 1.0, 0, 0]),
    np.random.default_rng(1).normal(size=(40, 3)) @ np.random.default_rng(2).normal(size=(3, 12)),
    np.random.default_rng(3).normal(size=(50, 20)) * np.logspace(0, -7, 20),
], ids=["equal", "zero", "repeated", "rank 3", "graded"])
def test_singular_values_and_vectors(matrix):
    values, vectors = right_singular(np.linalg.qr(matrix, mode="r") if len(matrix) > matrix.shape[1] else matrix, 20)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, want[: len(values)], rtol=1e-9) and np.all(want[len(values) :] <= 1e-20 * max(want[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-10 * max(want[0], 1))
