"""Whitened vectors and eigenpairs against dense algebra."""

from __future__ import annotations

import numpy as np
import pytest

from parcelkit.llm.eigen import largest_eigenpairs
from parcelkit.llm.whitening import distance_from_identity, fit_whitening, whiten


@pytest.mark.parametrize("size,rank", [(1, 1), (6, 1), (12, 5), (40, 40), (90, 90)])
def test_largest_eigenpairs(size, rank):
    factors = np.random.default_rng(size).normal(size=(rank, size))
    matrix = factors.T @ factors
    values, vectors = largest_eigenpairs(matrix, 8)
    assert len(values) == min(8, rank)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][: len(values)], rel=1e-11)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10


def test_equal_eigenvalues_are_all_found():
    values, vectors = largest_eigenpairs(np.diag([5.0] * 20 + [1.0] * 10), 22)
    assert values == pytest.approx([5.0] * 20 + [1.0] * 2)
    assert np.abs(vectors.T @ vectors - np.eye(22)).max() < 1e-10
    assert len(largest_eigenpairs(np.zeros((4, 4)), 3)[0]) == 0


def test_whitened_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    fit = fit_whitening(rows, components=5)
    found = whiten(rows, fit)
    assert distance_from_identity(found) < 1e-9
    table = found.orderBy("vec_id").toPandas()
    given = np.stack(table["embedding"]).astype(float)
    centred = given - given.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(given))
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(np.abs(np.stack(table["whitened"])) - np.abs(expected)).max() < 1e-8
    assert fit.explained() == pytest.approx((values[::-1][:5] / values.sum()).tolist())


def test_odd_vectors(spark):
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    good = [[1.0, 2.0], [2.0, 4.0], [2.0, 4.0], [5.0, 10.0]]
    rows = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(odd + good)], "vec_id long, embedding array<double>, whitened string")
    fit = fit_whitening(rows)
    assert fit.moments.n == 4 and len(fit.values) == 1
    found = {r.vec_id: r.whitened for r in whiten(rows, fit).collect()}
    assert [i for i, v in found.items() if v is not None] == [6, 7, 8, 9]
    assert np.std([found[i][0] for i in range(6, 10)]) == pytest.approx(1)
    empty = fit_whitening(rows.limit(0))
    assert whiten(rows.limit(0), empty).count() == 0 and empty.explained() == []
    assert distance_from_identity(whiten(rows, empty)) == 0
