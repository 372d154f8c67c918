"""Whitening against plain linear algebra."""

import numpy as np
import pytest

from kpiwatch.llm.whitening import leading_eigenpairs, whiten
from tests.conftest import sf_dir

RNG = np.random.default_rng(5)
LOW_RANK = RNG.normal(size=(40, 6))


@pytest.mark.parametrize("matrix", [
    np.eye(30), np.diag([5.0] * 12 + [3.0] * 9), np.diag(np.arange(40.0)), np.array([[2.0]]),
    np.diag([1e6, 3, 3, 2, 1]), LOW_RANK @ LOW_RANK.T, np.zeros((3, 3)), np.cov(RNG.normal(size=(64, 900)))])
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    expected = expected[expected > 1e-10 * max(1, expected[0])]
    scale = max(1, np.abs(matrix).max())
    assert len(values) == len(expected) and np.allclose(values, expected, rtol=1e-12, atol=1e-12 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12 * scale * len(matrix)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equals_plain_whitening(spark):
    table = spark.read.parquet(f"{sf_dir('odd')}/embeddings.parquet")
    got = whiten(table).toPandas()
    rows = table.where("embedding IS NOT NULL").toPandas()
    x = np.floor(64 * np.array(rows.embedding.tolist(), float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - total / n) @ axes[:, :-17:-1] / np.sqrt(values[:-17:-1])
    assert (got.n == n).all() and got.vec_id.tolist() == np.repeat(rows.vec_id, 16).tolist()
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 16)), np.abs(expected), atol=1e-8)
    assert got.deviation.astype(int).tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1), 16).tolist()
    assert np.allclose(got.explained[:16], values[:-17:-1] / values.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_odd_vectors(spark):
    # Made up for the test: ragged, repeated, null and infinite vectors, and very large components.
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [3.0], 1), (4, [], 1), (5, None, 1), (6, [1.0, None], 1),
            (7, [float("inf"), 1.0], 1), (8, [float("nan")], 1), (9, [3e9, -5.0], None)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted(
        (i, c) for i in (0, 1, 1, 4, 9) for c in {r.component for r in got})
    x = [[64, 128], [192, 0], [0, 0], [192_000_000_000, -320]]
    total = [sum(column) for column in zip(*x)]
    assert {int(r.deviation) for r in got} == {
        sum((4 * a - s) ** 2 for a, s in zip(row, total)) for row in x}
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0])], schema)).count() == 0
