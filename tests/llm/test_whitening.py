"""Whitened embeddings against numpy's own eigenvectors and exact integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from citygrid.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_equal_eigenvectors(size):
    spread = np.random.default_rng(size).normal(size=(3 * size, size))
    covariance = spread.T @ spread
    values, vectors = leading_components(covariance, 4)
    expected, directions = (side[..., ::-1][..., :4] for side in np.linalg.eigh(covariance))
    np.testing.assert_allclose(values, expected, rtol=1e-12)
    np.testing.assert_allclose(np.abs((vectors * directions).sum(0)), 1, rtol=1e-12)


@pytest.mark.parametrize("diagonal, found", [([1, 2, 3], 3), ([5, 5, 5, 1, 1, 0], 4), ([0, 0], 0), ([2, 2, 2], 3), ([9, 0, 0], 1)])
def test_repeated_and_missing_eigenvalues(diagonal, found):
    values, vectors = leading_components(np.diag(np.array(diagonal, float)), 4)
    np.testing.assert_allclose(values, sorted(diagonal)[::-1][:found], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(found), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 1, 0.5, 0.1] + 40).astype("f4")
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(np.vstack([vectors, vectors[:50], vectors[:1]]))]
    odd = [(900, None, 0, ""), (901, [1.0] * 5 + [float("nan")], 0, ""), (902, [1.0] * 5 + [None], 0, ""),
           (903, [float("-inf")] + [1.0] * 5, 0, "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()
    assert len(got) == 4 * len(rows)
    counts = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    fitted = np.unique(counts, axis=0)
    n, total, covariance = len(fitted), fitted.sum(0), np.cov(fitted.T, bias=True)
    values, directions = (side[..., ::-1][..., :4] for side in np.linalg.eigh(covariance))
    expected = (counts - total / n) @ directions / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(table * np.sign((table * expected).sum(0)), expected, atol=1e-8)
    one = got[got.component == 1].sort_values("vec_id")
    assert [int(d) for d in one.deviation] == ((n * counts - total) ** 2).sum(1).tolist()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    np.testing.assert_allclose(got.groupby("component").explained.first(), values / np.trace(covariance), rtol=1e-9)


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(v), 1.0], 0, "") for i, v in enumerate([1e12, -1e12, 5e11])]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).filter("component = 1").orderBy("vec_id").collect()
    x = [int(np.floor(np.float32(r[1][0]).astype(float) * 256)) for r in rows]
    assert [int(r.deviation) for r in got] == [(3 * v - sum(x)) ** 2 for v in x]


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "")], [(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], [(1, [], 0, "")]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
