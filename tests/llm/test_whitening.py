"""Whitening against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from tripflow.llm.whitening import leading_eigenpairs, whitened

SCHEMA = "vec_id long, x array<long>, component int"


def test_eigenpairs_of_a_large_matrix_reach_double_precision():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[50.0, 50.0, 49.999, 20.0], np.geomspace(10, 1e-6, 296)])
    matrix = (turn * values) @ turn.T
    found, axes = leading_eigenpairs(lambda block: matrix @ block, 300, 12)
    assert np.allclose(found, values[:12], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-13


def _vectors(n, size):
    rng = np.random.default_rng(7)
    spread = rng.standard_normal((size, size)) * np.geomspace(60, 1, size)
    return np.floor(rng.standard_normal((n, size)) @ spread).astype(int) + 1_000_000


@pytest.mark.parametrize("components", [3, 32])
def test_whitened_vectors_equal_a_dense_decomposition(spark, components):
    x = _vectors(400, 10)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows[-1] = (0, rows[-1][1], None)
    odd = [(900, None, 1), (901, [], 1), (902, [1, None] * 5, 1), (903, [5, 6], 1), (None, x[3].tolist(), 1)]
    found = whitened(spark.createDataFrame(rows + odd, SCHEMA), components).toPandas()
    x = np.vstack([x, x[3]])
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert len(found) == len(x) * len(values)
    assert set(found.n) == {len(x)}
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values / (z**2).sum() * len(x), rtol=1e-10)
    one = found[found.vec_id == 17].sort_values("component")
    assert np.allclose(np.abs(one.whitened), np.abs(z[17] @ axes / np.sqrt(values)), atol=1e-8)
    exact = sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(x[17], x.sum(axis=0)))
    assert set(one.deviation) == {exact}


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [4, 5], 1)], [(1, [4, 5], 1), (2, [4, 5], 1)], [(1, None, 1)]):
        assert whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [i, 2 * i, 7], 1) for i in range(50)]
    found = whitened(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found.component) == {1}
    assert found.explained.iloc[0] == pytest.approx(1)
