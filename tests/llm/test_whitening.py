import numpy as np
import pytest
from pyspark.sql import functions as F

from precinct.llm.bidiagonal import right_directions
from precinct.llm.whitening import fixed_point, whiten


def directly(x: np.ndarray, k: int):
    """Whitened columns and shares from the covariance matrix."""
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return centred @ vectors / np.sqrt(values), values / centred.var(axis=0).sum()


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_directions_equal_a_library_decomposition(size):
    matrix = np.random.default_rng(size).normal(size=(size, size)) * np.logspace(0, 3, size)
    squares, directions = right_directions(matrix, 5)
    assert np.allclose(squares, np.linalg.svd(matrix, compute_uv=False)[:5] ** 2, rtol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * squares, atol=1e-9 * squares[0])


@pytest.mark.parametrize("values", [[1.0] * 9, [3.0] * 4 + [1.0] * 5, [2.0] + [0.0] * 8, [0.0] * 9])
def test_repeated_values_have_directions_at_right_angles(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(9, 9)))[0]
    squares, directions = right_directions(turn @ np.diag(values) @ turn.T, 6)
    assert np.allclose(squares, np.square(values[:6]), atol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(6), atol=1e-10)


def test_equals_the_covariance_method(spark):
    rng = np.random.default_rng(5)
    floats = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(floats)]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"),
           (903, [float("inf")] * 12, "x"), (904, [1e300] * 12, "x"), (905, [1.0], "x"), (906, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, component string")
    out = whiten(table.repartition(5), fixed_point(F.col("embedding"))).toPandas()
    x = np.floor(floats * 1024).astype(int) + 100_000
    expected, share = directly(x, 8)
    found = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-8)
    assert np.allclose(out.drop_duplicates("component").sort_values("component").explained, share)
    assert out.identity_error.max() < 1e-10 and set(out.n) == {300}
    sums = [sum(int(v) for v in column) for column in x.T]
    exact = {i: sum((300 * int(v) - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert dict(zip(out.vec_id, out.deviation)) == exact


def test_few_and_equal_vectors(spark):
    schema = "vec_id bigint, x array<bigint>"
    assert whiten(spark.createDataFrame([], schema), F.col("x")).count() == 0
    same = whiten(spark.createDataFrame([(1, [5, 7]), (1, [5, 7])], schema), F.col("x")).collect()
    assert len(same) == 4 and {(r.whitened, r.deviation, r.explained) for r in same} == {(None, 0, 0.0)}
    line = whiten(spark.createDataFrame([(1, [0, 0]), (None, [2, 2])], schema), F.col("x")).collect()
    assert sorted(abs(r.whitened) for r in line if r.component == 1) == pytest.approx([1, 1])
    assert {r.whitened for r in line if r.component == 2} == {None}
    far = whiten(spark.createDataFrame([(1, [0]), (2, [2 ** 40])], schema), F.col("x")).collect()
    assert {r.deviation for r in far} == {None}
