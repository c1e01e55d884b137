import numpy as np
import pytest
from pyspark.sql import types as T

from gridcast.llm.whitening import eigenvalues_above, largest_components, whiten

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("white", T.StringType())])


@pytest.mark.parametrize("values", [
    np.arange(1, 31.0), np.repeat([5.0, 3.0, 1.0], 12), 10.0 ** -np.arange(12), np.r_[np.ones(20), np.zeros(10)],
    np.r_[1000, 1 + 1e-12 * np.arange(30)], [2.0], np.full(40, 7.0),
])
def test_components_match_a_dense_solver(values):
    values = np.sort(values)[::-1]
    random = np.random.default_rng(4)
    turn, _ = np.linalg.qr(random.standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_components(matrix, 16)
    wanted = values[:16][values[:16] > 1e-13 * values.sum() * len(values)]
    np.testing.assert_allclose(found, wanted, atol=1e-12 * values.max())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())


def test_counts_of_larger_eigenvalues():
    random = np.random.default_rng(5)
    for n in (1, 2, 7, 30):
        a = random.standard_normal((n, n))
        a += a.T
        # Zeros on the diagonal force pivots of two rows.
        np.fill_diagonal(a, 0)
        for value in (-1.3, 0.0, 0.7):
            assert eigenvalues_above(a, value) == (np.linalg.eigvalsh(a) > value).sum()


def test_whitened_vectors_match_a_plain_version(spark):
    random = np.random.default_rng(6)
    vectors = (random.standard_normal((300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    vectors[100:180] = vectors[3]
    rows = [(i, v.tolist(), "w") for i, v in enumerate(vectors)]
    # Rows to drop, and one whose id is null.
    rows += [(900, None, None), (901, [None] + [0.5] * 19, None), (902, [float("nan")] * 20, None), (903, [float("inf")] * 20, None),
             (904, [0.5], None), (905, [], None), (None, vectors[0].tolist(), None), (7, vectors[7].tolist(), None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas()

    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    white = (x - sums / n) @ axes / np.sqrt(values)

    assert len(found) == 302 * 16 and found["vec_id"].isna().sum() == 16
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-10
    once = found.dropna().drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    np.testing.assert_allclose(np.abs(once["whitened"].to_numpy().reshape(300, 16)), np.abs(white), atol=1e-9)
    np.testing.assert_allclose(once["explained"].to_numpy()[:16], values / np.trace(covariance), rtol=1e-10)
    assert (once["deviation"].to_numpy().reshape(300, 16)[:, 0] == ((n * x - sums) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)], [(1, [float("nan")], None)]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
