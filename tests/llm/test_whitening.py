import numpy as np
import pytest

from cartwheel.llm.singular_values import principal_axes
from cartwheel.llm.whitening import whiten

RNG = np.random.default_rng(0)
TURN, OTHER = (np.linalg.qr(RNG.normal(size=(20, 20)))[0] for _ in range(2))


@pytest.mark.parametrize("matrix", [
    RNG.normal(size=(30, 30)), np.eye(5), np.ones((6, 6)), np.array([[3.0]]), np.zeros((4, 4)),
    RNG.normal(size=(30, 30)) * np.logspace(0, -12, 30),
    TURN @ np.diag(np.repeat([3, 2, 1, 0.5], 5)) @ OTHER,
    TURN @ np.diag(np.repeat([3, 2, 1, 0.5], 5) + 1e-10 * RNG.normal(size=20)) @ OTHER,
    np.linalg.cholesky(np.diag(np.abs(np.arange(21) - 10.0) + 3) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)).T,
], ids=["any", "identity", "ones", "single", "zero", "graded", "repeated", "clustered", "pairs"])
def test_singular_values_and_vectors(matrix):
    values, axes = principal_axes(matrix, len(matrix))
    k, scale = axes.shape[1], max(values[0], 1e-9)
    assert k == np.linalg.matrix_rank(matrix, tol=1e-14 * scale)
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False) ** 2, rtol=0, atol=1e-13 * scale)
    assert np.allclose(axes.T @ axes, np.eye(k), rtol=0, atol=1e-13)
    assert np.allclose(matrix.T @ (matrix @ axes), axes * values[:k], rtol=0, atol=1e-13 * scale)


def expected(vectors, components):
    x = np.floor(64 * np.asarray(vectors, float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return [sum(int(a) ** 2 for a in row) for row in n * x - sums], centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def compare(spark_rows, vectors, components):
    deviation, whitened, explained = expected(vectors, components)
    rows = sorted(spark_rows, key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in rows] == [(i, j + 1) for i in range(len(vectors)) for j in range(components)]
    assert {r.n for r in rows} == {len(vectors)}
    assert [r.deviation for r in rows[::components]] == deviation
    found = np.array([r.whitened for r in rows]).reshape(-1, components)
    assert np.allclose(found * np.sign((found * whitened).sum(0)), whitened, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:components]], explained, rtol=1e-9)
    assert rows[0].identity_error < 1e-9
    assert np.allclose(found.T @ found / len(found), np.eye(components), atol=1e-9)


def test_equals_eigenvectors_of_the_covariance(spark):
    vectors = (RNG.normal(size=(400, 8)) @ RNG.normal(size=(8, 8)) + 5).round(3).tolist()
    vectors[7] = vectors[8]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>").repartition(5)
    compare(whiten(rows, components=4).collect(), np.array(vectors, np.float32), 4)


def test_stored_table(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = [r.embedding for r in table.orderBy("vec_id").collect()]
    compare(whiten(table).collect(), vectors, 32)


def test_odd_rows(spark):
    schema = "vec_id bigint, embedding array<float>, n int, key int, vector int, component int"
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [1.0, 2.0, 3.0]]
    good = [[0.0, 1.0], [1.0, 1.0], [1.0, 1.0], [3.0, 1.0]]
    rows = spark.createDataFrame([(i % 7 or None, v, 0, 0, 0, 0) for i, v in enumerate(good + odd)], schema)
    found = whiten(rows).collect()
    # The second entry never varies, so there is one component. Repeated rows count.
    assert sorted((r.component, r.n, r.explained) for r in found) == [(1, 4, 1.0)] * 4
    assert sorted(r.deviation for r in found) == sorted((4 * 64 * x - 64 * 5) ** 2 for x in (0, 1, 1, 3))
    assert whiten(rows.where("embedding is null")).collect() == []
    assert whiten(rows.limit(1)).collect() == []
