import os

import numpy as np
from pyspark.ml.linalg import Vectors

from adreach.features.svd import fit_svd


def test_singular_values_and_projection_match_numpy(spark):
    rng = np.random.default_rng(11)
    n, d, k = 80, 40, 5
    X = rng.random((n, d)) * (rng.random((n, d)) < 0.3)
    X[:, :3] *= 5.0  # a few strong directions
    rows = []
    for i in range(n):
        idx = np.nonzero(X[i])[0]
        rows.append((i, Vectors.sparse(d, idx.tolist(), X[i, idx].tolist())))
    df = spark.createDataFrame(rows, ["row_no", "tfidf"]).repartition(3)
    model = fit_svd(df, "tfidf", d, k=k)
    u, s, vt = np.linalg.svd(X, full_matrices=False)
    assert np.allclose(model.singular_values, s[:k], rtol=1e-9)
    scores = {r["row_no"]: r["svd"].toArray() for r in model.project(df, "row_no", "tfidf").collect()}
    expected = X @ model.basis
    for i in range(n):
        assert np.allclose(scores[i], expected[i], atol=1e-9)
    # The leading basis vectors span numpy's directions (up to sign); all are orthonormal.
    assert np.allclose(np.abs(np.sum(model.basis[:, :3] * vt[:3].T, axis=0)), 1.0, atol=1e-6)
    assert np.allclose(model.basis.T @ model.basis, np.eye(k), atol=1e-9)


def test_close_values_are_found_and_components_end_at_the_rank(spark):
    rng = np.random.default_rng(5)
    X = rng.random((300, 240)) * (rng.random((300, 240)) < 0.1)
    repeated = np.vstack([X[:60], X[:60]])  # 120 rows of rank 60

    def values(rows, k):
        data = [(i, Vectors.dense(r)) for i, r in enumerate(rows.tolist())]
        return fit_svd(spark.createDataFrame(data, ["row_no", "tfidf"]).repartition(4), "tfidf", 240, k=k).singular_values

    assert np.allclose(values(X, 100), np.linalg.svd(X, compute_uv=False)[:100], rtol=1e-6)
    exact = np.linalg.svd(repeated, compute_uv=False)[:60]
    assert np.allclose(values(repeated, 100), exact, rtol=1e-6) and len(values(repeated, 100)) == 60


def test_values_stay_right_when_the_basis_is_cut_back(spark):
    rng = np.random.default_rng(7)
    X = rng.standard_normal((200, 150))  # values lie close together, so many steps are needed
    df = spark.createDataFrame([(f"ad {i}", Vectors.dense(r)) for i, r in enumerate(X.tolist())], ["id", "tfidf"])
    model = fit_svd(df, "tfidf", 150, k=8, block=4)
    assert np.allclose(model.singular_values, np.linalg.svd(X, compute_uv=False)[:8], rtol=1e-5)
    scores = {r["id"]: r["svd"].toArray() for r in model.project(df, "id", "tfidf").collect()}
    assert all(np.allclose(scores[f"ad {i}"], X[i] @ model.basis) for i in range(200))


def test_the_driver_keeps_no_directions_of_past_passes(spark):
    X = np.random.default_rng(9).random((50, 20))
    df = spark.createDataFrame([(Vectors.dense(r),) for r in X.tolist()], ["tfidf"])
    before = set(os.listdir(spark.sparkContext._temp_dir))
    fit_svd(df, "tfidf", 20, k=3, block=2)
    assert set(os.listdir(spark.sparkContext._temp_dir)) <= before
