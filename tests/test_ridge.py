import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from adreach.models.ridge import fit_ridge_cg


def _closed_form(X, y, alpha):
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    return w, y.mean() - X.mean(0) @ w


@pytest.mark.parametrize("alpha", [0.1, 1.0, 10.0])
def test_ridge_matches_closed_form_on_sparse_rows(spark, alpha):
    rng = np.random.default_rng(3)
    n, d = 120, 30
    X = rng.random((n, d)) * (rng.random((n, d)) < 0.15)
    X[5] = 0.0  # a row with no features at all
    y = X @ rng.normal(size=d) + rng.normal(0, 0.1, n) + 4.0
    rows = []
    for i in range(n):
        idx = np.nonzero(X[i])[0]
        rows.append((i, Vectors.sparse(d, idx.tolist(), X[i, idx].tolist()), float(y[i])))
    df = spark.createDataFrame(rows, ["i", "features", "label"]).repartition(3)
    fit = fit_ridge_cg(df, d, alpha=alpha, tol=1e-10)
    w, b = _closed_form(X, y, alpha)
    assert np.abs(fit.coefficients - w).max() < 1e-6
    assert fit.intercept == pytest.approx(b, abs=1e-6)
    pred = fit.predict(df.filter("i = 0")).select("prediction").collect()
    assert pred[0]["prediction"] == pytest.approx(float(X[0] @ w + b), abs=1e-6)


def test_ridge_rejects_empty_training_set(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 1.0)], ["features", "label"]).filter("label > 5")
    with pytest.raises(ValueError):
        fit_ridge_cg(df, 1)


def test_features_that_go_along_with_all_others_cost_few_passes(spark):
    rng = np.random.default_rng(8)
    n, d = 600, 150
    X = rng.random((n, d)) * (rng.random((n, d)) < 0.1)
    X[:, :5] = X[:, 5:].sum(axis=1, keepdims=True) * [5, 4, 3, 2, 1] + rng.normal(0, 0.05, (n, 5))  # such as lengths of the text
    y = X @ rng.normal(size=d) + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(Vectors.dense(x), float(v)) for x, v in zip(X.tolist(), y)], ["features", "label"]).repartition(3)
    fit = fit_ridge_cg(df, d, tol=1e-9)
    w, b = _closed_form(X, y, 1.0)
    assert np.abs(fit.coefficients - w).max() < 1e-6 and fit.intercept == pytest.approx(b, abs=1e-6)
    assert fit.iterations <= 30
