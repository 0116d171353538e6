import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from adreach.models.linear import fit_elastic_net, fit_lasso


def coordinate_descent(x, y, l1, l2, rounds=2000):
    """Minimise ``(1/2n) RSS + l1 |w|_1 + l2/2 |w|^2`` with a free intercept, one weight at a time."""
    xc, yc, w = x - x.mean(axis=0), y - y.mean(), np.zeros(x.shape[1])
    for _ in range(rounds):
        for j in range(len(w)):
            rest = yc - xc @ w + xc[:, j] * w[j]
            pull = xc[:, j] @ rest / len(y)
            w[j] = np.sign(pull) * max(abs(pull) - l1, 0) / (xc[:, j] @ xc[:, j] / len(y) + l2)
    return w, y.mean() - x.mean(axis=0) @ w


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.random((80, 6)) * [1, 2, 1, 5, 1, 1]
    y = 3 + x @ [2.0, 0, -1.0, 0.5, 0, 0.02] + rng.normal(0, 0.3, 80)
    frame = spark.createDataFrame([(Vectors.dense(a.tolist()), float(b)) for a, b in zip(x, y)], ["features", "label"])
    return x, y, frame


@pytest.mark.parametrize("fit, l1, l2", [(fit_lasso, 0.05, 0.0), (fit_elastic_net, 0.025, 0.025)])
def test_weights_are_those_of_coordinate_descent(data, fit, l1, l2):
    x, y, frame = data
    w, b = coordinate_descent(x, y, l1, l2)
    fitted = fit(frame, alpha=0.05)
    assert fitted.model.coefficients.toArray() == pytest.approx(w, abs=1e-4)
    assert fitted.model.intercept == pytest.approx(b, abs=5e-4)
    assert 0 < np.count_nonzero(w) < 6


def test_constant_label_gives_that_label(data):
    frame = data[2].selectExpr("features", "7D AS label")
    assert {r["prediction"] for r in fit_lasso(frame).predict(frame).collect()} == {7.0}
