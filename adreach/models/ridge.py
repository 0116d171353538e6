"""Ridge regression solved by preconditioned conjugate gradients over cached row blocks.

Minimises ``|y - X w - b|^2 + alpha |w|^2`` with a free, unpenalised intercept and
unscaled features, which is the centred system

    (Xc' Xc + alpha I) w = Xc' yc,   b = mean(y) - mean(X) . w

where ``Xc`` and ``yc`` are centred. ``Xc`` is never formed: centring is applied
to the products, so sparse rows stay sparse.

Spark's ``LinearRegression`` optimises in internally scaled feature space, where
the penalty on rare terms becomes very large and L-BFGS needs thousands of
passes over the data. Conjugate gradients on the unscaled system with a Jacobi
(diagonal) preconditioner converge in tens of passes instead.

The ``HEAVY`` features of largest variance, such as text lengths or the commonest terms,
go along with many others and slow the steps down most. They are eliminated exactly, as
the intercept is: for given other weights their best weights have a closed form. The steps
then solve what is left (the Schur complement), which takes about half as many passes.

Work layout:

* each partition turns its rows once into blocks of flat numpy arrays
  (columns and values row by row, plus labels); the blocks are persisted;
* one pass gathers the count, sums, diagonal of ``X'X`` and ``X'y``, a second one the
  products of the heavy features with all features;
* each iteration broadcasts the direction vector (one entry per feature, so
  bounded by the vocabulary cap, not by the data) and sums ``X' (X p)`` over
  the blocks with ``treeAggregate``.

The fitted model is a Spark ML ``LinearRegressionModel``, so prediction runs on
the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from adreach.models.blocks import row_blocks, row_numbers, summed, summed_matrix, times, transpose_times

TOL = 1e-6
MAX_ITER = 1000
HEAVY = 64
# Entries of a block that are paired with the heavy ones of their rows at a time.
PAIRED_ENTRIES = 1 << 15


@dataclass
class RidgeFit:
    """Coefficients, intercept and the number of conjugate-gradient iterations used."""

    coefficients: np.ndarray
    intercept: float
    iterations: int
    model: LinearRegressionModel

    def predict(self, df: DataFrame, features_col: str = "features", out_col: str = "prediction") -> DataFrame:
        return self.model.copy().setFeaturesCol(features_col).setPredictionCol(out_col).transform(df)


def _moments(block):
    sizes, cols, vals, y, d = block
    n = len(y)
    sx = np.bincount(cols, weights=vals, minlength=d)
    sxx = np.bincount(cols, weights=vals * vals, minlength=d)
    sxy = np.bincount(cols, weights=vals * np.repeat(y, sizes), minlength=d)
    return np.array([n, y.sum()]), sx, sxx, sxy


def _add_moments(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] + b[3]


def _gram_product(block, p: np.ndarray) -> np.ndarray:
    """``X' (X p)`` of one block (uncentred)."""
    return transpose_times(block, times(block, p), len(p))


def _heavy_products(block, heavy: np.ndarray) -> np.ndarray:
    """``X' X[:, heavy]`` of one block (uncentred), from the pairs of entries within each row."""
    _, cols, vals, y, d = block
    rows = row_numbers(block)
    place = np.full(d, -1)
    place[heavy] = np.arange(len(heavy))
    chosen = np.flatnonzero(place[cols] >= 0)
    chosen = chosen[np.argsort(rows[chosen], kind="stable")]
    own, weights = place[cols[chosen]], vals[chosen]
    sizes = np.bincount(rows[chosen], minlength=len(y))
    starts = np.cumsum(sizes) - sizes
    total = np.zeros(d * len(heavy))
    for at in range(0, len(rows), PAIRED_ENTRIES):
        part = slice(at, at + PAIRED_ENTRIES)
        repeats = sizes[rows[part]]
        ends = np.cumsum(repeats)
        partner = np.arange(ends[-1]) + np.repeat(starts[rows[part]] - ends + repeats, repeats)
        pairs = np.repeat(cols[part].astype(np.int64) * len(heavy), repeats) + own[partner]
        total += np.bincount(pairs, weights=np.repeat(vals[part], repeats) * weights[partner], minlength=len(total))
    return total.reshape(d, len(heavy))


def _jvm_model(spark, coefficients: np.ndarray, intercept: float) -> LinearRegressionModel:
    sc = spark.sparkContext
    jvec = _py2java(sc, Vectors.dense(coefficients.tolist()))
    jmodel = sc._jvm.org.apache.spark.ml.regression.LinearRegressionModel("ridge_cg", jvec, float(intercept))
    return LinearRegressionModel(jmodel)


def fit_ridge_cg(
    train: DataFrame,
    n_features: int,
    features_col: str = "features",
    label_col: str = "label",
    alpha: float = 1.0,
    tol: float = TOL,
    max_iter: int = MAX_ITER,
    fits: int = 1,
) -> RidgeFit:
    """Fit ridge; stops when the preconditioned residual falls below ``tol`` times its start.

    ``n_features`` is the vector width (the vocabulary size plus any extra blocks).
    Rows with a null label are ignored. Raises ``ValueError`` on an empty set.
    ``fits`` is the number of fits that run at the same time.
    """
    d = int(n_features)
    sc = train.sparkSession.sparkContext
    blocks = row_blocks(train, features_col, d, label_col, fits)
    try:
        zero = (np.zeros(2), np.zeros(d), np.zeros(d), np.zeros(d))
        (n, sy), sx, sxx, sxy = summed(blocks, zero, lambda acc, b: _add_moments(acc, _moments(b)), _add_moments)
        if n == 0:
            raise ValueError("empty training set")
        mx, my = sx / n, sy / n
        rhs = sxy - n * mx * my
        diag = sxx - n * mx * mx + alpha
        heavy = np.argsort(-diag, kind="stable")[:HEAVY]
        bh = sc.broadcast(heavy)
        try:
            coupling = summed_matrix(blocks, (d, len(heavy)), lambda b: _heavy_products(b, bh.value))
        finally:
            bh.destroy()
        coupling -= n * np.outer(mx, mx[heavy])
        coupling[heavy, np.arange(len(heavy))] += alpha
        inverse = np.linalg.pinv(coupling[heavy], hermitian=True)

        def reduced(v: np.ndarray) -> np.ndarray:
            """``v`` less what the heavy features take up of it; 0 at these."""
            left = v - coupling @ (inverse @ v[heavy])
            left[heavy] = 0.0
            return left

        diag = np.maximum(diag - ((coupling @ inverse) * coupling).sum(axis=1), np.maximum(alpha, 1e-12 * diag))
        precond = np.where(diag > 0, 1.0 / np.where(diag > 0, diag, 1.0), 1.0)

        def apply(p: np.ndarray) -> np.ndarray:
            bp = sc.broadcast(p)
            try:
                raw = summed(blocks, np.zeros(d), lambda acc, b: acc + _gram_product(b, bp.value), lambda a, b: a + b)
            finally:
                bp.destroy()
            return reduced(raw - n * mx * (mx @ p) + alpha * p)

        w = np.zeros(d)
        r = reduced(rhs)
        z = precond * r
        p = z.copy()
        rz = r @ z
        start = np.sqrt(abs(rz)) or 1.0
        iterations = 0
        while iterations < max_iter and np.sqrt(abs(rz)) > tol * start:
            ap = apply(p)
            step = rz / (p @ ap)
            w += step * p
            r -= step * ap
            z = precond * r
            rz_next = r @ z
            p = z + (rz_next / rz) * p
            rz = rz_next
            iterations += 1
        w[heavy] = inverse @ (rhs[heavy] - coupling.T @ w)
        intercept = float(my - mx @ w)
    finally:
        blocks.unpersist()
    return RidgeFit(w, intercept, iterations, _jvm_model(train.sparkSession, w, intercept))
