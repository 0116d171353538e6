"""Penalised least squares on Spark ML with penalties matched to the textbook objectives.

Spark's ``LinearRegression`` minimises ``(1/2n) RSS + regParam * ((1 - e)/2 |w|^2 + e |w|_1)``
after dividing the label by its sample standard deviation ``sigma``; with
``standardization=False`` the penalty applies to the unscaled coefficients. The
conversions below make Spark's optimum the optimum of:

* ridge: ``RSS + alpha |w|^2`` -> ``regParam = alpha * sigma / n``, ``e = 0``;
* lasso: ``(1/2n) RSS + alpha |w|_1`` -> ``regParam = alpha``, ``e = 1``;
* elastic net: ``(1/2n) RSS + alpha r |w|_1 + alpha (1 - r)/2 |w|^2`` ->
  ``regParam = alpha r + alpha (1 - r) sigma``, ``e = alpha r / regParam``.

The intercept is free and unpenalised. The solver is pinned to L-BFGS / OWL-QN
(``normal`` would need the population deviation). A constant label (``sigma = 0``)
gives the mean model. Each L-BFGS iteration is one distributed aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITER = 2000
TOL = 1e-6


@dataclass
class FittedLinear:
    """A fitted linear model, or the training mean when the label is constant."""

    model: LinearRegressionModel | None
    mean: float
    iterations: int

    def predict(self, df: DataFrame, features_col: str = "features", out_col: str = "prediction") -> DataFrame:
        if self.model is None:
            return df.withColumn(out_col, F.lit(self.mean))
        return self.model.copy().setFeaturesCol(features_col).setPredictionCol(out_col).transform(df)


def label_moments(train: DataFrame, label_col: str) -> tuple[int, float, float]:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.avg(label_col).alias("m"), F.stddev_samp(label_col).alias("s")).first()
    return int(row["n"]), float(row["m"] or 0.0), float(row["s"] or 0.0)


def _fit(train: DataFrame, features_col: str, label_col: str, reg: float, enet: float, max_iter: int, tol: float, moments) -> FittedLinear:
    n, mean, sigma = moments
    if n == 0:
        raise ValueError("empty training set")
    if sigma == 0.0:
        return FittedLinear(None, mean, 0)
    lr = LinearRegression(
        featuresCol=features_col, labelCol=label_col, regParam=reg(n, sigma) if callable(reg) else reg,
        elasticNetParam=enet(n, sigma) if callable(enet) else enet, standardization=False, fitIntercept=True,
        solver="l-bfgs", maxIter=max_iter, tol=tol,
    )
    model = lr.fit(train)
    return FittedLinear(model, mean, model.summary.totalIterations)


def fit_lasso(train: DataFrame, features_col: str = "features", label_col: str = "label", alpha: float = 0.001,
              max_iter: int = MAX_ITER, tol: float = TOL) -> FittedLinear:
    """Minimise ``(1/2n) RSS + alpha * |w|_1``."""
    m = label_moments(train, label_col)
    return _fit(train, features_col, label_col, alpha, 1.0, max_iter, tol, m)


def fit_elastic_net(train: DataFrame, features_col: str = "features", label_col: str = "label", alpha: float = 0.001,
                    l1_ratio: float = 0.5, max_iter: int = MAX_ITER, tol: float = TOL) -> FittedLinear:
    """Minimise ``(1/2n) RSS + alpha r |w|_1 + alpha (1 - r)/2 |w|^2``."""
    m = label_moments(train, label_col)

    def reg(n: int, s: float) -> float:
        return alpha * l1_ratio + alpha * (1.0 - l1_ratio) * s

    def enet(n: int, s: float) -> float:
        return alpha * l1_ratio / reg(n, s)

    return _fit(train, features_col, label_col, reg, enet, max_iter, tol, m)
