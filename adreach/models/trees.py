"""Gradient-boosted regression trees (squared error) on dense features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_boosted_trees(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    rounds: int = 200,
    learning_rate: float = 0.05,
    max_depth: int = 4,
    max_bins: int = 255,
    min_leaf: int = 20,
    seed: int = 42,
) -> GBTRegressionModel:
    """Fit all rounds on all rows, whatever their number.

    Depth 4 allows up to 16 leaves; 255 bins per feature, at least 20 rows per leaf.
    Each round is a few distributed histogram aggregations.
    """
    return GBTRegressor(
        featuresCol=features_col, labelCol=label_col, maxIter=rounds, stepSize=learning_rate, maxDepth=max_depth,
        maxBins=max_bins, minInstancesPerNode=min_leaf, seed=seed, lossType="squared", subsamplingRate=1.0,
        featureSubsetStrategy="all", cacheNodeIds=True, checkpointInterval=10,
    ).fit(train)


@dataclass
class CalibratedTrees:
    """Boosted trees whose predictions keep only ``share`` of their distance from the training mean."""

    model: GBTRegressionModel | None
    mean: float
    share: float

    def predict(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("prediction", F.lit(self.mean))
        return self.model.transform(df).withColumn("prediction", self.mean + self.share * (F.col("prediction") - self.mean))


def fit_calibrated_trees(train: DataFrame, id_col: str = "row_no", features_col: str = "features", label_col: str = "label", **settings) -> CalibratedTrees:
    """Fit boosted trees on four fifths of the rows and trust them as far as the last fifth bears them out.

    ``share`` is the least-squares slope of the held-out labels on the predictions, both taken from the mean,
    less its standard error, and between 0 and 1. Trees that learned only noise so give the mean, trees that
    predict well stay nearly as they are. Rows are held out by hash of ``id_col``; if either part is empty,
    the mean is predicted. ``settings`` are those of :func:`fit_boosted_trees`.
    """
    held = F.pmod(F.xxhash64(id_col), F.lit(5)) == 0
    sizes = train.agg(F.count_if(held).alias("held"), F.count_if(~held).alias("fitted"), F.avg(label_col).alias("mean")).first()
    if not sizes["held"] or not sizes["fitted"]:
        return CalibratedTrees(None, sizes["mean"], 0.0)
    model = fit_boosted_trees(train.filter(~held), features_col, label_col, **settings)
    moved, off = F.col("prediction") - sizes["mean"], F.col(label_col) - sizes["mean"]
    sums = model.transform(train.filter(held)).agg(F.sum(moved * moved), F.sum(moved * off), F.sum(off * off)).first()
    if not sums[0]:
        return CalibratedTrees(model, sizes["mean"], 0.0)
    slope = sums[1] / sums[0]
    error = math.sqrt(max(sums[2] - slope * sums[1], 0.0) / max(sizes["held"] - 1, 1) / sums[0])
    return CalibratedTrees(model, sizes["mean"], min(max(slope - error, 0.0), 1.0))
