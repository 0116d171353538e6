import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from adreach.models.trees import fit_boosted_trees, fit_calibrated_trees


def test_all_rounds_run_on_all_rows_and_beat_the_mean(spark):
    rng = np.random.default_rng(5)
    x = rng.random((10_500, 3))
    y = 3.0 * (x[:, 0] > 0.5) + x[:, 1] + rng.normal(0, 0.1, 10_500)
    df = spark.createDataFrame([(Vectors.dense(a.tolist()), float(b)) for a, b in zip(x, y)], ["features", "label"])
    model = fit_boosted_trees(df, rounds=6, learning_rate=0.3, min_leaf=5)
    assert model.getNumTrees == 6
    assert all(tree.toDebugString.count("Predict") <= 31 for tree in model.trees)
    scored = model.transform(df).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse")).first()
    assert scored["rmse"] < 0.5 * float(np.std(y))


def test_trees_count_only_as_far_as_held_out_rows_bear_them_out(spark):
    rng = np.random.default_rng(8)
    x, noise = rng.random((1000, 3)), rng.normal(0, 1, 1000)
    x[:, 0] = x[:, 0].round()
    rows = [(i, Vectors.dense(a.tolist()), float(4 * (a[0] > 0.5)), float(e)) for i, (a, e) in enumerate(zip(x, noise))]
    df = spark.createDataFrame(rows, ["row_no", "features", "step", "noise"])
    sure = fit_calibrated_trees(df, label_col="step", rounds=3)
    assert sure.share > 0.95
    assert sure.predict(df).filter("abs(prediction - step) > 0.2").isEmpty()
    unsure = fit_calibrated_trees(df, label_col="noise", rounds=3)
    assert unsure.share < 0.3
    one = fit_calibrated_trees(df.limit(1), label_col="step")
    assert one.model is None and one.predict(df).select("prediction").distinct().count() == 1
