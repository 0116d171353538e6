from contextlib import closing
from datetime import datetime

from pyspark.sql import functions as F

from adreach.plans.experiments import ABLATION_RUNS, Experiment


def test_vectors_are_made_only_for_the_rows_of_a_split(spark):
    rows = [(i, "val" if i % 4 == 0 else "train", f"vote now {i % 3}", f"s{i % 2}", "Ohio", datetime(2022, 1, 1), float(i)) for i in range(12)]
    table = spark.createDataFrame(rows, "row_no long, split string, text string, sponsor string, state string, delivery_start timestamp, log_impressions_mid double")
    with closing(Experiment(table)) as exp:
        whole, width = exp.assembled(ABLATION_RUNS[2])
        *parts, same = exp.split_features(ABLATION_RUNS[2])
        assert same == width
        for split, part in zip(("train", "val"), parts):
            expected = whole.filter(F.col("split") == split)
            assert sorted(map(str, part.select("row_no", "features").collect())) == sorted(map(str, expected.select("row_no", "features").collect()))
            plan = part.select("features")._jdf.queryExecution().optimizedPlan().toString()
            assert 0 <= plan.index("AS features") < plan.index("Filter")
