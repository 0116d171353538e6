import hashlib
import math
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_analysis import PlainModel, correlation

from adreach.operators.repair import repair_names
from adreach.operators.variance import group_variance
from adreach.plans.preparation import modelling_table


@pytest.fixture(scope="module")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def known_rows(spark, small_dir):
    return modelling_table(spark, small_dir, ("train", "val")).collect()


def plain_scores(fitted, scored):
    """Rank correlation and error of the plain model; both null without rows."""
    if not fitted or not scored:
        return None, None
    model = PlainModel(fitted)
    got, y = [model.predict(r["text"]) for r in scored], [r["log_impressions_mid"] for r in scored]
    return correlation([round(g, 4) for g in got], y), math.sqrt(np.mean((np.array(got) - y) ** 2))


def same(got, expected):
    return got == expected if expected is None or got is None else got == pytest.approx(expected, abs=0.01)


def test_variance_within_groups(spark):
    rows = [("x", 1.0), ("x", 3.0), ("y", 10.0), ("y", 12.0), ("y", 14.0), ("single", 99.0), (None, 5.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "k string, y double").withColumn("alone", F.monotonically_increasing_id())
    equal = F.when(F.col("y").isin(5.0, 6.0), F.lit(None)).otherwise(F.when(F.col("k") == "x", F.col("k")))
    found = {r["factor"]: r for r in group_variance(df, "y", {"k": F.col("k"), "alone": F.col("alone").cast("string"), "x": equal}).collect()}
    # Squares inside: 2 for x and 8 for y, over 5 ads less 2 groups; all five around their mean 8: 130 / 4.
    within = 10 / 3
    assert (found["k"]["groups"], found["k"]["ads"]) == (2, 5)
    assert found["k"]["within_sd"] == pytest.approx(math.sqrt(within)) and found["k"]["share"] == pytest.approx(1 - within / 32.5)
    assert tuple(found["alone"])[1:] == (0, 0, None, None)
    assert found["x"]["share"] == pytest.approx(0)
    constant = spark.createDataFrame([("a", 0.1)] * 3, "k string, y double")
    assert tuple(group_variance(constant, "y", {"k": F.col("k")}).first()) == ("k", 1, 3, 0.0, None)


def test_links_give_way_to_the_latest_name_of_the_page(spark):
    day = [datetime(2023, 1, d) for d in range(1, 5)]
    # Made-up log rows: the newest name of page 1 is a link, and page 2 has two names at one time.
    log = spark.createDataFrame(
        [("1", "Old", day[0]), ("1", "New", day[1]), ("1", "https://x.example", day[2]), ("2", "b", day[0]), ("2", "B", day[0]), ("", "Nobody", day[3]), ("3", None, day[0]), ("4", "Late", None), ("4", "Dated", day[0])],
        "page_id string, page_name string, fetched_at timestamp",
    )
    ads = [("WWW.a.example", "1", "New"), (" Http://a", "2", "B"), ("  ", "", "  "), (None, "3", None), ("Real", "1", "Real"), ("httpster", "1", "httpster"), (None, "4", "Dated"), ("https://a", None, "https://a")]
    df = spark.createDataFrame([(i, s, p) for i, (s, p, _) in enumerate(ads)], "row_no int, sponsor string, page_id string")
    found = {r["row_no"]: (r["name"], r["repaired"]) for r in repair_names(df, log.unionAll(log)).collect()}
    assert found == {i: (name, name != s) for i, (s, _, name) in enumerate(ads)}
