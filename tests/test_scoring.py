import math

import numpy as np
import pytest

from adreach.operators.scoring import average_rank, rmse, spearman


def _avg_ranks(values):
    order = sorted(values)
    out = []
    for v in values:
        first = order.index(v)
        count = order.count(v)
        out.append(first + (count + 1) / 2.0)
    return out


def test_average_rank_matches_brute_force_with_ties_and_nulls(spark):
    vals = [3.0, 1.0, 3.0, 2.0, None, 3.0, -1.5, 2.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, y double")
    got = {r["i"]: r["rank"] for r in average_rank(df, "y", buckets=3).collect()}
    present = [v for v in vals if v is not None]
    expected = dict(zip([i for i, v in enumerate(vals) if v is not None], _avg_ranks(present)))
    assert got[4] is None
    for i, r in expected.items():
        assert got[i] == pytest.approx(r)


def test_spearman_matches_pearson_of_average_ranks(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 6, 200).astype(float)
    p = y + rng.normal(0, 2, 200).round(0)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    got = spearman(df, "y", "p", buckets=5).first()["spearman"]
    ry, rp = np.array(_avg_ranks(list(y))), np.array(_avg_ranks(list(p)))
    assert got == pytest.approx(np.corrcoef(ry, rp)[0, 1], abs=1e-9)


def test_spearman_is_null_for_constant_prediction(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "y double, p double")
    assert spearman(df, "y", "p").first()["spearman"] is None


def test_rmse(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "y double, p double")
    assert rmse(df, "y", "p").first()["rmse"] == pytest.approx(math.sqrt((1 + 4) / 2))
