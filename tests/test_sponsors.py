import math

import pytest

from adreach.models.baselines import mean_baseline, sponsor_mean_baseline
from adreach.operators import sponsors

ROWS = [
    (1, "train", "a", "TX", 1.0, 5.0), (2, "train", "a", "TX", 3.0, None), (3, "train", "b", "TX", 8.0, 1.0), (4, "train", None, "OH", 4.0, None),
    (5, "train", "c", "OH", 4.0, 2.0), (6, "val", "a", "TX", 2.5, 7.0), (7, "val", "new", "TX", 5.0, None), (8, "val", None, "OH", 1.0, None),
    (9, "test", "a", "TX", 99.0, 1.0), (10, "val", "b", "UT", 6.0, None),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "row_no long, split string, sponsor string, state string, log_impressions_mid double, spend_mid double")


def test_means_and_counts_use_training_rows_only(table):
    assert tuple(sponsors.global_target_mean(table).first()) == (4.0, 5)
    assert sorted(map(tuple, sponsors.sponsor_target_mean(table).collect())) == [("a", 2.0, 2), ("b", 8.0, 1), ("c", 4.0, 1)]
    assert sorted(map(tuple, sponsors.sponsor_ad_counts(table).collect())) == [("a", 2), ("b", 1), ("c", 1)]


def test_top_sponsors_break_ties_by_name_and_mark_rows(table):
    top = sponsors.top_sponsors(sponsors.sponsor_ad_counts(table), 2)
    assert sorted((r["rank"], r["sponsor"], r["n"]) for r in top.collect()) == [(1, "a", 2), (2, "b", 1)]
    flags = {r["row_no"]: r["is_top"] for r in sponsors.flag_top_sponsors(table, top).collect()}
    assert flags == {1: 1.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 0.0, 6: 1.0, 7: 0.0, 8: 0.0, 10: 1.0}


def test_unknown_sponsors_get_the_overall_mean(table):
    found = {r["row_no"]: r["prediction"] for r in sponsors.lookup_sponsor_mean(table).collect()}
    assert found == {6: 2.0, 7: 4.0, 8: 4.0, 10: 8.0}


def test_reach_by_state_keeps_unnamed_sponsors_as_a_group(table):
    found = {(r["sponsor"], r["state"]): tuple(r)[2:] for r in sponsors.sponsor_reach_by_state(table).collect()}
    assert found[None, "OH"] == (2, 2.5, None)
    assert found["a", "TX"] == (4, 105.5 / 4, 13.0)
    assert len(found) == 6


def test_naive_baselines(table):
    mean = mean_baseline(table)
    assert (mean["n_train"], mean["n_val"], mean["spearman"]) == (5, 4, None)
    assert mean["rmse"] == pytest.approx(math.sqrt((1.5**2 + 1 + 9 + 4) / 4))
    by_sponsor = sponsor_mean_baseline(table)
    assert by_sponsor["rmse"] == pytest.approx(math.sqrt((0.5**2 + 1 + 9 + 4) / 4))
    # Ranks of the targets 2, 3, 1, 4 and of the predictions 1, 2.5, 2.5, 4.
    assert by_sponsor["spearman"] == pytest.approx(3.0 / math.sqrt(5 * 4.5))
    with pytest.raises(ValueError, match="val split is empty"):
        mean_baseline(table.filter("split <> 'val'"))
