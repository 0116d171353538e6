"""Preparation of a small made-up export, against values worked out by hand."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adreach.operators.prepare import resolve_ad_columns, select_split
from adreach.plans import preparation

FIELDS = "row_no long, ad_creative_body string, page_name string, ad_delivery_start_time string, impressions string, spend string, state string"
LONG = "Vote for better schools and safer roads"
CHECKED = [
    (0, f"{LONG}\n https://x.example/a ", "Ann", "2022-03-01", "1,000 - 1,999", "{'lower_bound': '100', 'upper_bound': '199'}", "[{'region': 'Texas'}]"),
    (1, "Vote now https://x.example/a-long-link", "Ann", "2022-03-01", "1000-1999", None, None),
    (2, "Vote", "Ann", None, None, None, None),
    (3, LONG, "Ann", "soon", "1000-1999", None, None),
    (4, LONG, "Ann", "2021-12-31", "1000-1999", None, None),
    (5, LONG, None, "2023-12-31T23:59:59+0000", "500", None, None),
    (6, "ABCDEFGHIJ  klmnopqrs", "Bo", "2022-01-01", "200-300", "10-30", "Ohio"),
    (7, "ABCDEFGHIJ  klmnopqr", "Bo", "2022-01-01", "200-300", "10-30", "Ohio"),
    (8, LONG, "Bo", "2024-01-01", "200-300", None, "Ohio"),
]
MANY = [(n, LONG, "Cy", "2022-05-06", "9-11", "1-3", "Utah") for n in range(100, 160)]
KEPT = {
    0: (LONG.lower(), "Ann", "Texas", 1499.5, 149.5, datetime(2022, 3, 1)),
    5: (LONG.lower(), None, "unknown", 500.0, None, datetime(2023, 12, 31, 23, 59, 59)),
    6: ("abcdefghij klmnopqrs", "Bo", "Ohio", 250.0, 20.0, datetime(2022, 1, 1)),
    **{row[0]: (LONG.lower(), "Cy", "Utah", 10.0, 2.0, datetime(2022, 5, 6)) for row in MANY},
}


def bucket(row_no):
    text, sponsor, *_, start = KEPT[row_no]
    key = f"{row_no}|{text}|{sponsor or 'nan'}|{start:%Y-%m-%d %H:%M:%S}"
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100


def split(row_no):
    return "train" if bucket(row_no) < 70 else "val" if bucket(row_no) < 85 else "test"


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    spark.createDataFrame(CHECKED + MANY, FIELDS).write.parquet(f"{folder}/ads_export.parquet")
    return folder


def by_row(df, *columns):
    return {r["row_no"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_prepared_rows_and_their_split(spark, export):
    start = F.date_format("delivery_start", "yyyy-MM-dd HH:mm:ss").alias("start")
    table = preparation.prepare_ads_job(spark, export).select("*", start)
    got = by_row(table, "text", "sponsor", "state", "impressions_mid", "spend_mid", "start", "split")
    assert got == {n: (*row[:-1], str(row[-1]), split(n)) for n, row in KEPT.items()}
    logs = by_row(table, "log_impressions_mid")
    assert logs == pytest.approx({n: math.log(1 + row[3]) for n, row in KEPT.items()})


def test_stored_table_keeps_types_and_rows(spark, export):
    table = preparation.read_processed_job(spark, export)
    assert dict(table.dtypes)["delivery_start"] == "timestamp"
    assert by_row(table, "sponsor", "split") == {n: (row[1], split(n)) for n, row in KEPT.items()}
    assert by_row(preparation.write_processed_table_job(spark, export), "split") == {n: split(n) for n in KEPT}


def test_each_rejected_row_has_its_first_failed_rule(spark, export):
    assert by_row(preparation.prepare_rejects_job(spark, export), "reason") == {
        1: "short_text", 2: "no_target", 3: "bad_date", 4: "out_of_window", 7: "short_text", 8: "out_of_window",
    }


def test_split_buckets_and_counts(spark, export):
    assert by_row(preparation.assign_split_job(spark, export), "bucket", "split") == {n: (bucket(n), split(n)) for n in KEPT}
    labels = [split(n) for n in KEPT]
    counts = {r["split"]: r["n"] for r in preparation.split_counts_job(spark, export).collect()}
    assert counts == {s: labels.count(s) for s in ("train", "val", "test")}
    assert by_row(preparation.select_split_job(spark, export), "split") == {n: split(n) for n in KEPT if split(n) != "test"}


def test_an_empty_split_is_refused(spark):
    rows = spark.createDataFrame([("train", None)], "split string, text string")
    with pytest.raises(ValueError, match="val split is empty"):
        select_split(rows)
    assert select_split(rows, check=False).first()["text"] == ""


def test_single_filters(spark, export):
    every = {row[0] for row in CHECKED + MANY}
    assert set(by_row(preparation.drop_missing_target_job(spark, export), "impressions_mid")) == every - {2}
    assert set(by_row(preparation.filter_min_text_length_job(spark, export), "text")) == every - {1, 2, 7}
    assert set(by_row(preparation.filter_year_window_job(spark, export), "delivery_start")) == every - {2, 3, 4, 8}


def test_midpoints_and_their_logs(spark, export):
    mids = by_row(preparation.range_midpoint_job(spark, export), "impressions_mid", "spend_mid")
    assert {n: mids[n] for n in (0, 2, 5, 6)} == {0: (1499.5, 149.5), 2: (None, None), 5: (500.0, None), 6: (250.0, 20.0)}
    logs = by_row(preparation.log_measures_job(spark, export), "log_impressions_mid", "log_spend_mid")
    assert logs[6] == pytest.approx((math.log(251), math.log(21)))
    assert logs[2] == (None, None)


def test_roles_are_found_under_other_names(spark):
    rows = spark.createDataFrame([(1, "t", "9", "p")], "row_no long, Message string, impression_range string, Byline string")
    found = resolve_ad_columns(rows).first().asDict()
    assert found == {"row_no": 1, "text": "t", "sponsor": "p", "date": None, "impressions": "9", "spend": None, "state": "unknown"}
    with pytest.raises(ValueError, match="no column for text"):
        resolve_ad_columns(rows.drop("Message"))
