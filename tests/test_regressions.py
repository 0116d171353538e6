import datetime

import pytest
from pyspark.sql import functions as F

from adreach.functions.parsing import parse_delivery_start
from adreach.operators.ordering import positions, running_total
from adreach.operators.prepare import find_column
from adreach.plans.preparation import modelling_table
from adreach.sources.exports import read_report_csv


def test_positions_and_totals_are_exact_when_boundaries_are_sampled(spark):
    rows = spark.range(100_000).select(F.col("id"), F.xxhash64("id").alias("key"), F.lit("x" * 40).alias("extra")).orderBy("key").repartition(8)
    placed = positions(rows, [F.col("id")], "pos", parts=8)
    assert placed.filter("pos <> id + 1").count() == 0
    total = running_total(rows, [F.col("id")], "id", "upto", parts=8)
    assert total.filter("upto <> id * (id + 1) / 2").count() == 0


def test_a_replaced_export_is_prepared_anew(spark, scratch, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/ads_export.parquet")
    source.write.parquet(f"{scratch}/ads_export.parquet")
    before = modelling_table(spark, scratch).count()
    source.filter("row_no % 3 = 0").write.mode("overwrite").parquet(f"{scratch}/ads_export.parquet")
    assert 0 < modelling_table(spark, scratch).count() < before


def test_best_alias_wins_then_the_last_of_equal_names():
    assert find_column(["Body", "text", "TEXT"], ("text", "body")) == "TEXT"
    assert find_column(["Body", "other"], ("text", "body")) == "Body"
    assert find_column(["other"], ("text",)) is None


@pytest.mark.parametrize(
    "text, hour, micro",
    [
        ("2022-06-01T12:00:00.000Z", 12, 0), ("2022-06-01T12:00", 12, 0), ("2022-06-01 12:00:00+00:00", 12, 0),
        ("2022-06-01T12:00:00.123456", 12, 123456), ("2022-06-01T12:00:00+0200", 10, 0), ("6/1/2022", 0, 0),
    ],
)
def test_iso_date_times_are_read(spark, text, hour, micro):
    found = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(parse_delivery_start("t"))).first()[0]
    want = datetime.datetime(2022, 6, 1, hour, 0, 0, micro, datetime.timezone.utc)
    assert found == int(want.timestamp()) * 1_000_000 + micro


def test_report_lines_longer_than_the_header_are_skipped(spark, scratch):
    # Made-up report lines.
    lines = [" Page name , Amount spent (USD)", "A,100", "B,5,extra", "C"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(scratch)
    report = read_report_csv(spark, scratch)
    assert report.columns == ["Page name", "Amount spent (USD)"]
    assert [tuple(r) for r in report.orderBy("Page name").collect()] == [("A", "100"), ("C", None)]
