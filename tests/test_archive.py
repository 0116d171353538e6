from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adreach.operators.archive import daily_delivery, delivery_by_state, merge_sightings, search_archive
from adreach.operators.enrich import collection_coverage
from adreach.operators.ingest import merge_copies, parse_search_terms
from adreach.session import work_path
from adreach.sources.exports import read_report_csv


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def term_file(spark):
    path = work_path(spark, "tests")
    lines = ["# made up", " Vote ", "", "school board", "vote", "c++"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def ad(id, *bodies, start="2022-06-01", stop=None, **more):
    return {"id": id, "ad_creative_bodies": list(bodies), "ad_delivery_start_time": start, "ad_delivery_stop_time": stop, **more}


def test_tied_copies_fill_each_others_nulls(spark):
    rows = [("a", 1, None, [2]), ("a", 1, "x", None), ("a", 1, "w", None), ("a", 2, "y", [1]), ("b", 3, None, None), ("b", 4, "z", [5])]
    df = spark.createDataFrame(rows, "id string, t int, s string, l array<int>")
    assert rows_of(merge_copies(df, "id", ["t"], ["s", "l"])) == [("a", 1, "w", [2]), ("b", 3, None, None)]
    assert rows_of(merge_copies(df, "id", ["t"], ["s", "l"], latest=True)) == [("a", 2, "y", [1]), ("b", 4, "z", [5])]


def test_merging_sightings_is_stable(spark):
    seen = spark.createDataFrame([], "id string, first_seen timestamp, last_seen timestamp, impressions_lower long, impressions_upper long, spend_lower long, spend_upper long, delivery_stop string")
    assert merge_sightings(seen).count() == 0


REPORT = 'Page name , Amount spent (USD),Number of ads in Library\nAcme,"1,000",4\nacme ,≤100,9\nB,5,6,\nC,6,7,,x\n"D,\nE",7\n"G ""q""",8,0\n,9,2\n'


def test_report_lines_with_too_many_fields_are_skipped(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text(REPORT)
    got = read_report_csv(spark, str(path))
    assert got.columns == ["Page name", "Amount spent (USD)", "Number of ads in Library"]
    assert rows_of(got) == sorted(
        [("Acme", "1,000", "4"), ("acme ", "≤100", "9"), ("D,\nE", "7", None), ('G "q"', "8", "0"), (None, "9", "2")], key=str
    )


def test_search_sends_terms_to_bodies(spark, scratch):
    bodies = F.array(F.expr("repeat('early vote ', 200)"))
    spark.range(2000).select(
        F.col("id").cast("string").alias("id"), F.lit("2022-05-01").alias("ad_delivery_start_time"),
        F.lit(None).cast("string").alias("ad_delivery_stop_time"), bodies.alias("ad_creative_bodies"),
    ).write.parquet(scratch)
    scope = spark.range(2000).select(F.col("id").cast("string").alias("ad_id"), F.array(F.lit("US")).alias("reached_countries"), F.lit("POLITICAL_AND_ISSUE_ADS").alias("ad_type"))
    lines = spark.createDataFrame([(i, f"vote {i}") for i in range(300)] + [(300, "vote")], "line_no long, line string")
    found = search_archive(spark.read.parquet(scratch), scope, parse_search_terms(lines))
    joins = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line and "words" in line]
    assert joins and all("BuildLeft" not in line for line in joins)
    assert {(r["first_pos"], r["n_terms"]) for r in found.collect()} == {(300, 1)}
