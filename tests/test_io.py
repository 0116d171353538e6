import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from adreach.sources.exports import read_ads_csv, write_ads_csv
from adreach.sources.runs import read_run_metrics, records_frame, write_run_metrics


def test_csv_round_trip_keeps_multiline_quotes_commas_and_non_ascii(spark, scratch):
    rows = [
        ("1", 'line one\nline "two", with comma', "Señor ✓", None),
        ("2", "  padded  ", "", "{'lower_bound': '1000'}"),
        ("3", "nan", "N/A", "1,000 - 4,999"),
    ]
    df = spark.createDataFrame(rows, "row_no string, ad_creative_body string, page_name string, impressions string")
    write_ads_csv(df, scratch)
    got = sorted(read_ads_csv(spark, scratch).collect())
    assert got[0]["ad_creative_body"] == 'line one\nline "two", with comma'
    assert got[0]["page_name"] == "Señor ✓"
    assert got[0]["impressions"] is None
    assert got[1]["ad_creative_body"] == "  padded  "
    assert got[1]["page_name"] is None  # empty fields read as null
    assert read_ads_csv(spark, scratch, null_markers=["N/A", "nan"]).filter("row_no = '3'").first()["page_name"] is None


def test_run_records_rewrite_only_the_runs_written_and_keep_nulls(spark, scratch):
    first = records_frame(spark, [{"run_dir": "a", "spearman": 0.1, "rmse": 1.0}, {"run_dir": "b", "spearman": None, "rmse": 2.0}])
    write_run_metrics(first, scratch)
    write_run_metrics(records_frame(spark, [{"run_dir": "b", "spearman": 0.5, "rmse": None}]), scratch)
    got = {r["run_dir"]: (r["spearman"], r["rmse"]) for r in read_run_metrics(spark, scratch).collect()}
    assert got == {"a": (0.1, 1.0), "b": (0.5, None)}
    text = spark.read.text(f"{scratch}/run_dir=b").first()["value"]
    assert '"rmse":null' in text
