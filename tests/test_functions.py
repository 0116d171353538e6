import pytest
from pyspark.sql import functions as F

from adreach.functions.parsing import first_body, parse_amount, top_region
from adreach.functions.text import normalise_name


def test_first_body_skips_empty_strings(spark):
    df = spark.createDataFrame([(["", "Vote"],), ([],), (None,), (["a", "b"],), ([None, "x"],)], "b array<string>")
    assert [r[0] for r in df.select(first_body("b")).collect()] == ["Vote", "", "", "a", "x"]


def test_top_region_largest_share_first_wins_prefix_removed(spark):
    rows = [
        ([("US-TX", "40"), ("Ohio", "60")],),
        ([("US-TX", "50"), ("US-CA", "50")],),
        ([("US-TX", "abc"), ("Ohio", "60")],),
        ([],),
        (None,),
        ([("Ohio", "0.7")],),
    ]
    df = spark.createDataFrame(rows, "r array<struct<region:string,percentage:string>>")
    assert [x[0] for x in df.select(top_region("r")).collect()] == ["Ohio", "TX", "", "", "", "Ohio"]


def test_parse_amount_and_normalise_name(spark):
    df = spark.createDataFrame([("12,345", "  Voter Action Network "), ("≤100", None), (None, "ABC"), ("$5000", "x")], "a string, n string")
    out = df.select(parse_amount("a").alias("a"), normalise_name("n").alias("n")).collect()
    assert [r["a"] for r in out] == pytest.approx([12345.0, 0.0, 0.0, 0.0])
    assert [r["n"] for r in out] == ["voter action network", "", "abc", "x"]
