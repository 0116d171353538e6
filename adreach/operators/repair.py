"""Sponsor names that are only a link to the advertiser's page, replaced by the page's name in the ad log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.text import WS, _col, strip_ws
from adreach.operators.ingest import keep_first, valid_id

LINK = rf"(?i)^{WS}*(https?://|www\.)"
LAST = 2**63 - 1


def usable_name(c: Column | str) -> Column:
    """Whether a name is more than white space and doesn't start like a link; false for null."""
    name = _col(c)
    return F.coalesce((strip_ws(name) != "") & ~name.rlike(LINK), F.lit(False))


def latest_page_names(log: DataFrame) -> DataFrame:
    """``page_id, log_name``: the usable name each page had when last fetched; ties go to the smallest name."""
    named = log.filter(valid_id("page_id") & usable_name("page_name"))
    aged = named.select("page_id", F.coalesce(-F.unix_micros("fetched_at"), F.lit(LAST)).alias("_age"), F.col("page_name").alias("log_name"))
    return keep_first(aged, "page_id", ["_age", "log_name"], []).drop("_age")


def repair_names(ads: DataFrame, log: DataFrame) -> DataFrame:
    """``ads`` (with ``sponsor`` and ``page_id``) with the ``name`` to use and whether it was ``repaired`` from the log."""
    broken = ~usable_name("sponsor") & F.col("log_name").isNotNull()
    joined = ads.join(latest_page_names(log), "page_id", "left")
    return joined.select(*ads.columns, F.when(broken, F.col("log_name")).otherwise(F.col("sponsor")).alias("name"), broken.alias("repaired"))
