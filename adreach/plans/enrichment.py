"""Jobs joining advertiser totals from the advertiser report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.functions.parsing import parse_amount
from adreach.functions.text import normalise_name
from adreach.operators import enrich
from adreach.operators.repair import repair_names
from adreach.plans.preparation import ads_export, modelling_table
from adreach.session import work_path
from adreach.sources.tables import read_table

log = logging.getLogger(__name__)


# The same results in SQL over the stored report, for checking the jobs. White space is the
# set used by text cleaning; amounts are plain decimal numbers once commas are removed, else 0.
NAME_KEY_SQL = r"regexp_replace(lower(coalesce(page_name, '')), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')"


def _amount_sql(column: str) -> str:
    text = f"replace({column}, ',', '')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({text} AS DOUBLE) ELSE 0.0 END"
    )


NORMALISE_NAME_SQL = f"SELECT report_row, {NAME_KEY_SQL} AS name_key FROM advertiser_report"

PARSE_AMOUNT_SQL = f"""
SELECT report_row, {_amount_sql("amount_spent_usd")} AS spend, {_amount_sql("ads_in_library")} AS ads
FROM advertiser_report
"""

TOP_SPEND_PER_ADVERTISER_SQL = f"""
WITH keyed AS (
  SELECT report_row, {NAME_KEY_SQL} AS name_key, {_amount_sql("amount_spent_usd")} AS spend,
         {_amount_sql("ads_in_library")} AS ads
  FROM advertiser_report
)
SELECT name_key, report_row, spend, ads
FROM (SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY spend DESC, ads DESC, report_row) AS rn FROM keyed)
WHERE rn = 1
"""

JOIN_ADVERTISERS_SQL = f"""
WITH best AS ({TOP_SPEND_PER_ADVERTISER_SQL})
SELECT a.id, a.fetched_at, a.page_name, coalesce(b.spend, 0.0) AS adv_spend, coalesce(b.ads, 0.0) AS adv_ads
FROM ad_log a LEFT JOIN best b ON b.name_key = {NAME_KEY_SQL.replace("page_name", "a.page_name")}
"""


def advertiser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advertiser_report")


def read_advertiser_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.report_roles(advertiser_report(spark, data_dir))


def normalise_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advertiser_report(spark, data_dir).select("report_row", normalise_name("page_name").alias("name_key"))


def parse_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advertiser_report(spark, data_dir).select(
        "report_row", parse_amount("amount_spent_usd").alias("spend"), parse_amount("ads_in_library").alias("ads")
    )


def top_spend_per_advertiser_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.top_spend_per_advertiser(advertiser_report(spark, data_dir))


def join_advertisers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads = read_table(spark, data_dir, "ad_log").select("id", "fetched_at", "page_name")
    dim = enrich.top_spend_per_advertiser(advertiser_report(spark, data_dir))
    return enrich.join_advertisers(ads, dim, "adv_spend", "adv_ads")


def enrich_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the prepared ads, log the match rate and store the enriched table."""
    enriched = enrich.enrich_ads(modelling_table(spark, data_dir), advertiser_report(spark, data_dir))
    path = work_path(spark, "enriched")
    enriched.write.mode("overwrite").partitionBy("split").parquet(path)
    stored = spark.read.parquet(path).select(*enriched.columns)
    rate = enrich.advertiser_match_rate(stored).first()
    log.info("advertiser match: %s of %s ads (%s%%)", rate["matched"], rate["total"], rate["pct"])
    return stored


def advertiser_match_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich.enrich_ads(modelling_table(spark, data_dir), advertiser_report(spark, data_dir))
    return enrich.advertiser_match_rate(enriched)


def repair_sponsors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give ads whose sponsor is only a link the page's name in the log, with the advertiser totals of that name.

    Logs how many ads match an advertiser before and after, and stores the enriched table.
    """
    totals = ("adv_total_spend_usd", "adv_total_ads")
    table = modelling_table(spark, data_dir).select("row_no", "sponsor", "split")
    pages = ads_export(spark, data_dir).select("row_no", "page_id")
    advertisers = enrich.top_spend_per_advertiser(advertiser_report(spark, data_dir))
    repaired = repair_names(table.join(pages, "row_no"), read_table(spark, data_dir, "ad_log"))
    # The join reads the name from the column "sponsor".
    named = repaired.select("row_no", F.col("sponsor").alias("original"), "split", F.col("name").alias("sponsor"), "repaired")
    enriched = enrich.join_advertisers(named, advertisers, *totals)
    path = work_path(spark, "repaired")
    enriched.select("row_no", F.col("original").alias("sponsor"), "split", F.col("sponsor").alias("name"), "repaired", *totals).write.parquet(path)
    stored = spark.read.parquet(path)
    for when, ads in (("before", enrich.join_advertisers(table, advertisers, *totals)), ("after", stored)):
        rate = enrich.advertiser_match_rate(ads).first()
        log.info("advertiser match %s the repair: %s of %s ads", when, rate["matched"], rate["total"])
    return stored
