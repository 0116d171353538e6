"""Jobs over the stored ad archive: search, refresh from newer pages, delivery and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators import archive, enrich
from adreach.operators.ingest import parse_search_terms
from adreach.session import path_exists, work_path
from adreach.sources.ads import flatten_api_pages
from adreach.sources.exports import read_report_csv
from adreach.sources.tables import read_table
from adreach.sources.terms import read_term_lines

BUCKETS = 32

# The same results in SQL over the stored tables, for checking the jobs.
DAILY_DELIVERY_SQL = """
WITH copies AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY id) AS newest FROM ad_log WHERE id <> ''
),
ads AS (
  SELECT id, any_value(newest) AS fetched_at, max(page_id) AS page_id, max(currency) AS currency,
         try_cast(substr(max(ad_delivery_start_time), 1, 10) AS DATE) AS start_day,
         try_cast(substr(max(ad_delivery_stop_time), 1, 10) AS DATE) AS stop_day,
         max(try_cast(impressions.lower_bound AS DOUBLE)) AS il, max(try_cast(impressions.upper_bound AS DOUBLE)) AS iu,
         max(try_cast(spend.lower_bound AS DOUBLE)) AS sl, max(try_cast(spend.upper_bound AS DOUBLE)) AS su
  FROM copies WHERE fetched_at = newest GROUP BY id
),
runs AS (
  SELECT *, greatest(start_day, coalesce(stop_day, CAST(fetched_at AS DATE))) AS end_day,
         coalesce((il + iu) / 2, il, iu, 0) AS seen,
         CASE WHEN currency = 'USD' THEN coalesce((sl + su) / 2, sl, su, 0) ELSE 0 END AS spent
  FROM ads WHERE start_day IS NOT NULL
),
days AS (
  SELECT *, end_day - start_day + 1 AS n_days, unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS day FROM runs
)
SELECT CAST(day AS DATE) AS day, count(*) AS ads, count(DISTINCT nullif(page_id, '')) AS pages,
       sum(seen / n_days) AS impressions, sum(spent / n_days) AS spend_usd
FROM days GROUP BY ALL
"""

REFRESH_AD_LOG_SQL = """
WITH copies AS (
  SELECT id, fetched_at, impressions, spend, ad_delivery_stop_time AS stop FROM ad_log
  UNION ALL
  SELECT ad.id, fetched_at, ad.impressions, ad.spend, ad.ad_delivery_stop_time
  FROM (SELECT fetched_at, unnest(data) AS ad FROM api_pages WHERE "error" IS NULL AND data IS NOT NULL)
),
seen AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_seen, max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM copies WHERE id <> ''
)
SELECT id, first_seen, last_seen,
       max(try_cast(impressions.lower_bound AS BIGINT)) AS impressions_lower, max(try_cast(impressions.upper_bound AS BIGINT)) AS impressions_upper,
       max(try_cast(spend.lower_bound AS BIGINT)) AS spend_lower, max(try_cast(spend.upper_bound AS BIGINT)) AS spend_upper,
       max(stop) AS delivery_stop
FROM seen WHERE fetched_at = last_seen GROUP BY ALL
"""


def search_archive(spark: SparkSession, log: DataFrame, scope: DataFrame, term_file: str, **settings: str) -> DataFrame:
    """Search stored ads for the terms of a text file, one per line; raises ``ValueError`` if it holds none.

    ``settings`` are the country, ad type and dates of :func:`adreach.operators.archive.search_archive`.
    """
    terms = parse_search_terms(read_term_lines(spark, term_file)).select("pos", "term")
    return archive.search_archive(log, scope, terms, **settings)


def refresh_ad_log(spark: SparkSession, copies: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the table of latest known ads at ``path`` up to date with ``copies`` of ads; returns the table.

    The table has one row per ad, in ``buckets`` folders by a hash of its id; the number stays the
    same for a table's life. Only folders of ads among ``copies`` are read and replaced. A run that
    stops halfway can be repeated: the same copies change nothing the second time.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    new = archive.ad_sightings(copies)
    if path_exists(spark, path):
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        new = new.unionByName(spark.read.parquet(path).filter(F.col("bucket").isin(touched)).drop("bucket"))
    merged = archive.merge_sightings(new).withColumn("bucket", bucket)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return spark.read.parquet(path).drop("bucket")


def collection_coverage(spark: SparkSession, log: DataFrame, report_file: str) -> DataFrame:
    """Stored against reported ads per advertiser, with the report read from its CSV file."""
    report = read_report_csv(spark, report_file)
    if "report_row" not in report.columns:
        report = report.withColumn("report_row", F.monotonically_increasing_id())
    return enrich.collection_coverage(log, report)


def refresh_ad_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest known state of every ad: the log first, then the newer response pages."""
    path = work_path(spark, "latest_ads")
    refresh_ad_log(spark, read_table(spark, data_dir, "ad_log"), path)
    return refresh_ad_log(spark, flatten_api_pages(read_table(spark, data_dir, "api_pages")), path)


def delivery_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated impressions and spend per state and month."""
    return archive.delivery_by_state(read_table(spark, data_dir, "ad_log"))


def daily_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads and pages running on each day, with estimated impressions and spend."""
    return archive.daily_delivery(read_table(spark, data_dir, "ad_log"))
