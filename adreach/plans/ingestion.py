"""Jobs over the ad log, the response pages and the term file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.functions.parsing import first_body, top_region
from adreach.operators import ingest
from adreach.operators.convert import normalise_api_records, serialise_nested
from adreach.plans.preparation import modelling_table
from adreach.session import work_path
from adreach.sources.ads import api_error_pages, flatten_api_pages
from adreach.sources.tables import read_table


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def page_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_api_pages(api_pages(spark, data_dir))


FLATTENED = [
    "page_seq", "pos", "term_pos", "fetched_at", "id", "ad_creation_time", "ad_creative_bodies",
    "ad_delivery_start_time", "ad_delivery_stop_time", "page_id", "page_name", "impressions", "spend",
    "delivery_by_region",
]


# The same results in SQL over the stored tables, for checking the jobs.
API_ERROR_PAGES_SQL = """
SELECT page_seq, term_pos, fetched_at, "error".code AS code, "error".message AS message
FROM api_pages WHERE "error" IS NOT NULL
"""

DISTINCT_AD_IDS_SQL = """
SELECT DISTINCT id FROM ad_log WHERE id IS NOT NULL AND id <> ''
"""

EXCLUDE_SEEN_ADS_SQL = """
WITH ads AS (
  SELECT page_seq, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS ad
  FROM api_pages WHERE "error" IS NULL AND data IS NOT NULL
)
SELECT page_seq, pos, ad.id AS id, ad.page_name AS page_name FROM ads
WHERE ad.id IS NOT NULL AND ad.id <> ''
  AND ad.id NOT IN (SELECT id FROM ad_log WHERE id IS NOT NULL)
"""

AD_LOG_QUALITY_SQL = """
SELECT batch_no, count(*) AS "rows",
       count(*) FILTER (WHERE id IS NULL OR id = '') AS no_id,
       count(*) - count(DISTINCT CASE WHEN id <> '' THEN id END)
         - count(*) FILTER (WHERE id IS NULL OR id = '') AS repeat_rows,
       count(*) FILTER (WHERE coalesce(list_filter(ad_creative_bodies, lambda x: x IS NOT NULL AND x <> '')[1], '') = '') AS no_body,
       count(*) FILTER (WHERE impressions IS NULL
                          OR (impressions.lower_bound IS NULL AND impressions.upper_bound IS NULL)) AS no_reach
FROM ad_log GROUP BY batch_no
"""

PARSE_SEARCH_TERMS_SQL = """
WITH stripped AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS term FROM search_terms)
SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, term, line_no
FROM stripped WHERE term <> '' AND NOT starts_with(term, '#')
"""

FIRST_BODY_SQL = """
SELECT id, fetched_at, coalesce(list_filter(ad_creative_bodies, lambda x: x IS NOT NULL AND x <> '')[1], '') AS body
FROM ad_log
"""

DEDUPE_ADS_KEEP_FIRST_SQL = """
SELECT id, fetched_at, term_pos, batch_no, page_id, page_name,
       impressions.lower_bound AS impressions_lower, impressions.upper_bound AS impressions_upper
FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at, term_pos, batch_no, page_id NULLS FIRST, page_name NULLS FIRST,
        impressions.lower_bound NULLS FIRST, impressions.upper_bound NULLS FIRST) AS rn
      FROM ad_log WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1
"""

NEW_ADS_PER_TERM_SQL = """
WITH firsts AS (SELECT id, min(term_pos) AS term_pos FROM ad_log WHERE id IS NOT NULL AND id <> '' GROUP BY id),
terms AS (SELECT term_pos, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS term FROM search_terms WHERE term_pos IS NOT NULL)
SELECT t.term_pos, t.term, count(f.id) AS new_ads
FROM terms t LEFT JOIN firsts f ON f.term_pos = t.term_pos
GROUP BY t.term_pos, t.term
"""

RUNNING_NEW_ADS_SQL = f"""
SELECT term_pos, term, new_ads, sum(new_ads) OVER (ORDER BY term_pos) AS total_new
FROM ({NEW_ADS_PER_TERM_SQL})
"""

LATE_ADS_PER_BATCH_SQL = """
WITH r AS (
  SELECT batch_no, id, try_cast(substr(ad_creation_time, 1, 10) AS DATE) AS created, CAST(fetched_at AS DATE) AS fetched
  FROM ad_log
)
SELECT batch_no, count(*) AS "rows",
       count(DISTINCT CASE WHEN id <> '' AND created IS NOT NULL AND fetched - created > 90 THEN id END) AS late_ads,
       min(created) AS min_created
FROM r GROUP BY batch_no
"""

UNION_AD_BATCHES_SQL = """
WITH copies AS (
  SELECT id, term_pos, fetched_at, 'log' AS source, 0 AS src, page_id FROM ad_log
  UNION ALL
  SELECT ad.id, term_pos, fetched_at, 'pages', 1, ad.page_id
  FROM (SELECT term_pos, fetched_at, unnest(data) AS ad FROM api_pages WHERE "error" IS NULL AND data IS NOT NULL)
)
SELECT id, term_pos, fetched_at, source, page_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY term_pos, fetched_at, src, page_id NULLS FIRST) AS rn
      FROM copies WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1
"""

TOP_REGION_SQL = r"""
WITH shares AS (
  SELECT id, fetched_at, delivery_by_region AS regions,
         list_transform(delivery_by_region, lambda x:
           CASE WHEN x IS NULL THEN 0.0
                WHEN regexp_full_match(trim(x.percentage), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(x.percentage) AS DOUBLE) END) AS s
  FROM ad_log
)
SELECT id, fetched_at,
       CASE WHEN regions IS NULL OR len(regions) = 0 OR list_count(s) < len(s) THEN ''
            ELSE regexp_replace(coalesce(regions[list_position(s, list_max(s))].region, ''), '^[^-]*-', '') END AS region
FROM shares
"""


def flatten_api_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads of the response pages, one row each; error pages go to a side table."""
    pages = api_pages(spark, data_dir)
    api_error_pages(pages).write.mode("overwrite").parquet(work_path(spark, "api_error_pages"))
    return flatten_api_pages(pages).select(*FLATTENED)


def api_error_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_error_pages(api_pages(spark, data_dir))


def distinct_ad_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_ad_ids(ad_log(spark, data_dir))


def exclude_seen_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fresh = ingest.exclude_seen_ads(page_ads(spark, data_dir), ad_log(spark, data_dir))
    return fresh.select("page_seq", "pos", "id", "page_name")


def dedupe_ads_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedupe_ads_keep_first(ad_log(spark, data_dir))


def union_ad_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.union_ad_batches(ad_log(spark, data_dir), page_ads(spark, data_dir))


def new_ads_per_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = ingest.log_terms(read_table(spark, data_dir, "search_terms"))
    return ingest.new_ads_per_term(ad_log(spark, data_dir), terms)


def running_new_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.running_new_ads(new_ads_per_term_job(spark, data_dir))


def parse_search_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_search_terms(read_table(spark, data_dir, "search_terms"))


def match_search_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = ingest.parse_search_terms(read_table(spark, data_dir, "search_terms"))
    return ingest.match_search_terms(modelling_table(spark, data_dir), terms)


def filter_delivery_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.filter_delivery_window(ad_log(spark, data_dir))


def late_ads_per_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_ads_per_batch(ad_log(spark, data_dir))


def ad_log_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ad_log_quality(ad_log(spark, data_dir))


def normalise_api_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = normalise_api_records(page_ads(spark, data_dir), keep=("page_seq", "pos"))
    return flat.select(
        "page_seq", "pos", "ad_creative_body", "page_name", "page_id", "ad_delivery_start_time",
        "ad_delivery_stop_time", "ad_creation_time", "impressions", "spend", "currency", "state", "id",
    )


def first_body_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_log(spark, data_dir).select("id", "fetched_at", first_body("ad_creative_bodies").alias("body"))


def top_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_log(spark, data_dir).select("id", "fetched_at", top_region("delivery_by_region").alias("region"))


def serialise_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return serialise_nested(ad_log(spark, data_dir))
