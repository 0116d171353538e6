"""Jobs over the ad export: parsing rules, the prepared modelling table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.functions.parsing import parse_delivery_start, range_bounds, range_midpoint, extract_state
from adreach.functions.text import clean_text
from adreach.operators import prepare as prep
from adreach.session import work_path
from adreach.sources.processed import read_processed, write_processed_table
from adreach.sources.tables import read_table


# The same result in SQL over the stored export, for checking the job. The white-space class
# is spelled out (tab to carriage return, \x1c-\x1f, U+0085 and Unicode space separators).
CLEAN_TEXT_SQL = r"""
SELECT row_no,
       trim(regexp_replace(
         regexp_replace(lower(coalesce(ad_creative_body, '')), '(http|www\.)[^\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'),
         '[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS text
FROM ads_export
"""


def ads_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ads_export")


def prepared(spark: SparkSession, data_dir: str, **rules: int | None) -> DataFrame:
    """The prepared modelling table of the export (lazy, not stored); ``rules`` as for ``prepare_ads``."""
    return prep.prepare_ads(ads_export(spark, data_dir), **rules)


def stored_prepared(spark: SparkSession, data_dir: str, **rules: int | None) -> tuple[DataFrame, str]:
    """Prepare the export, store it by split and return the reloaded table and its path."""
    path = work_path(spark, "processed")
    write_processed_table(prepared(spark, data_dir, **rules), path)
    return read_processed(spark, path), path


_STORED: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """The export's path with the number, size and times of its files, so that a replaced export is prepared anew."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/ads_export.parquet")
    times = [f(F.unix_micros("modificationTime")) for f in (F.min, F.max, F.bit_xor)]
    return (id(spark.sparkContext), data_dir.rstrip("/"), *files.agg(F.count("length"), F.sum("length"), *times).first())


def modelling_table(spark: SparkSession, data_dir: str, splits: tuple[str, ...] | None = None) -> DataFrame:
    """The stored prepared table of ``data_dir`` (prepared and written once per session).

    Modelling jobs read this table instead of re-parsing the export: parsing runs
    once, later plans are plain scans with split pruning.
    """
    key = _fingerprint(spark, data_dir)
    path = _STORED.get(key)
    if path is None:
        path = stored_prepared(spark, data_dir)[1]
        _STORED[key] = path
    return read_processed(spark, path, splits)


def prepare_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the export and store it partitioned by split; returns the stored table."""
    return stored_prepared(spark, data_dir)[0]


def resolve_ad_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.resolve_ad_columns(ads_export(spark, data_dir))


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_export(spark, data_dir).select("row_no", clean_text("ad_creative_body").alias("text"))


def range_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = range_bounds("impressions")
    return ads_export(spark, data_dir).select("row_no", b["lower"].alias("lower"), b["upper"].alias("upper"))


def _midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_export(spark, data_dir).select(
        "row_no", range_midpoint("impressions").alias("impressions_mid"), range_midpoint("spend").alias("spend_mid")
    )


def range_midpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _midpoints(spark, data_dir)


def extract_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_export(spark, data_dir).select("row_no", extract_state("state").alias("state"))


def parse_delivery_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_export(spark, data_dir).select("row_no", parse_delivery_start("ad_delivery_start_time").alias("delivery_start"))


def log_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _midpoints(spark, data_dir).select(
        "row_no", F.log1p("impressions_mid").alias("log_impressions_mid"), F.log1p("spend_mid").alias("log_spend_mid")
    )


def drop_missing_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mids = ads_export(spark, data_dir).select("row_no", range_midpoint("impressions").alias("impressions_mid"))
    return mids.na.drop(subset=["impressions_mid"])


def filter_min_text_length_job(spark: SparkSession, data_dir: str, min_len: int = 20) -> DataFrame:
    texts = ads_export(spark, data_dir).select("row_no", clean_text("ad_creative_body").alias("text"))
    return texts.filter(F.length("text") >= min_len)


def filter_year_window_job(spark: SparkSession, data_dir: str, min_year: int = 2022, max_year: int = 2023) -> DataFrame:
    df = ads_export(spark, data_dir)
    date_col = prep.find_column(df.columns, prep.DATE_ALIASES)
    if date_col is None:
        return df.select("row_no", F.lit(None).cast("timestamp").alias("delivery_start"))
    start = parse_delivery_start(F.col(f"`{date_col}`"))
    dated = df.select("row_no", start.alias("delivery_start"))
    ts = F.col("delivery_start")
    return dated.filter((ts >= prep.year_start(min_year)) & (ts < prep.year_start(max_year + 1)))


def assign_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.assign_split(prepared(spark, data_dir))


def split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.split_counts(prepared(spark, data_dir))


def select_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prep.select_split(prepared(spark, data_dir))
    return rows.select("row_no", "split", "text", "sponsor", "log_impressions_mid")


def prepare_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.prepare_rejects(ads_export(spark, data_dir))


def write_processed_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = stored_prepared(spark, data_dir)
    return table.select("row_no", "split", "log_impressions_mid")


def read_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = stored_prepared(spark, data_dir)
    return read_processed(spark, path).select("row_no", "text", "sponsor", "split", "delivery_start")
