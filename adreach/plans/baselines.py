"""Jobs over the prepared table: sponsor statistics, ranks, scores and naive baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.models import baselines as bl
from adreach.operators import scoring, sponsors
from adreach.operators.prepare import VAL
from adreach.plans.preparation import modelling_table as prepared
from adreach.session import work_path
from adreach.sources.runs import records_frame, write_run_metrics

RECORD_COLUMNS = ["model", "spearman", "rmse", "n_train", "n_val", "runtime_seconds"]


def save_runs(spark: SparkSession, records: dict[str, dict]) -> DataFrame:
    """Write run records (by run name) to the shared run store; returns them as a DataFrame."""
    frame = records_frame(spark, [{"run_dir": name, **rec} for name, rec in records.items()])
    write_run_metrics(frame, work_path(spark, "runs", unique=False))
    return frame


def global_target_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.global_target_mean(prepared(spark, data_dir))


def sponsor_target_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.sponsor_target_mean(prepared(spark, data_dir))


def sponsor_ad_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.sponsor_ad_counts(prepared(spark, data_dir))


def top_sponsors_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return sponsors.top_sponsors(sponsors.sponsor_ad_counts(prepared(spark, data_dir)), k)


def flag_top_sponsors_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    p = prepared(spark, data_dir)
    top = sponsors.top_sponsors(sponsors.sponsor_ad_counts(p), k)
    return sponsors.flag_top_sponsors(p, top).select("row_no", "split", "is_top")


def lookup_sponsor_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.lookup_sponsor_mean(prepared(spark, data_dir)).select("row_no", "sponsor", "prediction")


def sponsor_reach_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.sponsor_reach_by_state(prepared(spark, data_dir))


def rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rmse(sponsors.lookup_sponsor_mean(prepared(spark, data_dir)), sponsors.Y, "prediction")


def spearman_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.spearman(sponsors.lookup_sponsor_mean(prepared(spark, data_dir)), sponsors.Y, "prediction")


def average_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    val = prepared(spark, data_dir).filter(F.col("split") == VAL).select("row_no", F.col(sponsors.Y).alias("y"))
    return scoring.average_rank(val, "y").select("row_no", "y", "rank")


def _record_frame(spark: SparkSession, record: dict) -> DataFrame:
    return spark.createDataFrame(
        [tuple(record[c] for c in RECORD_COLUMNS)],
        "model string, spearman double, rmse double, n_train bigint, n_val bigint, runtime_seconds double",
    )


def mean_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    record = bl.mean_baseline(prepared(spark, data_dir))
    save_runs(spark, {"exp_b1_mean_baseline": record})
    return _record_frame(spark, record)


def sponsor_mean_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    record = bl.sponsor_mean_baseline(prepared(spark, data_dir))
    save_runs(spark, {"exp_b2_sponsor_baseline": record})
    return _record_frame(spark, record)
