"""Per-sponsor statistics of the training ads and lookups built on them.

Aggregations combine map-side before the shuffle, so the hot sponsor (one
advertiser may hold a large share of ads) becomes one partial row per task.
Only parameter-bounded tables (a top-k list, one-row means) are broadcast;
joins against per-sponsor tables are left to adaptive execution, which turns
them into broadcasts when small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.operators.prepare import TRAIN, VAL
from adreach.operators.scalars import attach_row

Y = "log_impressions_mid"


def _train(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("split") == TRAIN)


def global_target_mean(prepared: DataFrame, y_col: str = Y) -> DataFrame:
    """One row: mean target and count over the training rows (null mean if none)."""
    return _train(prepared).agg(F.avg(y_col).alias("mean_y"), F.count(F.lit(1)).alias("n"))


def sponsor_target_mean(prepared: DataFrame, y_col: str = Y) -> DataFrame:
    """Mean target and count per non-null sponsor over training rows."""
    return (
        _train(prepared)
        .filter(F.col("sponsor").isNotNull())
        .groupBy("sponsor")
        .agg(F.avg(y_col).alias("mean_y"), F.count(F.lit(1)).alias("n"))
    )


def sponsor_ad_counts(prepared: DataFrame) -> DataFrame:
    """Training rows per non-null sponsor."""
    return _train(prepared).filter(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))


def top_sponsors(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sponsors with most rows, ties by sponsor (code-point order), with rank 1..k.

    ``orderBy().limit()`` plans as a top-k per task, so only ``k`` rows per task move.
    """
    top = counts.orderBy(F.desc("n"), F.asc("sponsor")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("sponsor"))).cast("int"))


def flag_top_sponsors(prepared: DataFrame, top: DataFrame, splits: tuple[str, ...] = (TRAIN, VAL)) -> DataFrame:
    """``is_top`` 1.0 when the row's sponsor is in ``top`` (a k-bounded list), else 0.0."""
    marks = F.broadcast(top.select("sponsor").withColumn("_top", F.lit(1.0)))
    rows = prepared.filter(F.col("split").isin(*splits))
    return rows.join(marks, "sponsor", "left").withColumn("is_top", F.coalesce("_top", F.lit(0.0))).drop("_top")


def lookup_sponsor_mean(prepared: DataFrame, y_col: str = Y) -> DataFrame:
    """Validation rows with ``prediction`` = their sponsor's training mean, else the global mean."""
    means = sponsor_target_mean(prepared, y_col).select("sponsor", F.col("mean_y").alias("_sponsor_mean"))
    overall = global_target_mean(prepared, y_col).select(F.col("mean_y").alias("_global_mean"))
    val = prepared.filter(F.col("split") == VAL)
    return (
        attach_row(val.join(means, "sponsor", "left"), overall)
        .withColumn("prediction", F.coalesce("_sponsor_mean", "_global_mean"))
        .drop("_sponsor_mean", "_global_mean")
    )


def sponsor_reach_by_state(prepared: DataFrame) -> DataFrame:
    """Rows, mean log reach and total spend midpoint per (sponsor, state); null sponsor is a group."""
    return prepared.groupBy("sponsor", "state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("log_impressions_mid").alias("mean_log_impressions"),
        F.sum("spend_mid").alias("total_spend_mid"),
    )
