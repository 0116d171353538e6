"""Naive baselines: the training mean, and the sponsor's training mean."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.operators.prepare import TRAIN, VAL, require_rows
from adreach.operators.scoring import score
from adreach.operators.sponsors import Y, global_target_mean, lookup_sponsor_mean
from adreach.operators.scalars import attach_row


def split_sizes(prepared: DataFrame) -> DataFrame:
    """One row: ``n_train`` and ``n_val``."""
    return prepared.agg(
        F.count_if(F.col("split") == TRAIN).cast("long").alias("n_train"),
        F.count_if(F.col("split") == VAL).cast("long").alias("n_val"),
    )


def evaluate(predictions: DataFrame, prepared: DataFrame, model: str, y_col: str = Y, p_col: str = "prediction") -> dict:
    """Score predictions of the validation rows; returns the run record as a dict.

    The metrics, counts and wall time come from one Spark job over a single-row plan.
    """
    start = time.perf_counter()
    row = attach_row(score(predictions, y_col, p_col), split_sizes(prepared)).first()
    return {
        "model": model,
        "spearman": row["spearman"],
        "rmse": row["rmse"],
        "n_train": row["n_train"],
        "n_val": row["n_val"],
        "runtime_seconds": time.perf_counter() - start,
    }


def _check_splits(prepared: DataFrame) -> None:
    require_rows(prepared.filter(F.col("split") == TRAIN), "train split")
    require_rows(prepared.filter(F.col("split") == VAL), "val split")


def mean_predictions(prepared: DataFrame, y_col: str = Y) -> DataFrame:
    """Validation rows predicted by the training mean."""
    mean = global_target_mean(prepared, y_col).select(F.col("mean_y").alias("prediction"))
    return attach_row(prepared.filter(F.col("split") == VAL), mean)


def mean_baseline(prepared: DataFrame, y_col: str = Y) -> dict:
    """Run record of the constant training-mean prediction (Spearman is null by construction)."""
    start = time.perf_counter()
    _check_splits(prepared)
    record = evaluate(mean_predictions(prepared, y_col), prepared, "mean_baseline", y_col)
    record["runtime_seconds"] = time.perf_counter() - start
    return record


def sponsor_mean_baseline(prepared: DataFrame, y_col: str = Y) -> dict:
    """Run record of the sponsor-mean prediction, falling back to the global mean."""
    start = time.perf_counter()
    _check_splits(prepared)
    record = evaluate(lookup_sponsor_mean(prepared, y_col), prepared, "sponsor_baseline", y_col)
    record["runtime_seconds"] = time.perf_counter() - start
    return record
