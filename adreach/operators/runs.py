"""Reporting over experiment runs: the catalogue joined to metrics records, the
experiment matrix and comparisons derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.operators.ingest import keep_first
from adreach.operators.ordering import positions
from adreach.operators.scalars import attach_row

# Reporting defaults for settings a record lacks.
MATRIX_DEFAULTS = {"model": "ridge", "tfidf_max_features": 0, "ngram_max": 2, "alpha": 1.0, "description": ""}
# Plotting order of experiment axes by the first character of the run id.
AXIS_ORDER = ("B", "C", "H", "P", "M", "F")
REFERENCE_RUN = "00"


def join_run_catalog(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Listed runs with their metrics record; runs without one (and unlisted records) drop out."""
    return catalog.join(metrics, catalog["artifact_dir"] == metrics["run_dir"], "inner").drop("run_dir")


def dedupe_runs_by_label(joined: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One run per label: smallest ``exp_id``, then smallest ``artifact_dir``."""
    extra = [c for c in (payload or []) if c not in ("label", "exp_id", "artifact_dir")]
    return keep_first(joined, "label", ["exp_id", "artifact_dir"], extra)


MATRIX_SOURCE = [
    "controlled_variable", "axis_label", "model", "tfidf_max_features", "ngram_max", "alpha", "spearman",
    "rmse", "runtime_seconds", "n_train", "n_val", "description",
]


def experiment_matrix(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per reported run with settings (reporting defaults filled) and scores."""
    runs = dedupe_runs_by_label(join_run_catalog(catalog, metrics), MATRIX_SOURCE)
    d = MATRIX_DEFAULTS
    return runs.select(
        "exp_id", "label", "controlled_variable", F.col("axis_label").alias("axis"),
        F.coalesce("model", F.lit(d["model"])).alias("model"),
        F.coalesce("tfidf_max_features", F.lit(d["tfidf_max_features"]).cast("long")).alias("tfidf_max_features"),
        F.coalesce("ngram_max", F.lit(d["ngram_max"]).cast("long")).alias("ngram_max"),
        F.coalesce("alpha", F.lit(d["alpha"])).alias("alpha"),
        "spearman",
        F.bround("rmse", 4).alias("rmse"),
        F.col("runtime_seconds").alias("runtime_s"),
        "n_train", "n_val",
        F.coalesce("description", F.lit(d["description"])).alias("description"),
    )


def _reference(matrix: DataFrame, ref: str) -> DataFrame:
    """Exactly one row with the reference run's scores (nulls when it is missing)."""
    return matrix.filter(F.col("exp_id") == ref).agg(
        F.max("spearman").alias("ref_spearman"), F.max("rmse").alias("ref_rmse"), F.max("runtime_s").alias("ref_runtime")
    )


def compare_runs(matrix: DataFrame, ref: str = REFERENCE_RUN) -> DataFrame:
    """Each run's score differences from the reference run and its runtime ratio."""
    joined = attach_row(matrix, _reference(matrix, ref))
    return joined.select(
        "exp_id", "spearman", "rmse",
        (F.col("spearman") - F.col("ref_spearman")).alias("d_spearman"),
        (F.col("rmse") - F.col("ref_rmse")).alias("d_rmse"),
        F.when(F.col("ref_runtime") != 0, F.try_divide(F.col("runtime_s"), F.col("ref_runtime"))).alias("runtime_ratio"),
    )


def metric_series(matrix: DataFrame, ref: str = REFERENCE_RUN) -> DataFrame:
    """Chosen runs in plotting order (axis B, C, H, P, M, F, then the number after it),
    a null Spearman shown as 0, with the reference run's scores on every row."""
    axis = F.substring("exp_id", 1, 1)
    axis_idx = F.array_position(F.array(*[F.lit(a) for a in AXIS_ORDER]), axis)
    chosen = matrix.filter(axis_idx > 0).select(
        "exp_id", "spearman", "rmse", axis.alias("axis"), axis_idx.alias("_axis"),
        F.substring("exp_id", 2, 1 << 20).try_cast("long").alias("_num"),
    )
    ordered = positions(chosen, [F.col("_axis"), F.col("_num").asc_nulls_last(), F.col("exp_id")], "pos")
    ref_row = _reference(matrix, ref).select("ref_spearman", "ref_rmse")
    return attach_row(ordered, ref_row).select(
        F.col("pos").cast("int").alias("pos"), "exp_id", "axis", F.coalesce("spearman", F.lit(0.0)).alias("spearman"), "rmse",
        "ref_spearman", "ref_rmse",
    )


def vocabulary_curve(matrix: DataFrame) -> DataFrame:
    """Best validation scores per vocabulary size over the vocabulary-size runs."""
    return (
        matrix.filter(F.col("controlled_variable") == "vocabulary size")
        .groupBy("tfidf_max_features")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.max("spearman").alias("best_spearman"), F.min("rmse").alias("best_rmse"))
    )


def best_run_per_axis(matrix: DataFrame) -> DataFrame:
    """Per controlled variable: the run with the highest Spearman (nulls last), then lower
    RMSE, then smaller ``exp_id``; with the number of runs on that axis."""
    keyed = matrix.select(
        "controlled_variable", "exp_id", "spearman", "rmse",
        F.col("spearman").isNull().alias("_s_null"), (-F.col("spearman")).alias("_neg_s"),
        F.col("rmse").isNull().alias("_r_null"),
    )
    best = F.min(F.struct("_s_null", "_neg_s", "_r_null", "rmse", "exp_id", "spearman")).alias("_b")
    return keyed.groupBy("controlled_variable").agg(best, F.count(F.lit(1)).alias("n_runs")).select(
        "controlled_variable", F.col("_b.exp_id").alias("exp_id"), F.col("_b.spearman").alias("spearman"),
        F.col("_b.rmse").alias("rmse"), "n_runs",
    )


def runs_without_record(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Catalogue runs whose ``artifact_dir`` matches no metrics record."""
    missing = catalog.join(metrics, catalog["artifact_dir"] == metrics["run_dir"], "left_anti")
    return missing.select("artifact_dir", "exp_id", "label")
