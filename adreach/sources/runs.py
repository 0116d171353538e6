"""Run records: one metrics record per experiment run, stored as JSON by run.

Records are written with dynamic partition overwrite, so rewriting some runs
replaces exactly those runs' partitions and leaves the others; null fields are
written as explicit JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "run_dir"

RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("spearman", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("runtime_seconds", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_val", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("tfidf_max_features", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("axis", T.StringType()),
        T.StructField("ngram_max", T.LongType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("min_df", T.LongType()),
        T.StructField("max_df", T.DoubleType()),
    ]
)


def records_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Run records (dicts with ``run_dir`` and any record fields) as a DataFrame of the full schema."""
    schema = T.StructType([T.StructField(RUN_COLUMN, T.StringType(), False), *RUN_RECORD_SCHEMA.fields])
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(rows, schema)


def write_run_metrics(records: DataFrame, path: str) -> None:
    """Store one JSON record per run under ``<path>/run_dir=<name>/``, replacing only those runs."""
    (
        records.repartition(RUN_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(RUN_COLUMN)
        .json(path)
    )


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Every stored record with the superset schema; the run name comes from the record's folder."""
    df = spark.read.schema(RUN_RECORD_SCHEMA).json(path).select("*", F.col("_metadata.file_path").alias("_file"))
    run = F.regexp_extract("_file", f"{RUN_COLUMN}=([^/]+)/[^/]*$", 1)
    return df.select(F.url_decode(run).alias(RUN_COLUMN), *[f.name for f in RUN_RECORD_SCHEMA.fields])
