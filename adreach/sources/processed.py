"""The prepared modelling table on disk, stored by split.

Partitioning by ``split`` lets a training job read only ``split=train`` and
``split=val`` folders (partition pruning), and the explicit schema keeps
``delivery_start`` a timestamp on reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("sponsor", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("impressions_mid", T.DoubleType()),
        T.StructField("log_impressions_mid", T.DoubleType()),
        T.StructField("spend_mid", T.DoubleType()),
        T.StructField("delivery_start", T.TimestampType()),
        T.StructField("split", T.StringType()),
    ]
)
COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]


def write_processed_table(prepared: DataFrame, path: str) -> None:
    """Overwrite the table at ``path``, one folder per split."""
    prepared.select(*COLUMNS).write.mode("overwrite").partitionBy("split").parquet(path)


def read_processed(
    spark: SparkSession, path: str, splits: tuple[str, ...] | None = None, id_type: T.DataType = T.LongType()
) -> DataFrame:
    """Reload the table with fixed types; ``splits`` reads only those split folders.

    ``id_type`` is the type of ``row_no``: a table made from ads instead of export rows holds their ids.
    """
    schema = T.StructType([T.StructField("row_no", id_type), *PROCESSED_SCHEMA.fields[1:]])
    df = spark.read.schema(schema).parquet(path)
    if splits:
        df = df.filter(F.col("split").isin(*splits))
    return df.select(*COLUMNS)
