"""Where rows lie: an even spread over the cores, and positions and running totals in a global order without a single-task window.

Rows are range-partitioned by the order columns and stored with their partition,
since a second shuffle would draw other boundaries; each partition is numbered locally, and per-partition counts (one small row per partition, so a
broadcast bounded by the partition count) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.session import shared_dir


# Rows that one task takes on when there are many.
PART_ROWS = 50_000


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the cores: rows stored in a few large files would else keep only a few tasks busy."""
    rows = df.count()
    part = min(PART_ROWS, max(1000, -(-rows // (2 * df.sparkSession.sparkContext.defaultParallelism))))
    return df.repartition(max(1, -(-rows // part)))


def _ranged(df: DataFrame, order: list[Column], parts: int | None) -> DataFrame:
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(df.sparkSession)
    return df.repartitionByRange(max(1, n), *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def positions(df: DataFrame, order: list[Column], out: str = "pos", parts: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1-based position in ``order`` (ties broken by the order columns only)."""
    ranged = _ranged(df, order, parts)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def running_total(df: DataFrame, order: list[Column], value: str, out: str, parts: int | None = None) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over all rows up to and including this one in ``order``."""
    ranged = _ranged(df, order, parts)
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_part", "_local", "_offset"
    )
