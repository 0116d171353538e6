"""Search-term files: one term per line, with comments and blank lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_term_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a text file; ``line_no`` orders the lines as they stand in the file."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    return spark.read.text(path).select(place.alias("line_no"), F.col("value").alias("line"))
