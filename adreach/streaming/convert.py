"""The flat ad table kept up to date while ad records are appended to the JSON-lines log.

The log folder is read as a stream with the fixed ad schema; blank lines are
skipped and malformed lines dropped; each record becomes one flat row. The file
sink commits each micro-batch in its own metadata log together with the
checkpoint, so a restart neither loses nor repeats a row, and readers of the
sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adreach.operators.convert import normalise_api_records
from adreach.sources.ads import AD_FIELDS, CORRUPT


def log_stream(spark: SparkSession, log_dir: str, extra: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid records of the JSON-lines log as a stream."""
    fields = list(AD_FIELDS.fields) + (list(extra.fields) if extra else [])
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(log_dir).filter(F.col(CORRUPT).isNull()).drop(CORRUPT)


def start_log_conversion(
    spark: SparkSession,
    log_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the flat form of every new log record to the Parquet table at ``sink_dir``."""
    flat = normalise_api_records(log_stream(spark, log_dir, max_files_per_trigger=max_files_per_trigger))
    writer = flat.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
