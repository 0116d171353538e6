"""Headered CSV exports of ads: written and read back with every column as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_ads_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered, double-quoted CSV (UTF-8), values unchanged; nulls become empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_ads_csv(spark: SparkSession, path: str, null_markers: Iterable[str] = ()) -> DataFrame:
    """Read a headered CSV export with an explicit all-string schema named from its header.

    Quoted fields may span lines and hold commas and doubled quotes. Empty fields
    read as null, as does any whole value listed in ``null_markers``.
    """
    options = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
    header = spark.read.options(**options).option("inferSchema", "false").csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    raw = spark.read.options(**options).schema(schema).option("enforceSchema", "false").csv(path)
    markers = [m for m in null_markers]

    def cleaned(name: str):
        c = F.nullif(F.col(f"`{name}`"), F.lit(""))
        if markers:
            c = F.when(c.isin(markers), F.lit(None).cast("string")).otherwise(c)
        return c.alias(name)

    return raw.select(*[cleaned(n) for n in header])


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered advertiser report, all columns as text, headers trimmed.

    Lines with more fields than the header are skipped, also where the extra ones are empty;
    shorter lines end in nulls. Quoted fields may span lines and hold commas.
    """
    options = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
    names = [c.strip() for c in spark.read.options(**options).csv(path).columns]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "_uneven"]])
    # The reader keeps the text of each line whose number of fields differs from the header's.
    kept = {"columnNameOfCorruptRecord": "_uneven", "columnPruning": "false"}
    unquoted = F.regexp_replace("_uneven", '"(?:[^"]|"")*"', "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    return spark.read.options(**options, **kept).schema(schema).csv(path).filter(F.coalesce(fields, F.lit(0)) <= len(names)).drop("_uneven")
