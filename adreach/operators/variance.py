"""How much of a measure's variation groups of equal rows leave unexplained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_variance(df: DataFrame, y_col: str, factors: dict[str, Column]) -> DataFrame:
    """``factor, groups, ads, within_sd, share`` of ``y_col`` for each of ``factors`` (name to grouping value).

    Only values that two or more rows share form groups; null values don't. ``within_sd`` is the pooled
    standard deviation inside the groups and ``share`` the part of the variance over the same rows that
    the groups account for: it is null if they don't vary, and may be negative. All factors are grouped in
    one pass whose partial sums keep a value with very many rows cheap; every factor has a row.
    """
    values = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in factors.items()])
    rows = df.select(F.col(y_col).cast("double").alias("y"), F.inline(values)).filter(F.col("value").isNotNull())
    groups = rows.groupBy("factor", "value").agg(
        F.count("y").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"), F.min("y").alias("low"), F.max("y").alias("high")
    ).filter("n > 1")
    mean = F.col("mean")
    sums = groups.groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("ads"), F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * mean).alias("s"), F.sum(F.col("n") * mean * mean).alias("ss"), (F.min("low") < F.max("high")).alias("varies"),
    )
    ads = F.col("ads")
    inside = F.col("within") / (ads - F.col("groups"))
    overall = (F.col("within") + F.col("ss") - F.col("s") * F.col("s") / ads) / (ads - 1)
    found = sums.select("factor", "groups", "ads", F.sqrt(inside).alias("within_sd"), F.when(F.col("varies"), 1 - inside / overall).alias("share"))
    names = df.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    return names.join(found, "factor", "left").select(
        "factor", F.coalesce("groups", F.lit(0)).alias("groups"), F.coalesce("ads", F.lit(0)).alias("ads"), "within_sd", "share"
    )
