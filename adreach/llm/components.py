"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``links`` (columns a, b); the component is its smallest id.

    Each round points every id at the smallest id next to it, first through its larger and
    then through its smaller neighbours, until nothing changes; rounds grow with the logarithm
    of the longest chain. A node with very many links is one partially aggregated row per task.
    Rounds are stored in the shared checkpoint folder, so a lost executor costs no earlier round.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = both.join(low, "a").filter("b > a AND b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = near.unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint()
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            roots = edges.selectExpr("b AS a", "b AS b").distinct()
            return edges.unionByName(roots).select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
