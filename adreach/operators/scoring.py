"""Exact average ranks, Spearman correlation and RMSE without a global sort.

A ``Window.orderBy`` over all rows would run in one task. Instead ranks are
built from the distinct values with their multiplicities:

1. count rows per distinct value (partial aggregation, so a hot value costs one row);
2. cut the distinct values into buckets at approximate quantiles (computed in the
   plan and broadcast as one small array per ranked column);
3. a running sum inside each bucket plus the bucket's offset gives the number of
   smaller rows; ``rank = smaller + (count + 1) / 2``.

The ranks are exact whatever the bucket boundaries; the boundaries only balance
the work. Several columns are ranked in one pass, keyed by a ``side`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.operators.scalars import attach_row

# Pairs of two doubles and a count: a few megabytes.
ONE_TASK_PAIRS = 200_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, parts)


def side_ranks(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Average rank of each distinct value within its side.

    ``counts`` has columns ``side``, ``value`` (non-null double) and ``n`` (its
    multiplicity), one row per (side, value). Returns ``side, value, rank``.
    """
    b = _bucket_count(counts, buckets)
    fractions = [i / b for i in range(1, b)]
    bounds = counts.groupBy("side").agg(F.percentile_approx("value", fractions, 10 * b).alias("_bounds"))
    v = F.col("value")
    bucketed = counts.join(F.broadcast(bounds), "side").select(
        "side", "value", "n", F.size(F.filter("_bounds", lambda x: x <= v)).alias("_bucket")
    )
    totals = bucketed.groupBy("side", "_bucket").agg(F.sum("n").alias("_total"))
    earlier = Window.partitionBy("side").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("side", "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("side", "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_before", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return ranked.join(F.broadcast(offsets), ["side", "_bucket"]).select(
        "side", "value", (F.col("_offset") + F.col("_before") + (F.col("n") + 1) / 2.0).cast("double").alias("rank")
    )


def average_rank(df: DataFrame, value_col: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """``df`` with the average rank of ``value_col`` (ties share the mean position).

    Rows with a null value get a null rank.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.col(value_col).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("side", F.lit(0))
    )
    ranks = side_ranks(counts, buckets).select(F.col("value").alias("_v"), F.col("rank").alias(rank_col))
    return df.join(ranks, F.col(value_col).cast("double") == F.col("_v"), "left").drop("_v")


def value_pairs(df: DataFrame, y_col: str, p_col: str) -> DataFrame:
    """Each different pair ``_y, _p`` of the two columns with its number of rows ``_w``; pairs with a null are left out."""
    pairs = df.select(F.col(y_col).cast("double").alias("_y"), F.col(p_col).cast("double").alias("_p"))
    return pairs.filter("_y IS NOT NULL AND _p IS NOT NULL").groupBy("_y", "_p").agg(F.count(F.lit(1)).alias("_w"))


def _rank_both_at_once(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the average ranks ``_ry`` and ``_rp``, in one task."""
    def rank(value: str):
        upto = F.sum("_w").over(Window.orderBy(value))
        from_here = F.sum("_w").over(Window.orderBy(F.desc(value)))
        return (upto + F.col("_n") - from_here + 1) / 2.0

    whole = pairs.withColumn("_n", F.sum("_w").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return whole.select("*", rank("_y").alias("_ry"), rank("_p").alias("_rp"))


def _rank_in_buckets(pairs: DataFrame, buckets: int | None) -> DataFrame:
    """``pairs`` with the average ranks ``_ry`` and ``_rp``, ranked in many tasks."""
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("value")) for i, c in enumerate(("_y", "_p"))])
    counts = pairs.select(F.inline(sides), "_w").groupBy("side", "value").agg(F.sum("_w").alias("n"))
    ranks = side_ranks(counts, buckets)
    ry = ranks.filter("side = 0").select(F.col("value").alias("_y"), F.col("rank").alias("_ry"))
    rp = ranks.filter("side = 1").select(F.col("value").alias("_p"), F.col("rank").alias("_rp"))
    return attach_row(pairs.join(ry, "_y").join(rp, "_p"), pairs.agg(F.sum("_w").alias("_n")))


def score(df: DataFrame, y_col: str, p_col: str, buckets: int | None = None) -> DataFrame:
    """One row with ``spearman`` and ``rmse`` of the rows that have both values.

    ``spearman`` is null if a side is constant, both are null without rows. Rows with equal values are
    counted together first, so hot values cost nothing, and the table is read once. Up to
    ``ONE_TASK_PAIRS`` different pairs are ranked in one task, more (or with ``buckets``) in many; the
    ranks are the same. Their Pearson correlation is taken around the known rank mean ``(n + 1) / 2``,
    which keeps the sums well conditioned.
    """
    pairs = value_pairs(df, y_col, p_col).persist()
    try:
        few = buckets is None and pairs.count() <= ONE_TASK_PAIRS
        ranked = _rank_both_at_once(pairs) if few else _rank_in_buckets(pairs, buckets)
        mid = (F.col("_n") + 1) / 2.0
        dx, dy, w = F.col("_ry") - mid, F.col("_rp") - mid, F.col("_w")
        sums = ranked.agg(
            F.sum(w * dx * dy).alias("xy"), F.sum(w * dx * dx).alias("xx"), F.sum(w * dy * dy).alias("yy"),
            F.sqrt(F.sum(w * F.pow(F.col("_y") - F.col("_p"), 2)) / F.sum(w)).alias("rmse"),
        ).select(F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))).alias("spearman"), "rmse")
        return attach_row(df.sparkSession.range(1).select(), sums)
    finally:
        pairs.unpersist()


def score_groups(df: DataFrame, group: str, y_col: str, p_col: str, buckets: int | None = None) -> DataFrame:
    """``group, n, spearman, rmse``: the scores of :func:`score` within each value of ``group``, all in one pass.

    Ranks are taken within the group. Rows need both values. Groups are few: each is a row of bucket bounds in memory.
    """
    pairs = df.select(F.col(group).alias("_g"), F.col(y_col).cast("double").alias("_y"), F.col(p_col).cast("double").alias("_p"))
    pairs = pairs.filter("_y IS NOT NULL AND _p IS NOT NULL").groupBy("_g", "_y", "_p").agg(F.count(F.lit(1)).alias("_w")).persist()
    try:
        sides = F.array(*[F.struct(F.struct("_g", F.lit(i).alias("i")).alias("side"), F.col(c).alias("value")) for i, c in enumerate(("_y", "_p"))])
        ranks = side_ranks(pairs.select(F.inline(sides), "_w").groupBy("side", "value").agg(F.sum("_w").alias("n")), buckets)
        ry, rp = (
            ranks.filter(F.col("side.i") == i).select(F.col("side._g").alias("_g"), F.col("value").alias(c), F.col("rank").alias(f"_r{c}"))
            for i, c in enumerate(("_y", "_p"))
        )
        totals = pairs.groupBy("_g").agg(F.sum("_w").alias("_n"))
        mid = (F.col("_n") + 1) / 2.0
        dx, dy, w = F.col("_r_y") - mid, F.col("_r_p") - mid, F.col("_w")
        sums = pairs.join(ry, ["_g", "_y"]).join(rp, ["_g", "_p"]).join(totals, "_g").groupBy("_g").agg(
            F.sum("_w").alias("n"), F.sum(w * dx * dy).alias("xy"), F.sum(w * dx * dx).alias("xx"), F.sum(w * dy * dy).alias("yy"),
            F.sqrt(F.sum(w * F.pow(F.col("_y") - F.col("_p"), 2)) / F.sum(w)).alias("rmse"),
        )
        found = sums.select(F.col("_g").alias(group), "n", F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))).alias("spearman"), "rmse")
        return df.sparkSession.createDataFrame(found.collect(), found.schema)
    finally:
        pairs.unpersist()


def spearman(df: DataFrame, y_col: str, p_col: str, out_col: str = "spearman", buckets: int | None = None) -> DataFrame:
    """One row: Spearman correlation of ``y_col`` and ``p_col``; null if a side is constant."""
    return score(df, y_col, p_col, buckets).select(F.col("spearman").alias(out_col))


def rmse(df: DataFrame, y_col: str, p_col: str, out_col: str = "rmse") -> DataFrame:
    """One row: root mean squared error; null when there is no pair."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(y_col) - F.col(p_col), 2))).alias(out_col))
