"""Benchmark decontamination with DataFrame functions only.

The word windows of the benchmark texts form a small hash set, which is broadcast.
Each document's windows are probed against it while the document is scanned; a hit
counts only after its words have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import free_name
from adreach.sources.tables import read_table

WINDOW = 13
BROADCAST_WINDOWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; no words for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each different window (``key`` hash, ``width``, ``words``) with the ``items`` that hold it.

    An item of fewer than ``size`` words is one window; an item without words has none. Rows
    without an item_id give windows that name no item.
    """
    items = benchmark.select("item_id", word_list("text").alias("all")).withColumn("width", F.least(F.size("all"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - F.col("width") + 1))
    each = items.filter("width > 0").select("item_id", "all", "width", starts.alias("at"))
    each = each.select("item_id", "width", F.slice("all", F.col("at"), F.col("width")).alias("words"))
    return each.groupBy("width", "words").agg(F.collect_set("item_id").alias("items")).withColumn("key", F.xxhash64("words"))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, the merged word ranges hit (``spans``, from 0, ends excluded) and the ``items``.

    ``docs`` holds doc_id and text. Rows that repeat both are one document. A null text has no words.
    """
    known = benchmark_windows(benchmark, size).persist()
    widths = [r[0] for r in known.select("width").distinct().collect()] or [size]
    small = known.count() <= BROADCAST_WINDOWS
    known = known.select("key", "width", F.col("words").alias("known"), "items")
    words = docs.select("doc_id", F.xxhash64("text").alias("copy"), word_list("text").alias("words"))
    n = F.size("words")
    hits = None
    for width in sorted(widths, reverse=True):
        at = words.select("doc_id", "copy", "words", F.posexplode_outer("words").alias("at", "word"))
        window = F.slice("words", F.col("at") + 1, F.lit(width))
        at = at.select(
            "doc_id", "copy", "at", n.alias("n_words"), window.alias("window"),
            F.when(F.col("at") + width <= n, F.xxhash64(window)).alias("key"),
        )
        table = known.filter(F.col("width") == width)
        joined = at.join(F.broadcast(table) if small else table, "key", "left")
        found = F.when(F.col("window") == F.col("known"), F.struct("at", (F.col("at") + width).alias("end")))
        joined = joined.filter(found.isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
        part = joined.select("doc_id", "copy", "n_words", found.alias("span"), F.when(found.isNotNull(), F.col("items")).alias("items"))
        hits = part if hits is None else hits.unionByName(part)
    return hits.groupBy("doc_id", "copy").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def hit_words(spans: Column) -> Column:
    """Words covered by sorted ``spans``; overlapping ones count once."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["at"], done["reach"]))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add)["words"].cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, min_percent: int = 5) -> DataFrame:
    """``find_benchmark_words`` with ``n_hit`` and ``contaminated``: at least ``min_percent`` of the words are hit."""
    found = find_benchmark_words(docs, benchmark, size).withColumn("n_hit", hit_words(F.col("spans")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold little or nothing of the benchmark, with the same columns."""
    bad = contamination(docs.select("doc_id", "text"), benchmark).filter("contaminated").select("doc_id", "copy")
    own, copy = free_name(docs, "_own"), free_name(docs, "_copy")
    bad = bad.withColumnsRenamed({"doc_id": own, "copy": copy})
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad[own]) & (F.xxhash64(docs["text"]) == bad[copy]), "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document and how many of its words they cover."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
