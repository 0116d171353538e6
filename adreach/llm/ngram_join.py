"""Exact Jaccard join of documents on word n-grams through prefix trees.

Documents with equal n-gram sets collapse into one. N-grams are then counted in packed
form, which leaves only documents whose n-grams mostly occur elsewhere too: any other
document is too unlike all others. With rare n-grams first, two similar sets share one of
their first n-grams, so documents that share none can never meet. Documents that may meet
form blocks. In each block the sets, common n-grams first, make a prefix tree; a document
is compared with a whole branch at a time and leaves the branch when what remains of it is
too short. Branches that are linked already are skipped, so a large group of near copies
costs about one comparison per document and yields a tree of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.components import components
from adreach.llm.words import chunks, free_name, mix, scan, utf8, windows
from adreach.session import shared_dir
from adreach.sources.tables import read_table

SIZE = 5
PERCENT = 75
BLOCK_DOCS = 1000
# N-grams are counted in buckets that grow in number, not in size, with the documents.
BUCKET_DOCS = 10_000
MIN_BUCKETS = 24


def shingle_sets(texts: list[bytes | None], size: int = SIZE) -> list[np.ndarray]:
    """The different n-grams of each text as sorted hashes; a shorter text is one n-gram, one without words none."""
    words = scan(texts)
    grams, _ = windows(words, size)
    out = []
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= size:
            out.append(np.unique(grams[lo : hi - size + 1]))
        elif hi > lo:
            whole = np.uint64(hi - lo)
            for h in words.hashes[lo:hi]:
                whole = mix(np.array([whole ^ h]), 99)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def united(ids: np.ndarray, counts: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One set for each different id, from the sets of ``counts`` n-grams that lie in a row in ``grams``.

    A value that stands for several n-grams of a set stays as often as in the set that has it most.
    """
    row = np.repeat(np.arange(len(ids)), counts)
    grams = grams[np.lexsort((grams, row))]
    at = np.arange(len(grams))
    new = np.append(True, (row[1:] != row[:-1]) | (grams[1:] != grams[:-1]))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    order = np.lexsort((nth, grams, ids[row]))
    owner, grams, nth = ids[row][order], grams[order], nth[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1]) | (nth[1:] != nth[:-1]))
    return *np.unique(owner[new], return_counts=True), grams[new]


def set_summaries(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Per document with words: ``n`` n-grams, how many of them other documents have too, and a digest of the set.

    N-grams travel as packed arrays of 32 bits, which with their bucket tell them apart but for
    about one in a thousand; those only count as shared. Rows that repeat a doc_id are one document with the n-grams of all.
    """
    buckets = max(MIN_BUCKETS, docs.count() // BUCKET_DOCS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for lo, hi in chunks(texts):
                sets = shingle_sets(texts[lo:hi], size)
                grams = np.concatenate(sets)
                owner = np.repeat(np.arange(hi - lo), [len(s) for s in sets])
                bucket = ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket * (hi - lo) + owner, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)):
                    mine = order[cuts[b] : cuts[b + 1]]
                    docs_here, counts = np.unique(owner[mine], return_counts=True)
                    rows.append((int(b), ids[lo:hi][docs_here].tobytes(), counts.astype(np.uint32).tobytes(), grams[mine].astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(("bucket", "ids", "counts", "grams"), r)) for r in rows], packed)

    packed = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary())])
    summary = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("shared", pa.int64()), ("x", pa.int64()), ("y", pa.int64())])

    def count(table: pa.Table) -> pa.Table:
        ids, counts, grams = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("counts", np.uint32), ("grams", np.uint32))
        )
        if len(np.unique(ids)) < len(ids):
            ids, counts, grams = united(ids, counts, grams)
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        shared = np.zeros(len(grams), np.int64)
        shared[order[1:][same]] = 1
        shared[order[:-1][same]] = 1
        starts = np.cumsum(counts, dtype=np.int64) - counts
        known = grams + (np.uint64(table.column("bucket")[0].as_py()) << np.uint64(32))
        digests = [np.bitwise_xor.reduceat(mix(known, seed), starts).view(np.int64) for seed in (1, 2)]
        return pa.table([ids, counts.astype(np.int64), np.add.reduceat(shared, starts), *digests], schema=summary)

    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).filter("doc_id IS NOT NULL")
    rows = rows.mapInArrow(pack, "bucket bigint, ids binary, counts binary, grams binary")
    rows = rows.groupBy("bucket").applyInArrow(count, "doc_id bigint, n bigint, shared bigint, x bigint, y bigint")
    return rows.groupBy("doc_id").agg(F.sum("n").alias("n"), F.sum("shared").alias("shared"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))


class PrefixTree:
    """Sets of numbered n-grams, each in ascending order, as a tree of shared beginnings.

    ``docs`` are the sets in tree order; a branch is a run of n-grams that its documents
    ``low`` to ``high`` share, and holds its branches.
    """

    def __init__(self, docs: list[np.ndarray]):
        self.docs = docs
        self.root = self._grow(0, len(docs), 0)

    def _grow(self, low: int, high: int, depth: int) -> tuple:
        branches = []
        todo = [(low, high, depth, branches)]
        while todo:
            low, high, depth, into = todo.pop()
            while low < high and len(self.docs[low]) == depth:
                into.append((low, low + 1, depth, depth, depth, []))
                low += 1
            while low < high:
                first, last = self.docs[low][depth], low + 1
                while last < high and self.docs[last][depth] == first:
                    last += 1
                a, b = self.docs[low], self.docs[last - 1]
                m = min(len(a), len(b))
                differ = np.flatnonzero(a[depth:m] != b[depth:m])
                end = depth + int(differ[0]) if len(differ) else m
                longest = max(len(d) for d in self.docs[low:last])
                inner: list = []
                into.append((low, last, depth, end, longest, inner))
                if last - low > 1:
                    todo.append((low, last, end, inner))
                low = last
        return tuple(branches)


def linked_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that join what ``percent`` percent of common n-grams connects.

    Sets are sorted arrays of different hashes. The links form a forest: two sets that are linked
    through others get no link of their own.
    """
    grams, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(grams), np.int64)
    number[np.lexsort((grams, -often))] = np.arange(len(grams))
    numbered = [np.sort(x) for x in np.split(number[place], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=lambda i: numbered[i].astype(">i8").tobytes())
    tree = PrefixTree([numbered[i] for i in order])
    group, has, links = np.arange(len(sets)), np.zeros(len(grams), np.int8), []
    for x, own in enumerate(tree.docs):
        has[own] = 1
        todo = [(branch, 0) for branch in tree.root]
        while todo:
            (low, high, depth, end, longest, inner), common = todo.pop()
            if high <= x + 1 or (group[max(low, x + 1) : high] == group[x]).all():
                continue
            common += int(np.count_nonzero(has[tree.docs[low][depth:end]]))
            best = common + longest - end
            if 100 * best < percent * (len(own) + longest - best):
                continue
            if inner:
                todo += [(branch, common) for branch in inner]
            elif 100 * common >= percent * (len(own) + end - common):
                links.append((order[x], order[low]))
                group[group == group[low]] = group[x]
        has[own] = 0
    return links


def similar_documents(docs: DataFrame, size: int = SIZE, percent: int = PERCENT, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every doc_id of ``docs`` (doc_id, text).

    Documents link when at least ``percent`` percent of the n-grams that either has are common;
    a component is what links connect, named by its smallest doc_id. Documents without words, and
    rows without a doc_id, link with nothing. Rows that repeat a doc_id are one document with the
    n-grams of all, and come back once.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    seen = set_summaries(docs, size).checkpoint()
    copies = seen.groupBy("n", "x", "y").agg(F.min("doc_id").alias("first"), F.max("shared").alias("shared"))
    near = copies.filter(F.col("shared") * 100 >= F.col("n") * percent).select(F.col("first").alias("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                found = [s.view(np.int64) for s in shingle_sets(texts[lo:hi], size)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "grams"])

    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).join(near, "doc_id", "left_semi")
    found = rows.mapInArrow(sets, "doc_id bigint, grams array<bigint>")
    # Only rows that repeat a doc_id have to meet.
    if rows.count() > near.count():
        found = found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("grams"))).alias("grams"))
    found = found.checkpoint()

    # Counting n-grams and joining the counts back share this one shuffle.
    grams = found.select("doc_id", F.explode("grams").alias("gram")).repartition("gram")
    often = grams.groupBy("gram").agg(F.count("gram").alias("often")).filter("often > 1")
    ranked = grams.join(often, "gram").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("often", "gram"))).alias("ranked"))
    n = F.col("size")
    first = n - F.ceil(n * percent / 100) + 1 - (n - F.size("ranked"))
    # The sizes go into this join, not the sets themselves.
    starts = found.select("doc_id", F.size("grams").alias("size")).join(ranked, "doc_id").filter(first > 0).select("doc_id", F.explode(F.slice("ranked", F.lit(1), first.cast("int"))).alias("start"))
    starts = starts.select("doc_id", "start.gram")
    meet = starts.join(starts.groupBy("gram").agg(F.min("doc_id").alias("b")), "gram").select(F.col("doc_id").alias("a"), "b").filter("a <> b").distinct()
    blocks = components(meet)

    parts = F.ceil(F.col("docs") / block_docs).cast("int")
    sized = blocks.join(blocks.groupBy("component").agg(F.count("id").alias("docs")), "component")
    sized = sized.withColumn("parts", parts).withColumn("part", F.pmod(F.hash("id"), F.col("parts")))
    sized = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sized = sized.select(F.col("id").alias("doc_id"), "component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        pairs = linked_pairs([np.asarray(g.values).view(np.uint64) for g in table.column("grams")], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    links = components(found.join(sized, "doc_id").groupBy("component", "i", "j").applyInArrow(link, "a bigint, b bigint"))
    whole = copies.join(links, F.col("first") == F.col("id"), "left").select("n", "x", "y", F.coalesce("component", "first").alias("component_id"))
    whole = seen.join(whole, ["n", "x", "y"]).select("doc_id", "n", "component_id")
    every = docs.select(F.col("doc_id").cast("long")).distinct()
    return every.join(whole, "doc_id", "left").select("doc_id", F.coalesce("n", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of similar documents, with the same columns."""
    others = similar_documents(docs.select("doc_id", "text")).filter("component_id <> doc_id")
    own = free_name(docs, "_own")
    return docs.join(others.select(F.col("doc_id").alias(own)), F.col("doc_id") == F.col(own), "left_anti")


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents of every document."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
