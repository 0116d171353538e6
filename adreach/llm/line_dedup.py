"""Removal of lines that many documents share.

Lines found in several documents go into a sharded index: a minimal perfect hash per
shard and compact arrays with a fingerprint, the number of documents and the document
that keeps the line. Documents probe those arrays while their text is rewritten, so
lines are never joined with lines. An index too large to broadcast is probed shard by
shard: line hashes travel to the shards, and the lines to drop come back per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import add_column, free_name, mix, utf8
from adreach.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_LINES = 100_000
BROADCAST_BYTES = 64 << 20
SALTS = 8

LINE_DDL = "slot bigint, print bigint"
REPORT_DDL = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def line_hashes(text: bytes | None, min_chars: int = MIN_CHARS) -> tuple[list[bytes], list[int], np.ndarray]:
    """The lines of ``text``, the numbers of those long enough to drop and their 128-bit keys.

    A line's key ignores white space at both ends and the case of A-Z.
    """
    lines = (text or b"").split(b"\n")
    at, keys = [], []
    for i, line in enumerate(lines):
        key = line.strip().lower()
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            at.append(i)
            keys.append(xxhash.xxh3_128_digest(key))
    return lines, at, np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)


class PerfectHash:
    """Maps each of n known distinct keys to its own number below n.

    Level by level, keys that land alone on a bit take it; the others try the next
    level. A key's number is the count of set bits before its own. Keys that are not
    known get -1 or another key's number.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int32) - 1 + np.int32(before) for x, before in zip(levels, counts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = mix(keys, len(levels)) % np.uint64(2 * len(keys) + 7)
            hits = np.bincount(place.astype(np.int64), minlength=2 * len(keys) + 7)
            levels.append(hits == 1)
            keys = keys[hits[place.astype(np.int64)] > 1]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            place = (mix(keys[todo], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[todo[hit]] = rank[place[hit]]
            todo = todo[~hit]
        return out

    def dump(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def load(cls, blobs: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b[8:], np.uint8), count=int.from_bytes(b[:8], "little")).view(bool) for b in blobs])


class Shard:
    """One shard of the index: the perfect hash and its arrays."""

    def __init__(self, row: dict):
        self.table = PerfectHash.load(row["levels"])
        self.prints, self.counts, self.keepers = (np.frombuffer(row[c], np.int64) for c in ("prints", "counts", "keepers"))

    def keeper(self, slots: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is in the index, and the document that keeps it."""
        at = self.table.find(slots.view(np.uint64))
        known = (at >= 0) & (self.prints[at] == prints)
        return known, self.keepers[at]


def _document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (doc_id, slot, print) for each different long line of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(line_hashes(t, min_chars)[2], axis=0) for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            both = np.concatenate([np.zeros((0, 2), np.int64), *keys])
            yield pa.RecordBatch.from_arrays([ids, pa.array(both[:, 0]), pa.array(both[:, 1])], names=["doc_id", "slot", "print"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(run, f"doc_id bigint, {LINE_DDL}")


def build_index(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The index of lines in at least ``min_docs`` documents, one row per shard.

    Rows without a doc_id don't count as documents.
    """
    lines = _document_lines(docs, min_chars).groupBy("slot", "print")
    repeated = lines.agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs)
    repeated = repeated.persist()
    shards = max(1, -(-repeated.count() // SHARD_LINES))

    def build(table: pa.Table) -> pa.Table:
        slots, prints, counts, keepers = (table.column(c).to_numpy() for c in ("slot", "print", "n", "keeper"))
        perfect = PerfectHash.build(slots.view(np.uint64))
        order = np.argsort(perfect.find(slots.view(np.uint64)))
        row = {"shard": [table.column("shard")[0].as_py()], "shards": [shards], "levels": [perfect.dump()]}
        row |= {k: [v[order].tobytes()] for k, v in (("prints", prints), ("counts", counts), ("keepers", keepers))}
        return pa.table(row, pa.schema([
            ("shard", pa.int64()), ("shards", pa.int64()), ("levels", pa.list_(pa.binary())),
            ("prints", pa.binary()), ("counts", pa.binary()), ("keepers", pa.binary()),
        ]))

    index = repeated.dropDuplicates(["slot"]).withColumn("shard", F.pmod("slot", F.lit(shards))).groupBy("shard")
    out = index.applyInArrow(build, "shard bigint, shards bigint, levels array<binary>, prints binary, counts binary, keepers binary")
    return out.persist()


def _rewritten(text: bytes | None, min_chars: int, is_gone: Callable[[np.ndarray], np.ndarray]) -> tuple[str, int, int]:
    lines, at, keys = line_hashes(text, min_chars)
    gone = {at[i] for i in np.flatnonzero(is_gone(keys))} if at else set()
    return b"\n".join([x for i, x in enumerate(lines) if i not in gone]).decode(), len(lines), len(gone)


def _report(rows: list[tuple[str, int, int]]) -> pa.Array:
    types = (pa.string(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(
    docs: DataFrame, name: str, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """``docs`` with the struct ``name``: the text left, ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents stays only in the largest doc_id that holds it. A null or empty text is one empty
    line. Rows with the same doc_id count as one document; rows without a doc_id don't count and
    lose every repeated line.
    """
    index = build_index(docs, min_chars, min_docs)
    size = index.agg(F.sum(F.length("prints") * 3)).first()[0] or 0
    probe = _probe_broadcast if size <= broadcast_bytes else _probe_shards
    return probe(docs, index, name, min_chars)


def _probe_broadcast(docs: DataFrame, index: DataFrame, name: str, min_chars: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in index.collect()])
    index.unpersist()
    loaded: dict[int, Shard] = {}

    def report(texts: list[bytes | None], ids: list[int | None]) -> pa.Array:
        if not loaded:
            loaded.update({row["shard"]: Shard(row) for row in sent.value})
        shards = sent.value[0]["shards"] if sent.value else 1

        def gone(keys: np.ndarray, doc: int | None) -> np.ndarray:
            out, shard = np.zeros(len(keys), bool), keys[:, 0] % shards
            for s in set(shard.tolist()) & set(loaded):
                mine = np.flatnonzero(shard == s)
                known, keeper = loaded[s].keeper(keys[mine, 0], keys[mine, 1])
                out[mine] = known & ((keeper != doc) if doc is not None else True)
            return out

        return _report([_rewritten(t, min_chars, lambda keys, doc=doc: gone(keys, doc)) for t, doc in zip(texts, ids)])

    return add_column(docs, [utf8("text"), F.col("doc_id").cast("long")], name, REPORT_DDL, report)


def _probe_shards(docs: DataFrame, index: DataFrame, name: str, min_chars: int) -> DataFrame:
    """Lines travel to the shards, a shard's lines over ``SALTS`` tasks so that a very common line isn't one task's."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    lines = _document_lines(docs, min_chars).withColumn("shard", F.pmod("slot", F.lit(shards)))
    lines = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    copies = index.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))

    def probe(found: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows or not found.num_rows:
            return found.select(["doc_id", "print"]).slice(0, 0)
        ids = found.column("doc_id").combine_chunks()
        known, keeper = Shard(shard.to_pylist()[0]).keeper(found.column("slot").to_numpy(), found.column("print").to_numpy())
        gone = known & ((keeper != ids.fill_null(0).to_numpy()) | ids.is_null().to_numpy(zero_copy_only=False))
        return found.select(["doc_id", "print"]).filter(pa.array(gone))

    gone = lines.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInArrow(probe, "doc_id bigint, print bigint")
    prints, own = free_name(docs, "_prints"), free_name(docs, "_own")
    gone = gone.groupBy(F.col("doc_id").alias(own)).agg(F.collect_set("print").alias(prints))
    both = docs.join(gone.hint("shuffle_hash"), docs["doc_id"].cast("long").eqNullSafe(gone[own]), "left").drop(own)

    def report(texts: list[bytes | None], lost: list[list[int] | None]) -> pa.Array:
        return _report([_rewritten(t, min_chars, lambda keys, gone=gone: np.isin(keys[:, 1], gone or [])) for t, gone in zip(texts, lost)])

    return add_column(both, [utf8("text"), F.col(prints)], name, REPORT_DDL, report).drop(prints)


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, with the same columns; ``text`` is what is left."""
    name = free_name(docs, "_lines")
    left = drop_repeated_lines(docs, name)
    return left.select(*(F.col(name)["text"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document and a digest of the text left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = drop_repeated_lines(docs, "lines")
    return report.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))
