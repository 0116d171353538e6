"""Removal of passages that earlier documents hold, to the byte.

Every string of ``SPAN`` bytes that also starts in a document with a smaller id goes. Three
steps find them all:

1. Texts are cut where their content says so. A piece that an earlier document has too is
   known at once, from its digest; of all its copies only the first goes on.
2. Every span holds an anchor, the least hash of its short strings, at the same place in all
   its copies. Anchors that different pieces share give short contexts, grouped by anchor.
3. Each group of contexts is split into shards whose Burrows-Wheeler transforms are built
   apart and merged by refining how they interleave: after k rounds rows are in the order of
   their first k symbols, without sorting the suffixes of all shards again. Rows still
   together at ``SPAN`` symbols form an interval of one repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import add_column, mix, utf8
from adreach.session import shared_dir
from adreach.sources.tables import read_table

SPAN = 50
GRAM = 24
REACH = SPAN - GRAM
PIECE_BITS = 7
# Symbols that each round of refinement adds; SPAN is a multiple of it.
STEP = 5
SHARD_BYTES = 4 << 20
# Digests and anchors are compared in buckets that grow in number, not in size, with the documents.
BUCKET_DOCS = 10_000
MIN_BUCKETS = 24
REPORT_DDL = "struct<n_bytes:bigint,kept:binary,spans:array<struct<start:bigint,end:bigint>>>"


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 16 and of the ``GRAM`` bytes from each byte on; the high bits are the well-spread ones."""
    h = _BYTES[data]
    for n in (1, 2, 4, 8):
        half = h
        h = h[:-n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) + h[n:]
    return h, h[: len(data) - GRAM + 1] * np.uint64(0xC2B2AE3D27D4EB4F) + half[GRAM - 8 : len(data) - 7]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


class Pieces:
    """The pieces of one text of at least ``SPAN`` bytes, and its anchors.

    Piece i stands for the spans that start from ``cuts[i]`` to ``cuts[i + 1]``.
    """

    def __init__(self, text: bytes):
        self.text, self.starts = text, len(text) - SPAN + 1
        cut, gram = _rolling(np.frombuffer(text, np.uint8))
        at = np.flatnonzero(cut[: self.starts] >> np.uint64(64 - PIECE_BITS) == 0)
        self.cuts = np.concatenate([[0], at[at > 0], [self.starts]])
        rank = (gram >> np.uint64(32)).astype(np.uint32)
        least = np.zeros(self.starts + 2 * REACH, np.uint32)
        least[REACH:-REACH] = _sliding(rank, REACH + 1, np.minimum)
        self.anchors = np.flatnonzero(_sliding(least, REACH + 1, np.maximum) == rank)
        self.hashes = mix(gram[self.anchors])

    def digests(self) -> np.ndarray:
        """A 128-bit digest of each piece with the bytes its last span reaches, as two numbers."""
        cuts = self.cuts.tolist()
        keys = [xxhash.xxh3_128_digest(self.text[a : b + SPAN - 1]) for a, b in zip(cuts, cuts[1:])]
        return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor (its number) with each piece that has a span round it."""
        low = np.searchsorted(self.cuts, np.maximum(self.anchors - REACH, 0), "right") - 1
        high = np.searchsorted(self.cuts, np.minimum(self.anchors, self.starts - 1), "right") - 1
        n = high - low + 1
        anchor = np.repeat(np.arange(len(n)), n)
        return anchor, np.arange(len(anchor)) - np.repeat(np.cumsum(n) - n, n) + low[anchor]


def _describe(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed digests (kind 0) and anchors (kind 1) of all texts by bucket, with the rows they come from."""
    schema = pa.schema([("kind", pa.int32()), ("bucket", pa.int64()), ("rows", pa.binary()), ("counts", pa.binary()), ("a", pa.binary()), ("b", pa.binary())])

    def packed(kind: int, rows: np.ndarray, owner: np.ndarray, bucket: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[dict]:
        order = np.argsort(bucket * (len(rows) + 1) + owner, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[k] : cuts[k + 1]]
            held, counts = np.unique(owner[mine], return_counts=True)
            yield {"kind": kind, "bucket": int(k), "rows": rows[held].tobytes(), "counts": counts.astype(np.uint32).tobytes(), "a": a[mine].tobytes(), "b": b[mine].tobytes()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = np.stack([batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()], axis=1), batch.column("text").to_pylist()
            for lo in range(0, len(texts), 2000):
                digests, pieces, anchors, tags = [], [], [], []
                for text in texts[lo : lo + 2000]:
                    piece = Pieces(text)
                    keys = piece.digests()
                    anchor, place = piece.places()
                    digests.append(keys)
                    pieces.append(np.stack([piece.cuts[:-1], piece.cuts[1:]], axis=1).astype(np.uint32))
                    anchors.append(piece.hashes)
                    # The pieces round an anchor; where they are the same, so are all spans round it.
                    tags.append(np.add.reduceat(mix(keys[place, 0]), np.flatnonzero(np.diff(anchor, prepend=-1))).astype(np.uint32))
                owner = [np.repeat(np.arange(len(x)), list(map(len, x))) for x in (digests, anchors)]
                keys, hashes = np.concatenate(digests), np.concatenate(anchors)
                mine = ids[lo : lo + 2000]
                out = [*packed(0, mine, owner[0], (keys[:, 0] % np.uint64(buckets)).astype(np.int64), keys, np.concatenate(pieces))]
                out += packed(1, mine, owner[1], ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32), np.concatenate(tags))
                yield pa.RecordBatch.from_pylist(out, schema)

    return docs.mapInArrow(describe, "kind int, bucket bigint, rows binary, counts binary, a binary, b binary")


def _by_row(kind: int, rows: np.ndarray, values: np.ndarray) -> pa.Table:
    """``values`` packed per row of the documents; ``rows`` has the doc_id and text hash for each."""
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    rows, values = rows[order], values[order]
    first = np.flatnonzero(np.concatenate([[len(rows) > 0], (rows[1:] != rows[:-1]).any(axis=1)])[: len(rows)])
    found = [v.tobytes() for v in np.split(values, first[1:])] if len(first) else []
    return pa.table({"doc_id": rows[first, 0], "row": rows[first, 1], "kind": pa.array([kind] * len(first), pa.int32()), "found": pa.array(found, pa.binary())})


def _resolve(table: pa.Table) -> pa.Table:
    """Per row the starts in pieces that an earlier document has, or the anchors that different pieces share."""
    kind = table.column("kind")[0].as_py()
    rows, counts, a, b = (b"".join(table.column(c).to_pylist()) for c in ("rows", "counts", "a", "b"))
    row = np.repeat(np.frombuffer(rows, np.int64).reshape(-1, 2), np.frombuffer(counts, np.uint32), axis=0)
    if kind == 0:
        keys, doc = np.frombuffer(a, np.uint64).reshape(-1, 2), row[:, 0]
        order = np.lexsort((doc, keys[:, 1], keys[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]).any(axis=1)
        first = doc[order][new][np.cumsum(new) - 1]
        found = order[first < doc[order]]
        return _by_row(kind, row[found], np.frombuffer(b, np.uint32).reshape(-1, 2)[found])
    prints = np.frombuffer(a, np.uint32)
    both = np.unique(prints.astype(np.uint64) << np.uint64(32) | np.frombuffer(b, np.uint32)) >> np.uint64(32)
    found = np.flatnonzero(np.isin(prints, both[1:][both[1:] == both[:-1]].astype(np.uint32)))
    return _by_row(kind, row[found], prints[found])


def _contexts(text: bytes, gone: list[bytes], shared: list[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
    """Anchor, its place in the context, first byte and bytes of each context of ``text`` that is still to be compared."""
    piece = Pieces(text)
    seen = np.zeros(len(piece.cuts), bool)
    seen[np.searchsorted(piece.cuts, np.frombuffer(b"".join(gone), np.uint32)[::2])] = True
    anchor, place = piece.places()
    at = np.flatnonzero(~seen[place] & np.isin(piece.hashes.astype(np.uint32), np.frombuffer(b"".join(shared), np.uint32))[anchor])
    where = piece.anchors[anchor[at]]
    low = np.maximum(piece.cuts[place[at]], where - REACH)
    high = np.minimum(piece.cuts[place[at] + 1] - 1, where) + SPAN
    for key, offset, a, b in zip(piece.hashes[anchor[at]].view(np.int64).tolist(), (where - low).tolist(), low.tolist(), high.tolist()):
        yield key, offset, a, text[a:b]


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` (symbols below 512) in the order of their first ``SPAN`` symbols or more, and the ``STEP`` symbols before each."""
    padded = np.concatenate([text, np.zeros(7, text.dtype)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for k in range(7):
        key = key << np.uint64(9) | padded[k : k + len(text)]
    depth = 7
    while True:
        order = np.argsort(key)
        if depth >= SPAN:
            before = np.zeros(len(text), np.int64)
            for k in range(STEP, 0, -1):
                before = before << 9 | text.take(order - k, mode="wrap")
            return order, before
        rank = np.zeros(len(text), np.uint64)
        rank[order[1:]] = np.cumsum(key[order][1:] != key[order][:-1])
        key = rank << np.uint64(32) | np.append(rank[depth:], np.zeros(min(depth, len(rank)), np.uint64))
        depth *= 2


def _stable_order(values: np.ndarray) -> np.ndarray:
    """A stable order of numbers below 2^32; 16 bits at a time, which numpy sorts by counting."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    if len(values) > 65536:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def merge_transforms(shards: list[np.ndarray], rounds: int = SPAN // STEP) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transformed shards: the shard of each merged row and its interval.

    ``shards`` hold the ``STEP`` symbols before each row. Each round puts rows in the order of so many
    more symbols; rows of one interval agree in all the symbols compared.
    """
    symbols = np.unique(np.concatenate(shards), return_inverse=True)[1]
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), list(map(len, shards)))
    interval = np.zeros(len(source), np.int64)
    parts = np.split(symbols, np.cumsum(list(map(len, shards)))[:-1])
    order = None
    for _ in range(rounds):
        if order is None:
            before = np.empty_like(symbols)
            for shard, part in enumerate(parts):
                before[source == shard] = part
            order = _stable_order(before)
            differs = np.diff(before[order]) != 0
        old = interval[order]
        new = np.zeros(len(order), np.int64)
        np.cumsum(differs | (old[1:] != old[:-1]), out=new[1:])
        moved = source[order]
        settled = np.array_equal(moved, source)
        if settled and np.array_equal(new, interval):
            break
        source, interval = moved, new
        if not settled:
            order = None
    return source, interval


def repeated_starts(strings: list[bytes], docs: np.ndarray, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``strings`` a span begins that a string of a smaller document has too: string numbers and bytes."""
    shards, of, at, low = [], [], [], 0
    size = 0
    for i, s in enumerate(strings):
        size += len(s) + 1
        if size >= shard_bytes or i == len(strings) - 1:
            mine = strings[low : i + 1]
            text = np.frombuffer(b"\0".join(mine) + b"\0", np.uint8).astype(np.uint16) + 1
            lengths = np.array([len(x) + 1 for x in mine])
            ends = np.cumsum(lengths)
            text[ends - 1] = 0
            order, before = transform(text)
            string = np.repeat(np.arange(len(mine)), lengths)[order]
            shards.append(before)
            of.append(string + low)
            at.append(order - (ends - lengths)[string])
            low, size = i + 1, 0
    source, interval = merge_transforms(shards)
    rows = np.argsort(source, kind="stable")
    string, start = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
    string[rows], start[rows] = np.concatenate(of), np.concatenate(at)
    whole = np.array([len(s) for s in strings])[string] - start >= SPAN
    string, start, interval = string[whole], start[whole], interval[whole]
    first = np.full(interval.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, docs[string])
    later = first[interval] < docs[string]
    return string[later], start[later]


def _may_match(strings: list[bytes], which: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers of the ``strings`` that can share a span with another one; string ``which`` has an anchor ``at``.

    A span round an anchor reaches half of what it lacks to one side at least, so both strings have that much in common.
    """
    half = REACH // 2
    lengths = np.array([len(s) for s in strings])
    data = _BYTES[np.frombuffer(b"".join(strings), np.uint8)]
    start = (np.cumsum(lengths) - lengths)[which] + at
    left, right = at >= half, at + GRAM + half <= lengths[which]
    start, owner = np.concatenate([start[left] - half, start[right]]), np.concatenate([which[left], which[right]])
    side = np.zeros(len(start), np.uint64)
    side[: np.count_nonzero(left)] = 1
    for k in range(GRAM + half):
        side = side * np.uint64(0x9E3779B97F4A7C15) + data[start + k]
    order = np.lexsort((owner, side))
    side, owner = side[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], side[1:] != side[:-1]])[: len(side)])
    size = np.diff(np.append(first, len(side)))
    return np.unique(owner[np.repeat(owner[first] != owner[first + size - 1], size)])


def _compare(table: pa.Table) -> pa.Table:
    """The starts of spans to remove among the contexts of one bucket, packed per row of the documents."""
    docs, row, starts, at = (table.column(c).to_numpy() for c in ("doc_id", "row", "start", "at"))
    texts = table.column("context").to_pylist()
    place = {t: i for i, t in enumerate(dict.fromkeys(texts))}
    which = np.array([place[t] for t in texts])
    first = np.full(len(place), np.iinfo(np.int64).max)
    np.minimum.at(first, which, docs)
    distinct = list(place)
    mixed = _may_match(distinct, which, at)
    string, place_in = repeated_starts([distinct[i] for i in mixed], first[mixed]) if len(mixed) else (mixed, mixed)
    order = np.lexsort((place_in, string))
    string, place_in = mixed[string[order]], place_in[order]
    new = np.ones(len(string), bool)
    new[1:] = (string[1:] != string[:-1]) | (place_in[1:] != place_in[:-1] + 1)
    run, last = string[new], np.append(new[1:], True)[: len(new)]
    low, high = place_in[new], place_in[last] + 1
    # A context that an earlier document has too goes whole; the first copy loses what other contexts repeat.
    whole = np.flatnonzero(first[which] < docs)
    part = np.flatnonzero(first[which] == docs)
    begin = np.searchsorted(run, which[part])
    count = np.searchsorted(run, which[part], "right") - begin
    part = np.repeat(part, count)
    of = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
    lengths = np.array([len(t) for t in distinct])
    lows = np.concatenate([starts[whole], starts[part] + low[of]])
    highs = np.concatenate([starts[whole] + lengths[which[whole]] - SPAN + 1, starts[part] + high[of]])
    owner = np.concatenate([whole, part])
    return _by_row(0, np.stack([docs[owner], row[owner]], axis=1), np.stack([lows, highs], axis=1).astype(np.uint32))


def _report(text: bytes | None, gone: list[bytes] | None) -> dict:
    """What stays of ``text`` when all spans go whose first bytes are in ``gone``, packed ranges."""
    text = text or b""
    if not gone:
        return {"n_bytes": len(text), "kept": text, "spans": []}
    ranges = np.frombuffer(b"".join(gone), np.uint32).reshape(-1, 2).astype(np.int64)
    ranges = ranges[np.argsort(ranges[:, 0])]
    reach = np.maximum.accumulate(ranges[:, 1]) + SPAN - 1
    new = np.flatnonzero(ranges[1:, 0] > reach[:-1]) + 1
    low, high = ranges[np.concatenate([[0], new]), 0].tolist(), reach[np.append(new - 1, -1)].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)]))
    return {"n_bytes": len(text), "kept": kept, "spans": [{"start": a, "end": b} for a, b in zip(low, high)]}


def drop_repeated_passages(docs: DataFrame, name: str) -> DataFrame:
    """``doc_id, text`` of ``docs`` with the struct ``name``: ``n_bytes``, the bytes ``kept`` and the ``spans`` removed.

    Null texts are empty. Rows with the same doc_id are one document to others, and don't lose what only
    they share; rows without a doc_id lose nothing and take nothing from others.
    """
    shared_dir(docs.sparkSession)
    buckets = max(MIN_BUCKETS, docs.count() // BUCKET_DOCS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).withColumn("row", F.coalesce(F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)))
    # The hash tells rows of one doc_id apart; 32 bits do, and travel with every anchor. Both joins below take the texts by a key that is never null, so they share one shuffle of the texts.
    keyed = texts.withColumn("own", F.coalesce("doc_id", F.lit(0)))
    long = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= SPAN))
    ddl = "doc_id bigint, row bigint, kind int, found binary"
    replies = _describe(long, buckets).groupBy("kind", "bucket").applyInArrow(_resolve, ddl).checkpoint()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Dropped here: a filter before the join would keep it from sharing the shuffle.
            batch = batch.filter(batch.column("doc_id").is_valid())
            texts, gone, shared = (batch.column(c).to_pylist() for c in ("text", "gone", "shared"))
            found = [(i, *c) for i, reply in enumerate(zip(texts, gone, shared)) for c in _contexts(*reply)]
            number, *values, context = zip(*found) if found else ((), (), (), (), ())
            number = pa.array(number, pa.int64())
            columns = [batch.column("doc_id").take(number), batch.column("row").take(number), *(pa.array(v, pa.int64()) for v in values)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(context, pa.binary())], names=["doc_id", "row", "anchor", "at", "start", "context"])

    def per_row(rows: DataFrame) -> DataFrame:
        gone, shared = (F.collect_list(F.when(F.col("kind") == k, F.col("found"))) for k in (0, 1))
        return rows.groupBy(F.coalesce("doc_id", F.lit(0)).alias("own"), "row").agg(gone.alias("gone"), shared.alias("shared")).hint("shuffle_hash")

    asked = keyed.join(per_row(replies).filter(F.size("shared") > 0), ["own", "row"]).drop("own")
    near = asked.mapInArrow(contexts, "doc_id bigint, row bigint, anchor bigint, at bigint, start bigint, context binary")
    near = near.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(32 * buckets))).drop("anchor")
    spans = near.groupBy("bucket").applyInArrow(_compare, ddl)
    joined = keyed.join(per_row(replies.filter("kind = 0").unionByName(spans)), ["own", "row"], "left")
    joined = joined.select("doc_id", "text", F.when(F.col("doc_id").isNotNull(), F.col("gone")).alias("gone"))
    out = add_column(joined, [F.col("text"), F.col("gone")], name, REPORT_DDL, lambda t, g: pa.array([_report(*x) for x in zip(t, g)], _REPORT))
    return out.withColumn("text", F.col("text").cast("string"))


_REPORT = pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document and a digest of the rest."""
    report = drop_repeated_passages(read_table(spark, data_dir, "documents"), "r")
    removed = F.col("r.n_bytes") - F.length("r.kept")
    return report.select("doc_id", "r.n_bytes", removed.cast("long").alias("n_removed"), F.size("r.spans").cast("long").alias("n_spans"), F.sha2("r.kept", 256).alias("kept_sha256"))
