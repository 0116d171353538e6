"""Shared beginnings of conversations, as double-array tries over shards of sorted conversations.

Each turn becomes a digest and its number of words; a conversation is the row of its turns, its
path. Equal conversations are one path. Shards are ranges of the sorted paths, so conversations
that begin alike lie together, and a beginning that very many share is spread over many shards.
In a shard, turns get dense numbers, BASE and CHECK arrays hold the trie, and all paths walk it
level by level. Only nodes on a shard's first and last path can occur in other shards; these few
are merged over all shards by the digest of their beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.session import shared_dir

TURN_BYTES = 20
# Shards grow in number, not in size, with the conversations.
SHARD_PATHS = 20_000
MIN_SHARDS = 24
# Conversation ids are joined to text in pieces of at most 2 ** ID_BITS.
ID_BITS = 14
BATCH_ROWS = 1_000

PATH_DDL = "shard int, path binary, n bigint, conv_id bigint, ends string"
NODE_DDL = (
    "shard int, slot bigint, parent bigint, key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)
NODE_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("slot", pa.int64()), ("parent", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()),
])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_record(role: Column, text: Column) -> Column:
    """A turn as 40 hexadecimal digits: a digest of role and text, then the number of words in the text."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(words), 8, "0"))


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` of every conversation of ``turns``, and of every other one in ``conv_ids``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn"), role.alias("role"), turn_record(role, text).alias("record")).alias("turn")
    )
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    records = F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["record"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(records, "")).alias("path"))


def unite_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different path of a sorted partition; ids are hashed as they stream by."""
    path, n, first, digest, rows = None, 0, 0, None, []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, names=["path", "n", "conv_id", "ends"])

    for found in batches:
        for row in found.to_pylist():
            if row["path"] != path:
                if digest:
                    rows.append((path, n, first, digest.hexdigest()))
                path, n, first, digest = row["path"], 0, row["conv_id"], hashlib.sha256()
                if len(rows) == BATCH_ROWS:
                    yield batch()
                    rows = []
            digest.update((("," if n else "") + row["ids"]).encode())
            n += row["n"]
    if digest:
        rows.append((path, n, first, digest.hexdigest()))
        yield batch()


def sorted_paths(paths: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """Each different path once, with its number of conversations, in shards that are ranges of the order."""
    pieces = paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("piece")).agg(
        F.count("conv_id").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    pieces = pieces.checkpoint()
    shards = max(MIN_SHARDS, pieces.count() // shard_paths)
    ranged = pieces.repartitionByRange(shards, "path").sortWithinPartitions("path", "piece").select("path", "n", "conv_id", "ids")
    ranged = ranged.mapInArrow(unite_copies, "path binary, n bigint, conv_id bigint, ends string")
    return ranged.withColumn("shard", F.spark_partition_id()).checkpoint()


class DoubleArray:
    """A trie of numbered turns: the child of node ``s`` on turn ``c`` is ``t = base[s] + c`` if ``check[t] == s``.

    Node 0 is the root. ``levels`` are the rows of turns to insert, in sorted order, as one
    array of row numbers and one of turns for each depth.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], rows: int):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = self.tail = self.end = 0
        self.end = 1
        node = np.zeros(rows, np.int64)
        for active, turns in levels:
            parents = node[active]
            new = np.append(True, (parents[1:] != parents[:-1]) | (turns[1:] != turns[:-1]))
            node[active] = self._place(parents[new], turns[new])[np.cumsum(new) - 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give each (parent, turn) a free slot, all children of one parent by the same base."""
        begins = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(begins, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for at, size in zip(begins[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = turns[at : at + size] - turns[at]
            spot = self.tail
            while True:
                self._grow(spot + int(own[-1]) + 1)
                if (self.check[spot + own] < 0).all():
                    break
                spot += 1
            slots[at : at + size] = spot + own
            self.check[spot + own] = parents[at]
            self.end = max(self.end, spot + int(own[-1]) + 1)
            self.tail = spot
        alone = begins[sizes == 1]
        self._grow(self.end + len(alone))
        slots[alone] = self.end + np.arange(len(alone))
        self.check[slots[alone]] = parents[alone]
        self.end += len(alone)
        self.base[parents] = slots - turns
        return slots

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node on its turn; -1 where there is none."""
        to = self.base[nodes] + turns
        to[(to < 0) | (to >= len(self.check))] = 0
        return np.where((self.check[to] == nodes) & (to > 0), to, -1)


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns at the start that two paths share."""
    n = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(p, np.uint8, n * TURN_BYTES).reshape(n, TURN_BYTES) for p in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else n


def shard_nodes(shard: pa.Table, bounds: pa.Table) -> pa.Table:
    """The trie nodes of one shard, counting what an earlier shard has counted only once.

    ``bounds`` holds the path before the shard's first and the one after its last (null at the ends).
    """
    shard = shard.take(pa.compute.sort_indices(shard["path"]))
    paths = shard["path"].to_pylist()
    n, conv = shard["n"].to_numpy(), shard["conv_id"].to_numpy()
    before, after = bounds["before"][0].as_py(), bounds["after"][0].as_py()
    known, turns = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)
    words = np.frombuffer(known.tobytes(), np.uint8).reshape(-1, TURN_BYTES)[:, 16:].copy().view(">u4").ravel().astype(np.int64)
    length = np.array([len(p) // TURN_BYTES for p in paths])
    begin, active, levels = np.cumsum(length) - length, np.arange(len(paths)), []
    for d in range(int(length.max())):
        active = active[length[active] > d]
        levels.append((active, turns[begin[active] + d]))
    trie = DoubleArray(levels, len(paths))

    size = trie.end
    count, first, own_words, depth = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    count[0], first[0] = n.sum(), conv.min()
    at, level_nodes = np.zeros(len(paths), np.int64), []
    edge = {0: [0], len(paths) - 1: [0]}
    for d, (active, turn) in enumerate(levels):
        nodes = at[active] = trie.step(at[active], turn)
        np.add.at(count, nodes, n[active])
        np.minimum.at(first, nodes, conv[active])
        own_words[nodes], depth[nodes] = words[turn], d + 1
        level_nodes.append(nodes[np.append(True, nodes[1:] != nodes[:-1])])
        for row, passed in edge.items():
            if length[row] > d:
                passed.append(int(at[row]))
    low = -1 if before is None else common_turns(before, paths[0])
    high = -1 if after is None else common_turns(paths[-1], after)
    new = np.ones(size, np.int64)
    new[edge[0][: low + 1]] = 0
    saved, children, leaves = own_words * (count - new), np.zeros(size, np.int64), np.zeros(size, np.int64)
    for nodes in level_nodes:
        np.add.at(children, trie.check[nodes], 1)
    leaves[children == 0] = 1
    leaves[edge[len(paths) - 1][-1]] = int(children[edge[len(paths) - 1][-1]] == 0 and high < length[-1])
    children[:] = 0
    for nodes in reversed(level_nodes):
        above = trie.check[nodes]
        np.add.at(children, above, new[nodes])
        np.add.at(saved, above, saved[nodes])
        np.add.at(leaves, above, leaves[nodes])

    keys: dict[int, bytes] = {}
    parent_keys: dict[int, bytes] = {}
    for row, shared in ((0, low), (len(paths) - 1, high)):
        digest = hashlib.sha256()
        for d in range(max(shared, 0) + 1):
            node = edge[row][d]
            if d:
                parent_keys[node] = digest.digest()
                digest.update(paths[row][(d - 1) * TURN_BYTES : d * TURN_BYTES])
            keys[node] = digest.digest()
    nodes = np.concatenate([[0], *level_nodes]).astype(np.int64)
    parent = np.where(nodes > 0, trie.check[nodes], -1)
    far = np.isin(parent, list(keys)) | (nodes == 0)
    ends = dict(zip(at.tolist(), shard["ends"].to_pylist()))
    return pa.table(
        [
            pa.array(np.full(len(nodes), shard["shard"][0].as_py(), np.int32)), nodes, parent,
            pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()), pa.array([parent_keys.get(s) for s in nodes.tolist()], pa.binary()),
            depth[nodes], first[nodes], pa.array(first[parent], mask=far), count[nodes], children[nodes], leaves[nodes], saved[nodes],
            pa.array([ends.get(s) for s in nodes.tolist()], pa.string()),
        ],
        schema=NODE_SCHEMA,
    )


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, null first, equal ones by role and then by a digest. A null role or text
    counts as empty; rows without a conv_id don't count; a row that occurs twice is two turns.
    ``conv_ids`` may name conversations that have no turns. An empty table has no nodes.

    A node stands for its first ``depth`` turns and is named by ``conv_id``, the smallest
    conversation that begins so; the root has depth 0. ``n_convs`` conversations begin so.
    ``n_leaves`` nodes below it, itself included, have no children. ``saved_tokens`` counts the words
    that storing each turn below it once would save. ``ends_sha256`` is a digest of the ids of the
    conversations that end here. A conversation takes 20 bytes for each turn in one task, however long its texts.
    """
    shared_dir(turns.sparkSession)
    paths = sorted_paths(conversation_paths(turns, conv_ids), shard_paths)
    order = Window.orderBy("shard")
    bounds = paths.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    bounds = bounds.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    nodes = paths.groupBy("shard").cogroup(bounds.groupBy("shard")).applyInArrow(shard_nodes, NODE_DDL).checkpoint()

    shared = nodes.filter("key IS NOT NULL")
    merged = shared.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"),
    )
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    upper = merged.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    near = shared.select("shard", F.col("slot").alias("parent"), F.col("key").alias("parent_key")).join(names, "parent_key").drop("parent_key")
    lower = nodes.filter("key IS NULL").join(near, ["shard", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    both = upper.select(*columns, "ends").unionByName(lower.select(*columns, "ends"))
    return both.select(*columns, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
