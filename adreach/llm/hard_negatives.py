"""Mining of hard negatives for contrastive training, with the threshold algorithm.

Vectors are dealt to blocks. A block sorts its rows once for each dimension. A group of anchors
reads these lists together, from the end where the product with an anchor's component is largest,
and scores each new row in full. After each step, an anchor's threshold is the best score that a
row not yet read can have. The anchor stops once that lies strictly below the last score it still
needs in each of its windows. The best rows of all blocks are then ranked per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.session import shared_dir

POSITIVES = 5
NEGATIVES = 3
# A negative scores at least the first and at most the second percentage of its positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
SCALE = 256
# Blocks grow in number, not in size, with the vectors.
BLOCK_ROWS = 20_000
MIN_BLOCKS = 24
ANCHOR_GROUP = 128
FIRST_DEPTH = 8

FOUND = pa.schema([("anchor_id", pa.int64()), ("place", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part; components become ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    return rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows of one array; zeros follow a shorter one."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer arrays; they must fit 64 bits."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class SortedLists:
    """A block of rows with one list per dimension, smallest component first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)] if len(order) else order
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def best(
        self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool
    ) -> tuple[np.ndarray, ...]:
        """The ``keep`` best rows for each anchor and window: anchor, window, row and score.

        Windows are the columns of ``low`` and ``high``. Rows have the anchor's label if
        ``same_label``, else another; an anchor is no row of its own.
        """
        n, windows = len(self.ids), low.shape[1]
        width = max(anchors.shape[1], self.vectors.shape[1])
        rows, anchors = widened(self.vectors, width), widened(anchors, width)
        listed = self.vectors.shape[1]
        last = np.full(low.shape, _LOWEST)
        found = tuple(np.zeros(0, np.int64) for _ in range(4))
        unread, active, depth, step = np.ones(n, bool), np.flatnonzero((low <= high).any(axis=1)), 0, FIRST_DEPTH
        while len(active) and depth < n:
            own, to = anchors[active, :listed], min(n, depth + step)
            fresh = np.zeros(n, bool)
            fresh[self.lists[n - to : n - depth, (own > 0).any(axis=0)]] = True
            fresh[self.lists[depth:to, (own < 0).any(axis=0)]] = True
            new = np.flatnonzero(unread if to == n else fresh & unread)
            unread[new] = False
            scores = products(anchors[active], rows[new])
            floor = np.where(low[active] <= high[active], np.maximum(low[active], last[active]), _HIGHEST).min(axis=1)
            a, r = np.nonzero(scores >= floor[:, None])
            score, a, r = scores[a, r], active[a], new[r]
            fit = ((labels[a] == self.labels[r]) == same_label) & (ids[a] != self.ids[r])
            score, a, r = score[fit], a[fit], r[fit]
            parts = [found]
            for w in range(windows):
                inside = (score >= low[a, w]) & (score <= high[a, w]) & (score >= last[a, w])
                parts.append((a[inside], np.full(int(inside.sum()), w), r[inside], score[inside]))
            a, w, r, score = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((r, -score, w, a))
            a, w, r, score = a[order], w[order], r[order], score[order]
            group = a * windows + w
            rank = np.arange(len(group)) - np.searchsorted(group, group)
            last[a[rank == keep - 1], w[rank == keep - 1]] = score[rank == keep - 1]
            found = tuple(x[rank < keep] for x in (a, w, r, score))
            column = np.arange(listed)
            edge = np.where(own > 0, self.vectors[self.lists[n - to], column], self.vectors[self.lists[to - 1], column])
            threshold = (own * edge).sum(axis=1)[:, None]
            done = (threshold < last[active]) | (threshold < low[active]) | (low[active] > high[active])
            active, depth, step = active[~done.all(axis=1)], to, 2 * step
        return found


def best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, keep: int, between: tuple[int, int] | None = None) -> DataFrame:
    """``anchor_id, place, vec_id, score, rank``: the ``keep`` best rows for each anchor and each place in its ``scores``.

    With ``between``, rows have another label than the anchor and a score between these percentages of
    the score at that place. Without, they have the same label and any score.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    both = rows.select(block.alias("block"), F.lit(0).alias("kind"), "vec_id", "label", "vector", F.array().cast("array<bigint>").alias("scores"))
    both = both.unionByName(anchors.select(every.alias("block"), F.lit(1).alias("kind"), "vec_id", "label", "vector", "scores"))

    def search(lists: SortedLists, found: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, vectors = found["vec_id"].to_numpy(), found["label"].to_numpy(), matrix(found["vector"])
        if between:
            sizes, scores = np.diff(found["scores"].offsets.to_numpy())[:, None], matrix(found["scores"])
            given = np.arange(scores.shape[1]) < sizes
            low, high = np.where(given, -(-between[0] * scores // 100), 1), np.where(given, between[1] * scores // 100, 0)
        else:
            low, high = np.full((len(ids), 1), _LOWEST), np.full((len(ids), 1), _HIGHEST)
        a, w, r, score = lists.best(ids, labels, vectors, low, high, keep, not between)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[a], w, lists.ids[r], score)], schema=FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's rows come first, then the anchors; only one block is held at a time."""
        now, waiting, lists = None, [], None
        for batch in batches:
            block, kind = batch["block"].to_numpy(), batch["kind"].to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(kind) != 0)) + 1).tolist(), len(block)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(lo, hi - lo)
                if block[lo] != now:
                    now, waiting, lists = block[lo], [], None
                if not kind[lo]:
                    waiting.append(part)
                    continue
                if waiting:
                    whole = pa.Table.from_batches(waiting).combine_chunks()
                    lists = SortedLists(whole["vec_id"].to_numpy(), whole["label"].to_numpy(), matrix(whole["vector"].chunk(0)))
                    waiting = []
                for at in range(0, part.num_rows if lists else 0, ANCHOR_GROUP):
                    yield search(lists, part.slice(at, ANCHOR_GROUP))

    found = both.repartition(blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(run, "anchor_id bigint, place bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    between: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT), scale: int = SCALE,
) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives`` rows with the same label.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` picks the anchors by vec_id. The score of
    two rows is the integer inner product of their scaled components; higher comes first, then the
    smaller vec_id. Negatives are the ``negatives`` best rows of other labels whose score lies
    ``between`` two percentages of the positive's.

    Rows with a null vec_id, label, vector or component, or one that isn't finite, take no part. Of
    rows that repeat a vec_id the smallest label and vector counts. A shorter vector counts as if zeros
    followed. Anchors without a positive, and an empty table, give no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = usable_vectors(vectors, scale)
    blocks = max(MIN_BLOCKS, rows.count() // BLOCK_ROWS)
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*").checkpoint()
    near = best_rows(rows, anchors.withColumn("scores", F.array().cast("array<bigint>")), blocks, positives)
    near = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    scores = near.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    windows = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    hard = best_rows(rows, windows, blocks, negatives, between).select(
        "anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return hard.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
