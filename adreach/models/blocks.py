"""Rows of a vector column as blocks of numpy arrays.

Each partition becomes blocks of entries (column and value, row by row) plus their labels, built once
and persisted, so iterative solvers make one cheap pass per step and never move rows to the driver.
Every pass hands all blocks to the Python workers, so entries are kept small and blocks uncompressed.
A block holds a bounded number of rows, so a worker needs memory for one block at a time, however
large its partition is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
# Partitions that one task passes over at most.
MERGED_PARTS = 4
# Numbers that the driver takes in at once when it adds up the partitions' results itself.
DIRECT_NUMBERS = 4_000_000
# Blocks stay in memory as they are sent to the Python workers, without compression.
AS_SENT = StorageLevel(True, True, False, True)


def entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unwrapped vectors as the number of entries of each row, and all entries' columns and values; a dense vector has values only."""
    _, _, indices, values = vectors.flatten()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    vals = values.flatten().to_numpy(zero_copy_only=False)
    dense = indices.is_null().to_numpy(zero_copy_only=False)
    if not dense.any():
        return sizes, indices.flatten().to_numpy(zero_copy_only=False), vals
    rows = np.repeat(np.arange(len(sizes)), sizes)
    cols = (np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    cols[~dense[rows]] = indices.flatten().to_numpy(zero_copy_only=False)
    kept = vals != 0
    return np.bincount(rows[kept], minlength=len(sizes)).astype(np.int32), cols[kept], vals[kept]


def _packed(batches: Iterable[pa.RecordBatch], d: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            vectors, labels = batch.slice(start, BLOCK_ROWS).columns
            sizes, cols, vals = entries(vectors)
            block = (sizes, cols.astype(np.uint16) if d <= 1 << 16 else cols, vals, labels.to_numpy(zero_copy_only=False), d)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])


def task_count(parts: int, cores: int) -> int:
    """Tasks for each pass over ``parts`` partitions on ``cores`` cores: whole rounds, each task with ``MERGED_PARTS`` partitions at most."""
    return min(parts, cores * -(-parts // (MERGED_PARTS * cores)))


def row_blocks(df: DataFrame, features_col: str, n_features: int, label_col: str | None = None, fits: int = 1) -> RDD:
    """Persisted blocks ``(sizes, cols, vals, labels, d)``; labels are 0 without ``label_col``.

    Rows with a null label are left out. The caller unpersists the result. ``fits`` is the number of
    solvers that run at the same time and share the cores.
    """
    label = F.col(label_col).cast("double") if label_col else F.lit(0.0)
    data = df.select(F.unwrap_udt(features_col).alias("vector"), label.alias("_label"))
    if label_col:
        data = data.filter(F.col("_label").isNotNull())
    d = int(n_features)
    packed = data.mapInArrow(lambda batches: _packed(batches, d), "block binary")
    found = packed.rdd
    # A task costs more to start than to pass over one partition.
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism // fits)
    found = found.coalesce(max(1, task_count(found.getNumPartitions(), cores)))
    return found.map(lambda row: pickle.loads(row[0])).persist(AS_SENT)


def summed(blocks: RDD, zero, add: Callable, merge: Callable):
    """``treeAggregate`` of the blocks; the driver adds up small results itself, which saves a stage in each pass."""
    numbers = sum(part.size for part in (zero if isinstance(zero, tuple) else (zero,)))
    return blocks.treeAggregate(zero, add, merge, depth=1 if blocks.getNumPartitions() * numbers <= DIRECT_NUMBERS else 2)


def summed_matrix(blocks: RDD, shape: tuple[int, int], of_block: Callable) -> np.ndarray:
    """Sum of ``of_block`` (a matrix of ``shape``) over the blocks.

    Tasks add up the partitions' results slice by slice, so the driver takes in each number once,
    however many partitions there are.
    """
    slices = min(blocks.getNumPartitions(), shape[0])
    edges = np.linspace(0, shape[0], slices + 1).astype(int)

    def partial(found: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros(shape)
        for block in found:
            total += of_block(block)
        for i in range(slices):
            yield i, total[edges[i]:edges[i + 1]]

    total = np.zeros(shape)
    for i, part in blocks.mapPartitions(partial).reduceByKey(lambda a, b: a + b, slices).collect():
        total[edges[i]:edges[i + 1]] = part
    return total


def row_numbers(block) -> np.ndarray:
    """The row of each entry."""
    return np.repeat(np.arange(len(block[0])), block[0])


def times(block, m: np.ndarray) -> np.ndarray:
    """``X m`` of one block, for a vector (d) or a matrix (d x l)."""
    sizes, cols, vals = block[:3]
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]

    def product(column: np.ndarray) -> np.ndarray:
        out = np.zeros(len(sizes))
        if len(starts):
            out[filled] = np.add.reduceat(vals * column[cols], starts)
        return out

    return product(m) if m.ndim == 1 else np.stack([product(column) for column in np.ascontiguousarray(m.T)], axis=1)


def transpose_times(block, b: np.ndarray, d: int) -> np.ndarray:
    """``X' b`` of one block, for a vector (n) or a matrix (n x l)."""
    sizes, cols, vals = block[:3]
    if b.ndim == 1:
        return np.bincount(cols, weights=vals * np.repeat(b, sizes), minlength=d)
    cols = cols.astype(np.intp)
    return np.stack([np.bincount(cols, weights=vals * np.repeat(column, sizes), minlength=d) for column in np.ascontiguousarray(b.T)], axis=1)
