"""Truncated SVD of a (non-centred) TF-IDF matrix and projection of rows onto it.

Block Lanczos (Golub and Underwood, 1977) on ``X'X``: each step multiplies a block of
directions by ``X'X`` in one pass over the cached row blocks and adds what
is new in the product to an orthonormal basis. Steps end once the wanted values have settled
or nothing new is left. A basis of over ``3 k`` directions shrinks to its best ones (thick restart;
Wu and Simon, 2000). The driver holds the basis once, features times little over ``3 k`` numbers at most, and
one product at a time, never the rows.

Rows are projected where they are, each by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.models.blocks import BLOCK_ROWS, entries, row_blocks, summed_matrix, times, transpose_times


@dataclass
class SvdModel:
    singular_values: list[float]
    basis: np.ndarray  # features x k, column signs fixed

    @property
    def k(self) -> int:
        return len(self.singular_values)

    def project(self, df: DataFrame, id_col: str, features_col: str, out_col: str = "svd") -> DataFrame:
        """``df`` with ``out_col`` = its feature vector times the basis (a dense k-vector); rows with equal ``id_col`` stay apart."""
        basis = df.sparkSession.sparkContext.broadcast(np.asfortranarray(self.basis))
        k = self.k

        @F.arrow_udf("array<double>")
        def scores(vectors: pa.Array) -> pa.Array:
            found = []
            for start in range(0, len(vectors), BLOCK_ROWS):
                part = vectors.slice(start, BLOCK_ROWS)
                found.append(times((*entries(part), part, None), basis.value) if k else np.zeros((len(part), 0)))
            flat = np.concatenate(found).ravel() if found else np.zeros(0)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * k), pa.array(flat))

        return df.withColumn(out_col, array_to_vector(scores(F.unwrap_udt(features_col))))


def _directions(vectors: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis of the columns, without what is rounding error beside ``scale``, and the columns in it."""
    u, s, vt = np.linalg.svd(vectors, full_matrices=False)
    kept = s > 1e-10 * max(scale, s[0])
    return u[:, kept], s[kept, None] * vt[kept]


def fit_svd(train: DataFrame, features_col: str, n_features: int, k: int = 200, block: int = 50,
            tolerance: float = 1e-7, seed: int = 42) -> SvdModel:
    """Top ``k`` (at most the rank) singular values and right singular vectors of the rows.

    ``tolerance`` bounds the error of each squared singular value and of its vector's equation,
    relative to that value.
    """
    d = int(n_features)
    sc = train.sparkSession.sparkContext
    blocks = row_blocks(train, features_col, d)

    def gram(z: np.ndarray) -> np.ndarray:
        bz = sc.broadcast(np.asfortranarray(z))
        try:
            return summed_matrix(blocks, z.shape, lambda b: transpose_times(b, times(b, bz.value), d))
        finally:
            bz.destroy()  # else the driver keeps the directions of every pass

    most = max(3 * k, k + 4 * block)
    space = np.empty((d, min(most + block, d + block)), order="F")

    def turn(size: int, by: np.ndarray) -> None:
        """Replace the first ``size`` directions by their combinations, in place."""
        for start in range(0, d, BLOCK_ROWS):
            part = space[start:start + BLOCK_ROWS]
            part[:, :by.shape[1]] = part[:, :size] @ by

    try:
        if blocks.isEmpty():
            raise ValueError("empty training set")
        new, _ = _directions(gram(np.random.default_rng(seed).standard_normal((d, min(block, d)))), 0.0)
        small = np.zeros((0, 0))
        evals, vecs = np.zeros(0), np.zeros((0, 0))
        while new.shape[1]:
            product = gram(new)
            old, width = len(small), new.shape[1]
            space[:, old:old + width] = new
            basis = space[:, :old + width]
            column = basis.T @ product
            small = np.block([[small, column[:old]], [column[:old].T, column[old:]]])
            evals, vecs = np.linalg.eigh((small + small.T) / 2.0)
            evals, vecs = evals[::-1], vecs[:, ::-1]
            product -= basis @ column
            product -= basis @ (basis.T @ product)
            new, size = _directions(product, evals[0])
            errors = np.linalg.norm(size @ vecs[-width:, :k], axis=0)
            if len(evals) >= k and (errors <= tolerance * np.abs(evals[:k])).all():
                break
            if len(evals) + new.shape[1] > most:
                kept = k + 2 * block
                turn(len(evals), vecs[:, :kept])
                small = np.diag(evals[:kept])
    finally:
        blocks.unpersist()
    kept = min(k, int((evals > 1e-12 * evals[:1].sum()).sum()))
    s = np.sqrt(evals[:kept])
    if not kept:
        return SvdModel([], np.zeros((d, 0)))
    turn(len(evals), vecs[:, :kept])
    v = space[:, :kept].copy(order="F")
    # Fix each component's sign: its largest-magnitude loading is positive.
    flip = np.sign([column[np.abs(column).argmax()] for column in v.T])
    flip[flip == 0] = 1.0
    v *= flip
    return SvdModel([float(x) for x in s], v)
