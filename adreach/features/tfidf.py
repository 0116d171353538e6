"""TF-IDF fitted on training rows, applied to any rows.

* Vocabulary: document frequency within ``[min_df, max_df * n]``, then the
  ``max_features`` terms with the largest total count (ties by term), indexed in
  ascending term order. Terms are counted within each row, then summed by term; only
  the kept vocabulary (at most ``max_features`` terms) reaches the driver.
* IDF: ``ln((1 + n) / (1 + df)) + 1``.
* Weights: raw count times IDF, each row scaled to unit length; unknown terms ignored.

Vectors are built on the JVM by ``CountVectorizerModel.from_vocabulary``,
``ElementwiseProduct`` and ``Normalizer``, and stay sparse.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adreach.operators.ordering import positions

# Vocabularies up to this many terms are broadcast to the long-form join.
BROADCAST_VOCAB_LIMIT = 200_000


COUNTED = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("count", T.LongType())]))


def _row_terms(terms: pa.Array) -> tuple[pa.Array, int, np.ndarray, np.ndarray]:
    """The different terms and their number (at least 1), and each pair of row and term, as ``row * number + term``, with its occurrences."""
    sizes = terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    coded = terms.flatten().dictionary_encode()
    width = max(len(coded.dictionary), 1)
    pairs = np.repeat(np.arange(len(sizes)), sizes) * width + coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, width, *np.unique(pairs, return_counts=True)


@F.arrow_udf(COUNTED)
def _counted(terms: pa.Array) -> pa.Array:
    """Each row's different terms with their numbers of occurrences; no terms for null."""
    different, width, found, counts = _row_terms(terms)
    ends = np.searchsorted(found, np.arange(len(terms) + 1) * width).astype(np.int32)
    entries = pa.StructArray.from_arrays([different.take(pa.array(found % width)), pa.array(counts)], ["term", "count"])
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def term_counts(df: DataFrame, id_col: str, terms_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, keep..., term, count)``: occurrences of each term in each row, counted within the row without a shuffle."""
    return df.select(id_col, *keep, F.inline(_counted(F.col(terms_col))))


def term_stats(counts: DataFrame) -> DataFrame:
    """Per term: ``df`` (rows containing it) and ``tf`` (total count)."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("tf"))


def _batch_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        different, _, found, counts = _row_terms(batch.column(0))
        size = len(different)
        if size:
            own = found % size
            sums = np.bincount(own, counts, size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([different, pa.array(np.bincount(own, minlength=size)), pa.array(sums)], ["term", "df", "tf"])


def terms_stats(df: DataFrame, terms_col: str) -> DataFrame:
    """The :func:`term_stats` of rows with term arrays, added up within each batch of rows before terms meet in a shuffle."""
    parts = df.select(terms_col).mapInArrow(_batch_stats, "term string, df long, tf long")
    return parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("tf").alias("tf"))


def kept_terms(stats: DataFrame, n_docs: int, max_features: int | None, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """The rows of ``stats`` that make the vocabulary, in no order."""
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= max_df * n_docs))
    return kept if max_features is None else kept.orderBy(F.desc("tf"), F.asc("term")).limit(max_features)


def fit_vocabulary(stats: DataFrame, n_docs: int, max_features: int | None, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """Kept terms with ``df``, ``tf`` and ``index`` (0-based, ascending term order)."""
    indexed = positions(kept_terms(stats, n_docs, max_features, min_df, max_df), [F.col("term")], "_pos")
    return indexed.select(
        "term", F.col("df").cast("long").alias("df"), F.col("tf").cast("long").alias("tf"), (F.col("_pos") - 1).cast("int").alias("index")
    )


def idf_column(df_col: str, n_docs: int):
    return F.log((1.0 + n_docs) / (1.0 + F.col(df_col))) + 1.0


@dataclass
class TfidfModel:
    """Fitted vocabulary (ascending term order) with document frequencies and train size."""

    terms: list[str]
    doc_freq: list[int]
    n_docs: int

    @property
    def idf(self) -> list[float]:
        return [math.log((1.0 + self.n_docs) / (1.0 + d)) + 1.0 for d in self.doc_freq]

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def width(self) -> int:
        """Length of the vectors: a model without terms still has one place, always 0."""
        return max(1, self.size)

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, w) for i, (t, w) in enumerate(zip(self.terms, self.idf))]
        return spark.createDataFrame(rows, "term string, index int, idf double")

    def transformer(self, terms_col: str, out_col: str) -> PipelineModel:
        """A JVM pipeline from a term-array column to unit-length TF-IDF vectors."""
        counts = CountVectorizerModel.from_vocabulary(self.terms or [""], inputCol=terms_col, outputCol=f"_{out_col}_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf or [0.0]), inputCol=f"_{out_col}_tf", outputCol=f"_{out_col}_raw")
        norm = Normalizer(p=2.0, inputCol=f"_{out_col}_raw", outputCol=out_col)
        return PipelineModel(stages=[counts, scale, norm])

    def transform(self, df: DataFrame, terms_col: str, out_col: str = "tfidf") -> DataFrame:
        return self.transformer(terms_col, out_col).transform(df).drop(f"_{out_col}_tf", f"_{out_col}_raw")

    def weights(self, counts: DataFrame, id_col: str) -> DataFrame:
        """Long form ``(id, term, index, weight)`` of the rows of ``counts`` (weight > 0)."""
        vocab = self.vocabulary_frame(counts.sparkSession)
        if self.size <= BROADCAST_VOCAB_LIMIT:
            vocab = F.broadcast(vocab)
        raw = counts.join(vocab, "term").withColumn("_raw", F.col("count") * F.col("idf"))
        norm = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
        return raw.join(norm, id_col).select(id_col, "term", "index", (F.col("_raw") / F.col("_norm")).alias("weight")).filter(
            F.col("weight") > 0
        )


def vector_entries(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Long form ``(id, feature, value)`` of sparse vectors; each row is taken apart where it lies."""
    vector = F.unwrap_udt(vector_col)
    return df.select(id_col, F.inline(F.arrays_zip(vector["indices"], vector["values"]))).toDF(id_col, "feature", "value")


def fit_tfidf(train_counts: DataFrame, n_docs: int, max_features: int | None, min_df: int = 2, max_df: float = 0.95) -> TfidfModel:
    """Fit on training term counts; only the kept vocabulary is collected."""
    return tfidf_of_stats(term_stats(train_counts), n_docs, max_features, min_df, max_df)


def tfidf_of_stats(stats: DataFrame, n_docs: int, max_features: int | None, min_df: int = 2, max_df: float = 0.95) -> TfidfModel:
    """As :func:`fit_tfidf`, from the :func:`term_stats` of the training rows."""
    rows = sorted(kept_terms(stats, n_docs, max_features, min_df, max_df).select("term", "df").collect())
    return TfidfModel([r["term"] for r in rows], [int(r["df"]) for r in rows], n_docs)
