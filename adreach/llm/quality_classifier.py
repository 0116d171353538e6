"""Quality of documents from their text and from the sites and sections they come from.

A logistic classifier, learned from labelled documents, judges each text alone. The share
of good documents is then estimated per host and per path: a site with few documents is
drawn towards the share of all, a path towards that of its host, as far as sites differ.
The path's share is the prior of its documents; the classifier's evidence updates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.quality_rules import features, text_stats
from adreach.llm.words import Words, add_column, chunks, free_name, grouped, scan, utf8
from adreach.session import shared_dir
from adreach.sources.tables import read_table

SAMPLE_DOCS = 20_000
WORDS = 512
_SIGNS = bytes(b if chr(b).isalnum() or b > 127 or b == 10 else 32 for b in range(256))
_UPPER = re.compile(rb"[A-Z]{2,}")


def _plain_words(texts: list[bytes | None]) -> Words:
    return scan([(t or b"").translate(_SIGNS) for t in texts])


def _present(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each different word of each text: the text and the word."""
    text = words.text_of_word()
    order, new = grouped(text, words.hashes)
    return text[order[new]], words.hashes[order[new]]


def _general(texts: list[bytes | None]) -> np.ndarray:
    """Rule statistics and the share of upper-case runs.

    Word length and symbols a word have no bound, so their logarithm is taken.
    """
    stats = text_stats(texts)
    rules = features(stats)
    rules[:, 1:3] = np.log1p(rules[:, 1:3])
    upper = np.array([sum(map(len, _UPPER.findall(t or b""))) for t in texts]) / np.maximum(stats["word_chars"], 1)
    return np.column_stack([rules, upper])


@dataclass
class TextClassifier:
    """Weights of the general features and of the presence of telling words."""

    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    share: float = 0.5

    def rows(self, texts: list[bytes | None]) -> np.ndarray:
        out = np.zeros((len(texts), 1 + len(self.mean) + len(self.words)), np.float32)
        out[:, 0] = 1
        out[:, 1 : 1 + len(self.mean)] = (_general(texts) - self.mean) / self.scale
        text, word = _present(_plain_words(texts))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[at] == word
            out[text[known], 1 + len(self.mean) + at[known]] = 1
        return out

    def log_odds(self, texts: list[bytes | None]) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        return np.concatenate([self.rows(texts[i : i + 1000]) @ self.weights for i in range(0, len(texts), 1000)])


def _logistic(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights, keep = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge)
    keep[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (good - p) - keep * weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + np.diag(keep), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TextClassifier:
    """Learn from about ``sample_docs`` labelled documents, drawn by hash of doc_id.

    A document is good if its label has quality 1 and isn't toxic; rows without a quality teach
    nothing, and of repeated labels the worst counts. Without labels every text has even odds.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    known = known.groupBy(F.col("doc_id").alias("labelled")).agg(F.min(good).alias("good"))
    share = min(1.0, sample_docs / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select(utf8("text").alias("text"), "good").persist()

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, good = batch.column("text").to_pylist(), batch.column("good").to_numpy()
            for lo, hi in chunks(texts):
                text, word = _present(_plain_words(texts[lo:hi]))
                found, place = np.unique(word, return_inverse=True)
                counts = [np.bincount(place[good[lo:hi][text] == k], minlength=len(found)) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, counts)], names=["word", "good", "bad"])

    sizes = sample.agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
    if not sizes[0] or not sizes[1]:
        sample.unpersist()
        return TextClassifier(np.zeros(0, np.uint64), np.zeros(6), np.ones(6))
    counts = sample.mapInArrow(presence, "word bigint, good bigint, bad bigint").groupBy("word").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    a, b = (F.col("good") + 0.5) / (sizes[0] + 1), (F.col("bad") + 0.5) / (sizes[1] + 1)
    telling = (a - b) * (a - b) / (a / sizes[0] + b / sizes[1])
    chosen = counts.orderBy(telling.desc(), "word").limit(WORDS).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    model = TextClassifier(np.sort(chosen), np.zeros(6), np.ones(6))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                table = model.rows(texts[lo:hi])
                packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (table[:, :7], np.packbits(table[:, 7:] > 0, axis=1))]
                yield pa.RecordBatch.from_arrays([*packed, batch.column("good").slice(lo, hi - lo)], names=["general", "words", "good"])

    found = sample.mapInArrow(rows, "general binary, words binary, good int").toPandas()
    sample.unpersist()
    general, present = (np.frombuffer(b"".join(found[c]), t).reshape(len(found), -1) for c, t in (("general", np.float32), ("words", np.uint8)))
    table = np.column_stack([general, np.unpackbits(present, axis=1, count=len(model.words))])
    model.mean, model.scale = table[:, 1:7].mean(axis=0), table[:, 1:7].std(axis=0) + 1e-3
    table[:, 1:7] = (table[:, 1:7] - model.mean) / model.scale
    good = found["good"].to_numpy(float)
    model.weights, model.share = _logistic(table, good), float(good.mean())
    return model


def _log_odds(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(inside / (1 - inside))


def _shrunk(groups: DataFrame, towards: Column, strength: float) -> Column:
    return (F.col("good") + strength * towards) / (F.col("n") + strength)


def _strength(groups: DataFrame) -> float:
    """Documents that the prior is worth: the less groups differ beyond chance, the more."""
    n, good = F.col("n"), F.col("good")
    share = groups.agg((F.sum(good) / F.sum(n)).alias("p")).first()[0]
    if share is None or not 0 < share < 1:
        return 100.0
    spread = groups.filter(n > 1).agg(F.sum(n * F.pow(good / n - share, 2) - share * (1 - share)), F.sum(n - 1)).first()
    between = max(1e-6, (spread[0] or 0) / max(1, spread[1] or 0))
    return float(np.clip(share * (1 - share) / between, 1, 10_000))


def judge_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, min_quality: float = 0.5) -> DataFrame:
    """``doc_id, text_score, path_prior, quality, kept`` for every row of ``docs`` (doc_id, text, ...).

    ``quality`` is the probability that the document is good. A null host or path is a site or
    section of its own; a null text is judged as an empty one.
    """
    shared_dir(docs.sparkSession)
    model = fit_classifier(docs.select("doc_id", "text"), labels)
    sites = docs.select("doc_id", "text", host.cast("string").alias("host"), path.cast("string").alias("path"))
    odds = free_name(sites, "odds")
    each = add_column(sites, [utf8("text")], odds, "double", lambda texts: pa.array(model.log_odds(texts), pa.float64()))
    each = each.select("doc_id", "host", "path", odds, (1 / (1 + F.exp(-F.col(odds)))).alias("p")).checkpoint()

    paths = each.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    share = each.agg(F.avg("p")).first()[0] or 0.5
    by_host = hosts.select(F.col("host").alias("site"), _shrunk(hosts, F.lit(share), _strength(hosts)).alias("host_prior"))
    paths = paths.join(by_host, F.col("host").eqNullSafe(F.col("site")))
    priors = paths.select("site", F.col("path").alias("section"), _shrunk(paths, F.col("host_prior"), _strength(paths)).alias("path_prior"))
    joined = each.join(priors, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section")))
    quality = 1 / (1 + F.exp(-(F.col(odds) + _log_odds(F.col("path_prior")) - _log_odds(F.lit(model.share)))))
    judged = joined.select("doc_id", F.col("p").alias("text_score"), "path_prior", quality.alias("quality"))
    return judged.withColumn("kept", F.col("quality") >= min_quality)


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, and the source's language sections are the paths."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))
