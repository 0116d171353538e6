"""Language of texts and of their parts.

A bounded sample of labelled documents gives, per language, the frequencies of byte
trigrams and the scripts it is written in. For each word of a text, scripts narrow the
candidate languages and trigrams score them. The best path of languages over the words,
with a penalty for each switch, labels spans of mixed-language text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import Words, add_column, chunks, scan, utf8
from adreach.sources.tables import read_table

SAMPLE_DOCS = 20_000
BUCKETS = 1 << 16
SWITCH = 12.0
UNKNOWN = "und"

# First bytes of UTF-8 letters by script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and its kin, South Asia, Kana and Han, Hangul.
SCRIPTS = [(0xC3, 0xCA), (0xCD, 0xD0), (0xD0, 0xD5), (0xD5, 0xD8), (0xD8, 0xE0), (0xE0, 0xE2), (0xE3, 0xEA), (0xEA, 0xEE)]
_SCRIPT = np.zeros(256, np.uint8)
for _n, (_low, _high) in enumerate(SCRIPTS):
    _SCRIPT[_low:_high] = 1 << _n
_SCRIPT[[*range(65, 91), *range(97, 123)]] = 1
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram round each byte, and whether the byte belongs to a letter."""
    folded = np.full(len(words.data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLD[words.data]
    code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16), folded[1:-1] != 32


@dataclass
class LanguageModel:
    """Per language (column) the log frequency of each trigram bucket, and its scripts as bits."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    switch: float = SWITCH

    def word_scores(self, words: Words) -> np.ndarray:
        bucket, letter = _trigrams(words)
        each = self.scores[bucket]
        each[~letter] = 0
        out = np.add.reduceat(each, words.start, axis=0)
        written = np.bitwise_or.reduceat(_SCRIPT[words.data], words.start)
        fits = (written[:, None] & self.scripts[None, :]) != 0
        out[~fits & fits.any(axis=1)[:, None]] -= 100
        return out

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path."""
        main = int(scores.sum(axis=0).argmax())
        ahead = np.cumsum(scores - scores[:, [main]], axis=0, dtype=np.float64)
        if (ahead - np.minimum(np.minimum.accumulate(np.vstack([ahead[:1] * 0, ahead[:-1]]), axis=0), 0) <= self.switch).all():
            return np.full(len(scores), main)  # no stretch of another language is worth a switch
        best, came = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(best)
            leader = best.index(top)
            came.append([i if b >= top - self.switch else leader for i, b in enumerate(best)])
            best = [max(b, top - self.switch) + s for b, s in zip(best, row)]
        at = best.index(max(best))
        out = [at]
        for step in reversed(came):
            at = step[at]
            out.append(at)
        return np.array(out[::-1])


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang).

    A language with up to ``sample_docs`` rows is learned from all of them, any other from about
    that many, drawn by hash of doc_id. Rows without text or lang teach nothing.
    """
    known = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    shares = known.groupBy("lang").agg((sample_docs / F.count("lang")).alias("share"))
    known = known.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                mine = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = np.zeros(BUCKETS + len(SCRIPTS), np.int64)
                for lo, hi in chunks(mine):
                    words = scan(mine[lo:hi])
                    bucket, letter = _trigrams(words)
                    total[:BUCKETS] += np.bincount(bucket[letter], minlength=BUCKETS)
                    script = _SCRIPT[words.data]
                    total[BUCKETS:] += [np.count_nonzero(script & (1 << n)) for n in range(len(SCRIPTS))]
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "at", "n"])

    rows = known.select("lang", utf8("text").alias("text")).mapInArrow(count, "lang string, at bigint, n bigint")
    rows = rows.groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    counts[rows["at"].astype(int), [names.index(x) for x in rows["lang"]]] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts >= 0.01 * scripts.sum(axis=0)
    bits = (used * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint8)
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), bits)


def label_languages(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """``docs`` with the struct ``name``: ``lang``, its share of the letters (``score``) and ``spans``.

    A span is a run of words of one language: first word, word after the last, language. A text that
    is null or has no letter is ``und`` with score 0 and no spans, as is any text if nothing was learned.
    """

    def label(texts: list[bytes | None]) -> pa.Array:
        words, out = scan(texts), []
        scores = model.word_scores(words) if model.names and len(words.start) else None
        size = words.end - words.start
        for text, lo, hi in zip(texts, words.first[:-1], words.first[1:]):
            if scores is None or lo == hi or not any(map(str.isalpha, text.decode())):
                out.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
                continue
            path = model.path(scores[lo:hi])
            share = np.bincount(path, size[lo:hi], len(model.names)) / size[lo:hi].sum()
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            spans = [{"start": a, "end": b, "lang": model.names[path[a]]} for a, b in zip(cuts, cuts[1:])]
            out.append({"lang": model.names[share.argmax()], "score": float(share.max()), "spans": spans})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return add_column(docs, [utf8("text")], name, "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>", label)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    labelled = label_languages(docs.select("doc_id", "text"), model, "found")
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
