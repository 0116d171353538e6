"""Class-based language model: how likely each text is, given the corpus.

Exchange clustering puts words into classes so that the class of a word says as much as
possible about the class of the next. A text's probability is that of its sequence of
classes times that of each word within its class. The commonest words are clustered first,
together with groups of all others by their ending; then every other word of the training
documents moves to the class that fits its own neighbours best. Only words never seen in
training keep the class of their ending. Counts and classes of common words are broadcast,
all others are joined with the words of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import Words, chunks, grouped, mix, scan, utf8
from adreach.session import shared_dir
from adreach.sources.tables import read_table

COMMON = 100_000
SINGLE = 768
ENDINGS = 256
UNITS = SINGLE + ENDINGS
CLASSES = 32
SWEEPS = 8
ADD = 0.1
END = np.uint64(0)


def _endings(words: Words) -> np.ndarray:
    """The group of each word by its last two bytes."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
    return (mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` of every word of ``docs``; the end of each text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                words = scan(texts[lo:hi])
                found, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                columns = [np.append(found, END).view(np.int64), np.append(_endings(words)[at], 0), np.append(n, hi - lo)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ending", "n"])

    rows = docs.select(utf8("text").alias("text")).mapInArrow(count, "word bigint, ending bigint, n bigint")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, from the counts ``pairs[a, b]`` of b right after a.

    Each unit in turn moves to the class that most raises the mutual information of neighbouring
    classes, until a sweep moves none.
    """

    def g(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(float)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    own = np.empty(len(pairs), int)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            was, self_pairs = own[u], pairs[u, u]
            after = np.bincount(own, pairs[u], classes)
            before = np.bincount(own, pairs[:, u], classes)
            after[was] -= self_pairs
            before[was] -= self_pairs
            table[was] -= after
            table[:, was] -= before
            table[was, was] -= self_pairs
            rows, columns = g(table + after) - g(table), g(table + before[:, None]) - g(table)
            middle = np.diagonal(table)
            gain = rows.sum(axis=1) - np.diagonal(rows) + columns.sum(axis=0) - np.diagonal(columns)
            gain += g(middle + after + before + self_pairs) - g(middle)
            for sums, more in ((table.sum(axis=1), after), (table.sum(axis=0), before)):
                gain -= g(sums + more.sum() + self_pairs) - g(sums)
            best = int(gain.argmax())
            best = best if gain[best] > gain[was] + 1e-6 else was
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
            own[u] = best
            moved += best != was
        if not moved:
            break
    return own


def best_classes(table: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The class of each word with the best exchange gain beside the clustered words.

    ``table[a, b]`` counts class b right after class a among clustered words; ``after`` and ``before``
    count the classes of each word's neighbours, a row per word. For a word that is rare beside a
    class, the gain is how likely its neighbours are for that class.
    """
    follows, precedes = (np.log((t + ADD) / (t.sum(axis=1, keepdims=True) + ADD * len(t))) for t in (table, table.T))
    return (after @ follows.T + before @ precedes.T).argmax(axis=1)


@dataclass
class ClassModel:
    """Common words with their counts and units, the class of each unit, and how often classes of clustered words follow each other."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    end_unit: int
    own: np.ndarray | None = None
    moves: np.ndarray | None = None

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the common ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        return at, (self.words[at] == words.hashes) & (self.counts[at] >= 0)

    def unit_of(self, words: Words) -> np.ndarray:
        at, common = self.find(words)
        return np.where(common & (self.units[at] >= 0), self.units[at], SINGLE + _endings(words))

    def sequence(self, words: Words, unit: np.ndarray) -> np.ndarray:
        """The units of all texts in a row, each text followed by its end."""
        return np.insert(unit, words.first[1:], self.end_unit)


def _commonest(counts: DataFrame) -> pd.DataFrame:
    """The ``COMMON`` rows of the commonest words, and that of the end in any case."""
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    end = counts.filter(F.col("word") == int(END)).toPandas()
    return common if (common["word"] == int(END)).any() else pd.concat([common, end], ignore_index=True)


def fit_classes(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Cluster the words of ``docs``, whose ``counts`` come from ``count_words``."""
    common = _commonest(counts)
    single = np.arange(len(common)) < SINGLE
    end = np.flatnonzero(common["word"].to_numpy() == int(END))
    if len(common) and not single[end].all():
        single[SINGLE - 1], single[end] = False, True
    units = np.where(single, np.cumsum(single) - 1, -1)
    order = np.argsort(common["word"].to_numpy(np.int64).view(np.uint64))
    words = common["word"].to_numpy(np.int64).view(np.uint64)[order]
    model = ClassModel(words, common["n"].to_numpy()[order], units[order], int(units[end][0]) if len(end) else 0)
    if not len(common):
        model.words, model.counts, model.units = np.array([END]), np.array([-1]), np.array([-1])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                found = scan(texts[lo:hi])
                row = sent.value.sequence(found, sent.value.unit_of(found))
                before = np.append(sent.value.end_unit, row[:-1])
                total += np.bincount(before * UNITS + row, minlength=UNITS * UNITS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    found = docs.select(utf8("text").alias("text")).mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(UNITS * UNITS)
    table[found["pair"].astype(int)] = found["n"]
    table = table.reshape(UNITS, UNITS)
    model.own = exchange(table)
    member = np.eye(CLASSES)[model.own[:SINGLE]]
    model.moves = member.T @ table[:SINGLE, :SINGLE] @ member
    return model


def classify_words(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """``word, n, kind``: the class of every word of ``counts``; those without a unit of their own get it from their neighbours."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    # A near value below twice the classes is a class after or before the word, any other one both.
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        sides = 2 * CLASSES
        total = np.zeros(len(model.words) * sides, np.int64)

        def packed(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(near.astype(np.int64)), pa.array(n.astype(np.int64))], names=["word", "near", "n"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                words = scan(texts[lo:hi])
                unit, (at, common) = model.unit_of(words), model.find(words)
                kind = np.append(model.own[model.sequence(words, unit)], model.own[model.end_unit])
                place = np.arange(len(unit)) + words.text_of_word()
                near = np.stack([kind[place + 1], CLASSES + kind[place - 1]])
                counted = common & (unit >= SINGLE)
                total += np.bincount((at[counted] * sides + near[:, counted]).ravel(), minlength=len(total))
                rare = np.flatnonzero(~common)
                near, word = sides + near[0, rare] * CLASSES + near[1, rare] - CLASSES, words.hashes[rare]
                order, new = grouped(near, word)
                first = np.flatnonzero(new)
                yield packed(word[order[first]], near[order[first]], np.diff(np.append(first, len(order))))
        at = np.flatnonzero(total)
        yield packed(model.words[at // sides], at % sides, total[at])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for lo in range(0, len(batch), 2000):
                part = batch.slice(lo, 2000)
                word = part.column("word").to_numpy().view(np.uint64)
                at = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
                single = (model.words[at] == word) & (model.units[at] >= 0)
                own = model.own[np.where(single, model.units[at], SINGLE + part.column("ending").to_numpy())]
                sides = np.zeros((len(part), 2 * CLASSES))
                found = part.column("found")
                row = np.repeat(np.arange(len(part)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                near, n = (found.flatten().field(c).to_numpy() for c in ("near", "n"))
                one = near < 2 * CLASSES
                np.add.at(sides, (row[one], near[one]), n[one])
                after, before = np.divmod(near[~one] - 2 * CLASSES, CLASSES)
                np.add.at(sides, (row[~one], after), n[~one])
                np.add.at(sides, (row[~one], CLASSES + before), n[~one])
                kind = np.where(single, own, best_classes(model.moves, sides[:, :CLASSES], sides[:, CLASSES:]))
                yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array(kind.astype(np.int64))], names=["word", "n", "kind"])

    near = docs.select(utf8("text").alias("text")).mapInArrow(neighbours, "word bigint, near bigint, n bigint")
    # Words that are counted here are either rare or come once from each task, so no word is hot.
    near = near.repartition("word").groupBy("word", "near").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("found"))
    return counts.join(near, "word", "left").select("word", "ending", "n", "found").mapInArrow(choose, "word bigint, n bigint, kind bigint")


def class_sequences(docs: DataFrame, classes: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, learn, tokens, known, emitted, kinds`` per row of ``docs``: the class of each of its words and its end, a byte each.

    ``emitted`` sums the log10 counts of the words, ``known`` counts those that ``classes`` has.
    """
    common = _commonest(classes).sort_values("word", key=lambda w: w.astype("int64").to_numpy().view(np.uint64))
    kinds = common["kind"].to_numpy(np.int64) if len(common) else np.zeros(1, np.int64)
    end = int(common["n"][common["word"] == int(END)].sum())
    sent = docs.sparkSession.sparkContext.broadcast((model, kinds))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, kinds = sent.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                words, n = scan(texts[lo:hi]), hi - lo
                at, common = model.find(words)
                text = words.text_of_word()
                kind = np.where(common, kinds[at], model.own[SINGLE + _endings(words)])
                row = np.insert(kind, words.first[1:], model.own[model.end_unit]).astype(np.uint8)
                ends = words.first + np.arange(n + 1)
                rare = np.flatnonzero(~common)
                cuts = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
                places = (rare - words.first[text[rare]]).astype(np.int32)
                columns = [
                    words.counts + 1, np.bincount(text[common], minlength=n) + (end > 0),
                    np.bincount(text[common], np.log10(model.counts[at[common]] + ADD), n) + np.log10(end + ADD),
                    [row[a:b].tobytes() for a, b in zip(ends, ends[1:])], np.diff(cuts).astype(np.int64),
                ]
                rares = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (words.hashes[rare].view(np.int64), places)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(lo, n) for c in ("doc_id", "row", "learn")), *map(pa.array, columns), *rares], names=names)

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, found = batch.column("kinds").to_pylist(), batch.column("found")
            count = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            place, kind = np.divmod(found.flatten().to_numpy(), CLASSES)
            ends = np.cumsum(count)
            for i in np.flatnonzero(count):
                row = np.frombuffer(kinds[i], np.uint8).copy()
                row[place[ends[i] - count[i] : ends[i]]] = kind[ends[i] - count[i] : ends[i]]
                kinds[i] = row.tobytes()
            unseen = batch.column("rares").to_numpy() - count
            emitted = batch.column("emitted").to_numpy() + batch.column("logs").fill_null(0).to_numpy(zero_copy_only=False) + unseen * np.log10(ADD)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "learn", "tokens")), pa.array(batch.column("known").to_numpy() + count), pa.array(emitted), pa.array(kinds, pa.binary())],
                names=["doc_id", "learn", "tokens", "known", "emitted", "kinds"],
            )

    names = ["doc_id", "row", "learn", "tokens", "known", "emitted", "kinds", "rares", "words", "places"]
    ddl = "doc_id bigint, learn boolean, tokens bigint, known bigint, emitted double, kinds binary"
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"), F.monotonically_increasing_id().alias("row"), "learn")
    rows = rows.mapInArrow(look_up, f"{ddl.replace(',', ', row bigint,', 1)}, rares bigint, words array<bigint>, places array<int>").checkpoint()
    # Rare words travel to their classes with their places, so that only places and classes come back.
    rare = rows.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("places").alias("place")))).join(classes, "word")
    found = rare.groupBy("row").agg(
        F.collect_list(F.col("place").cast("long") * CLASSES + F.col("kind")).alias("found"), F.sum(F.log10(F.col("n") + ADD)).alias("logs")
    )
    return rows.drop("words", "places").join(found, "row", "left").mapInArrow(fill_in, ddl)


def _steps(kinds: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class before each word of all texts, its own class, and the number of its text."""
    rows = kinds.to_pylist()
    kind = np.frombuffer(b"".join(rows), np.uint8).astype(np.int64)
    text = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    return np.append(end, kind[:-1])[: len(kind)], kind, text


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its log10 probabilities, learned from the rows that ``learn`` picks.

    ``base_score`` is that of single words, ``score`` that of the class model. A null text is empty:
    its only token is its end.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    training = docs.filter("learn")
    counts = count_words(training).checkpoint()
    model = fit_classes(training, counts)
    classes = classify_words(training, counts, model).checkpoint()
    end = int(model.own[model.end_unit])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            before, kind, _ = _steps(batch.column("kinds"), end)
            total += np.bincount(before * CLASSES + kind, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    sequences = class_sequences(docs, classes, model).checkpoint()
    found = sequences.filter("learn").select("kinds").mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    moves = np.zeros(CLASSES * CLASSES)
    moves[found["pair"].astype(int)] = found["n"]
    moves = moves.reshape(CLASSES, CLASSES)
    follow = np.log10((moves + ADD) / (moves.sum(axis=1, keepdims=True) + ADD * CLASSES))
    sizes = classes.groupBy("kind").agg(F.count("word").alias("words"), F.sum("n").alias("n")).toPandas()
    size = np.zeros((CLASSES, 2))
    size[sizes["kind"].astype(int)] = sizes[["words", "n"]]
    within = -np.log10(size[:, 1] + ADD * (size[:, 0] + 1))
    total, distinct = int(sizes["n"].sum()), int(sizes["words"].sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, kind, text = _steps(batch.column("kinds"), end)
            score = batch.column("emitted").to_numpy() + np.bincount(text, follow[before, kind] + within[kind], len(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "tokens", "known", "emitted")), pa.array(score)], names=["doc_id", "n_tokens", "n_known", "emitted", "score"])

    plain = float(np.log10(total + ADD * (distinct + 1)))
    rows = sequences.mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, emitted double, score double")
    return rows.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("emitted") - F.col("n_tokens") * plain).alias("base_score"), "score",
    )


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the class model and under single-word frequencies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out(F.col("doc_id"))).withColumn("held_out", held_out(F.col("doc_id")))
