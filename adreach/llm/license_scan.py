"""Search of texts for license notices, as an exact set-similarity join with notice templates.

A text block is as many consecutive words as the template has. It matches when it holds the
stated share of the template's different words. All documents decide which words are rare; a
template's words are then ordered rare first, and three filters leave few blocks to count:

* prefix: a block that matches holds one of the template's first words, so only blocks round
  those are looked at;
* length: a text with fewer words than a match needs has no block;
* position: after each word of the order, a block goes if the words still to come are too few.

Short phrases are templates too: all their words must be there, and in their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import Words, add_column, chunks, scan, utf8
from adreach.sources.tables import read_table

PERCENT = 90

# Phrases that name a license by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Common license notices and their labels.
NOTICES = {
    "licensed under the apache license version 2.0": "apache",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "licensed under cc by-sa 4.0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

FOUND = pa.struct([
    ("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64()),
])
REPORT_DDL = "struct<n_words:bigint,found:array<struct<label:string,phrase:boolean,first_word:bigint,last_word:bigint,share:double>>>"


def notice_words(texts: list[bytes | None]) -> Words:
    """The words of ``texts``, A-Z taken as a-z."""
    return scan([(t or b"").translate(_WORD_BYTES) for t in texts], lower=False)


@dataclass
class Template:
    """A notice as word hashes: in its own order, and its different words with the rarest first."""

    label: str
    phrase: bool
    words: np.ndarray
    ordered: np.ndarray
    needed: int


def templates(phrases: dict[str, str], notices: dict[str, str], percent: int, often: dict[int, int]) -> list[Template]:
    """All templates, their words ordered by how ``often`` the documents have them."""
    out = []
    for phrase, source in ((True, phrases), (False, notices)):
        for text, label in source.items():
            words = notice_words([text.encode()]).hashes
            ordered = sorted(set(words.tolist()), key=lambda w: (often.get(w, 0), w))
            needed = len(ordered) if phrase else -(-percent * len(ordered) // 100)
            out.append(Template(label, phrase, words, np.array(ordered, np.uint64), needed))
    return out


def word_frequencies(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often the documents hold each of the ``wanted`` word hashes (as many numbers as the templates have words)."""
    wanted = np.unique(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for lo, hi in chunks(texts):
                total += np.bincount(places(notice_words(texts[lo:hi]).hashes, wanted), minlength=len(wanted) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total[:-1])], names=["word", "n"])

    rows = docs.select(utf8("text")).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(wanted[r["word"]]): r["n"] for r in rows.collect()}


def places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted array ``known``; its length for other hashes."""
    at = np.searchsorted(known, hashes)
    return np.where(known[np.minimum(at, len(known) - 1)] == hashes, at, len(known))


def matching_blocks(template: Template, words: Words, where: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First words of all blocks that match ``template``, and how many of its different words each holds.

    ``where`` gives the places of a word hash among ``words``, in ascending order.
    """
    size, n = len(template.words), len(template.ordered)
    prefix = template.ordered[: n - template.needed + 1].tolist()
    hits = np.concatenate([where.get(w, np.zeros(0, np.int64)) for w in prefix])
    text = np.searchsorted(words.first, hits, side="right") - 1
    begin, end = words.first[text], words.first[text + 1]
    long_enough = end - begin >= template.needed
    hits, begin, end = hits[long_enough], begin[long_enough], end[long_enough]
    low, high = np.maximum(begin, hits - size + 1), np.minimum(hits, np.maximum(begin, end - size))
    count = np.maximum(high - low + 1, 0)
    starts = np.unique(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
    stops = np.minimum(starts + size, words.first[np.searchsorted(words.first, starts, side="right")])
    common = np.zeros(len(starts), np.int64)
    for i, word in enumerate(template.ordered.tolist()):
        if not len(starts):
            break
        own = where.get(word, np.zeros(0, np.int64))
        common += np.searchsorted(own, stops) > np.searchsorted(own, starts)
        left = common + n - i - 1 >= template.needed
        starts, stops, common = starts[left], stops[left], common[left]
    if template.phrase:
        same = np.array([np.array_equal(words.hashes[s : s + size], template.words) for s in starts], bool)
        starts, common = starts[same], common[same]
    return starts, common


def find_notices(
    docs: DataFrame, name: str, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, percent: int = PERCENT
) -> DataFrame:
    """``docs`` with the struct ``name``: ``n_words`` of the text and the notices ``found`` in it.

    Each place of a phrase is one entry. Blocks that overlap and match the same notice are one
    entry, at the block that holds most of the notice's words, ``share`` of them. ``first_word`` and
    ``last_word`` count the text's words from 0. A null or empty text has no words. Every row is
    searched by itself, so repeated rows and doc_ids get equal results. A very long text is
    searched whole; a task needs about 60 bytes for each of its words.
    """
    words = notice_words([t.encode() for t in [*phrases, *notices]]).hashes
    ready = templates(phrases, notices, percent, word_frequencies(docs, words))
    known = np.unique(words)

    def report(texts: list[bytes | None]) -> pa.Array:
        words = notice_words(texts)
        at = places(words.hashes, known)
        seen = np.flatnonzero(at < len(known))
        seen = seen[np.argsort(at[seen], kind="stable")]
        cuts = np.searchsorted(at[seen], np.arange(len(known) + 1))
        where = {int(w): seen[a:b] for w, a, b in zip(known, cuts[:-1], cuts[1:])}
        rows = []
        for template in ready:
            size, last = len(template.words), None
            for start, common in zip(*(x.tolist() for x in matching_blocks(template, words, where))):
                text = int(np.searchsorted(words.first, start, side="right")) - 1
                row = (text, start - int(words.first[text]), min(start + size, int(words.first[text + 1])) - int(words.first[text]) - 1, common / len(template.ordered), template)
                if not template.phrase and last and last[0] == text and start - last[1] < size:
                    if row[3] > rows[-1][3]:
                        rows[-1] = row
                else:
                    rows.append(row)
                last = text, start
        rows.sort(key=lambda r: r[:3])
        found = pa.StructArray.from_arrays(
            [
                pa.array([r[4].label for r in rows], pa.string()), pa.array([r[4].phrase for r in rows], pa.bool_()),
                pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.float64()),
            ],
            fields=list(FOUND),
        )
        offsets = np.searchsorted([r[0] for r in rows], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, found)], names=["n_words", "found"])

    return add_column(docs, [utf8("text")], name, REPORT_DDL, report)


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license labels of every document, and where license phrases stand in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("notices.found")
    phrases = F.filter(found, lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["first_word"])

    def labels(rows):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")

    return find_notices(docs, "notices").select(
        "doc_id", "notices.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
