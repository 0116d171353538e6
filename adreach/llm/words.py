"""Word scanning of text batches with numpy, shared by the corpus operators.

Words are runs of bytes other than space and tab to carriage return. Each word is
known by a 64-bit polynomial hash of its bytes, the same on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.arange(256, dtype=np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    with np.errstate(over="ignore"):
        x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 1024), _BASE)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """The words of several texts: one entry of ``hashes``, ``start`` and ``end`` per word.

    ``data`` holds the texts joined by line feeds, ``offsets`` where each begins, and
    ``first`` the number of words before each text (one entry more than texts).
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def scan(texts: list[bytes | None], lower: bool = True) -> Words:
    """The words of ``texts``; ``lower`` hashes A-Z as a-z."""
    raw = b"\n".join([t or b"" for t in texts])
    data = np.frombuffer(raw, np.uint8)
    offsets = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    if len(start):
        length = end - start
        begins = np.cumsum(length) - length
        values = (_LOWER if lower else _PLAIN)[data[inside[1:-1].view(bool)]] + np.uint64(1)
        place = np.arange(len(values)) - np.repeat(begins, length)
        hashes = mix(np.add.reduceat(values * _power(int(length.max()))[place], begins))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = max(0, len(words.hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + words.hashes[k : k + n], k + 1)
    text = words.text_of_word()
    return out, text[:n] == text[size - 1 : size - 1 + n]


def grouped(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal hashes of one text side by side, and where a new hash or text begins in it."""
    order = np.argsort(text.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return order, new


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``CHUNK_BYTES``; a longer text is a range of its own."""
    lo = size = 0
    for i, t in enumerate(texts):
        n = len(t or b"") + 1
        if size and size + n > CHUNK_BYTES:
            yield lo, i
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield lo, len(texts)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def utf8(text: str | Column) -> Column:
    """A text column as bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def add_column(
    df: DataFrame, inputs: list[Column], name: str, ddl: str, compute: Callable[..., pa.Array]
) -> DataFrame:
    """``df`` with column ``name`` of type ``ddl``, computed from batches of ``inputs``.

    ``compute`` gets one list of values per input; the first is the text as bytes, by which
    batches are sized. Rows keep their order and partition; nothing is shuffled.
    """
    names = []
    out = df
    for c in inputs:
        names.append(free_name(out, "_input"))
        out = out.withColumn(names[-1], c)
    schema = df.withColumn(name, F.lit(None).cast(ddl)).schema
    width = len(df.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(width + i).to_pylist() for i in range(len(names))]
            for lo, hi in chunks(values[0]):
                new = compute(*(v[lo:hi] for v in values))
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns[:width]), new], names=schema.names)

    return out.mapInArrow(run, schema)
