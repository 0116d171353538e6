"""Exact token counts of texts and of all their prefixes.

A table over each distinct piece of text stores the token count at every prefix. The
count of any prefix of a document is then a sum over whole pieces and one stored number,
so budgets and cuts need no second encoding.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.bpe import BytePairs, is_space, words_of
from adreach.llm.words import add_column, utf8
from adreach.sources.tables import read_table

LIMIT = 1024
KEPT_UNITS = 1_000_000
KEPT_WORDS = 500_000
COUNT_DDL = "struct<n_bytes:bigint,n_tokens:bigint,fit_chars:bigint>"


class PrefixCounts:
    """Token counts at every prefix of texts, with the tables of recent words kept."""

    def __init__(self, spec: str):
        self.pairs = BytePairs(spec)
        self.length = {i: len(b) for i, b in self.pairs.bytes_of.items()}
        self.words: dict[str, bytes | array] = {}
        self.units: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        """Store the token count after each character of each word, taken alone."""
        counts = [0]
        for word, data, last, same in self.pairs.walk(w for w in words if w not in self.words):
            del counts[same + 1 :]
            for end in range(same + 1, len(last)):
                counts.append(counts[end - self.length[last[end]]] + 1)
            found = counts[1:]
            if len(data) > len(word):
                found = [c for c, after in zip(found, data[1:] + b" ") if after & 0xC0 != 0x80]
            self.words[word] = bytes(found) if max(found) < 256 else array("L", found)

    def _learn_units(self, units: set[str]) -> None:
        split = {u: words_of(u) for u in units}
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        self._learn({w for words in split.values() for w in words})
        for unit, words in split.items():
            self.units[unit] = sum([self.words[w][-1] for w in words])

    def prefixes(self, unit: str) -> list[int]:
        """Token count after each character of ``unit``."""
        space = unit[: next((i for i, c in enumerate(unit) if not is_space(c)), len(unit))]
        words = words_of(unit)
        self._learn({w for w in (*words, space) if w})
        out, at, before = list(self.words[space]) if space else [], 0, 0
        for word in words:
            counts = self.words[word]
            if len(word) == 3 and word[0] == "'":
                # An unfinished contraction is an apostrophe and a letter of its own.
                counts = [1, 2, counts[2]] if word[1].isalpha() else counts
            out += [before + c for c in counts[max(0, len(out) - at) :]]
            at += len(word)
            before += counts[-1]
        return out

    def _cut(self, units: list[str], room: int) -> int:
        """Characters of ``units`` before the first prefix of more than ``room`` tokens."""
        chars = 0
        for unit in units:
            if 4 * len(unit) > room:
                over = next((i for i, n in enumerate(self.prefixes(unit)) if n > room), None)
                if over is not None:
                    return chars + over
            room -= self.units[unit]
            chars += len(unit)
        return chars

    def count(self, texts: list[str], limit: int) -> list[tuple[int, int]]:
        """Per text its tokens, and its leading characters up to the first prefix of more than ``limit`` tokens.

        A text that fits counts whole. A special token is never cut.
        """
        parts = [list(self.pairs.parts(t)) for t in texts]
        new = {u for part in parts for units, _ in part for u in units}
        if len(self.units) + len(new) > KEPT_UNITS:
            self.units.clear()
        self._learn_units({u for u in new if u not in self.units})
        out = []
        for text, part in zip(texts, parts):
            sums = [sum(map(self.units.__getitem__, units)) + (special is not None) for units, special in part]
            total, fit = sum(sums), len(text)
            if total > limit:
                before = fit = 0
                for (units, special), tokens in zip(part, sums):
                    size = sum(map(len, units))
                    cut = self._cut(units, limit - before)
                    before += tokens
                    fit += cut
                    if cut < size or before > limit:
                        break
                    fit += 0 if special is None else len(self.pairs.bytes_of[special].decode())
            out.append((total, fit))
        return out


@lru_cache(maxsize=1)
def kept_counts(spec: str) -> PrefixCounts:
    """The tables of a Python worker, which its later tasks use again."""
    return PrefixCounts(spec)


def count_tokens(docs: DataFrame, tokenizer: str, name: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with the struct ``name``: UTF-8 bytes, tokens, and the characters that fit in ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file on the driver. A null text is empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def counts(texts: list[bytes | None]) -> pa.Array:
        found = kept_counts(spec.value).count([(t or b"").decode() for t in texts], limit)
        columns = [[len(t or b"") for t in texts], *map(list, zip(*found))]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_bytes", "n_tokens", "fit_chars"])

    return add_column(docs, [utf8("text")], name, COUNT_DDL, counts)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds the limit of one training example."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, path, "tokens")
    return counted.select("doc_id", "tokens.n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > LIMIT).alias("over_limit"), "tokens.fit_chars")
