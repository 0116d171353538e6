"""Byte-pair encoding and decoding of texts by a walk over a prefix tree of their words.

The distinct new words of a batch are visited in sorted order, which is the depth-first
order of their prefix tree. The last-token state of each prefix is kept on the way down,
so a beginning that many words share is encoded once.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.bpe import BytePairs, words_of
from adreach.llm.words import add_column, free_name, utf8
from adreach.sources.tables import read_table

KEPT_UNITS = 400_000
KEPT_WORDS = 500_000


class TreeEncoder:
    """Encodes texts to token ids and back, keeping the encodings of recent pieces of text."""

    def __init__(self, spec: str):
        self.pairs = BytePairs(spec)
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.decimal = [str(i) for i in range(max(self.pairs.bytes_of) + 1)]
        self.bytes_of = [self.pairs.bytes_of.get(i, b"") for i in range(max(self.pairs.bytes_of) + 1)]

    def _learn(self, units: set[str]) -> None:
        split = {u: words_of(u) for u in units}
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        length = list(map(len, self.bytes_of))
        for word, data, last, _ in self.pairs.walk(w for words in split.values() for w in words if w not in self.words):
            end, ids = len(data), []
            while end:
                ids.append(last[end])
                end -= length[last[end]]
            self.words[word] = array("I", ids[::-1]).tobytes()
        known = self.words
        for unit, words in split.items():
            self.units[unit] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [list(self.pairs.parts(t)) for t in texts]
        new = {u for part in parts for units, _ in part for u in units}
        if len(self.units) + len(new) > KEPT_UNITS:
            self.units.clear()
        self._learn({u for u in new if u not in self.units})
        out = []
        for part in parts:
            ids = []
            for units, special in part:
                ids += map(self.units.__getitem__, units)
                if special is not None:
                    ids.append(np.uint32(special).tobytes())
            out.append(np.frombuffer(b"".join(ids), np.uint32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def kept_encoder(spec: str) -> TreeEncoder:
    """The encoder of a Python worker, which its later tasks use again."""
    return TreeEncoder(spec)


def encode_texts(docs: DataFrame, tokenizer: str, name: str, digests: bool = False) -> DataFrame:
    """``docs`` with column ``name``: the token ids of ``text``.

    With ``digests`` it is a struct of the number of tokens, the ids as comma-joined decimals and
    the text decoded from them, both as SHA-256. ``tokenizer`` is the path of a byte-level BPE file
    on the driver. A null text has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: list[bytes | None]) -> pa.Array:
        encoder = kept_encoder(spec.value)
        found = encoder.encode([(t or b"").decode() for t in texts])
        if not digests:
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
        rows = {
            "n_tokens": [len(ids) for ids in found],
            "ids_sha256": [sha256(",".join(map(encoder.decimal.__getitem__, ids.tolist())).encode()).hexdigest() for ids in found],
            "decoded_sha256": [sha256(encoder.decode(ids).encode()).hexdigest() for ids in found],
        }
        return pa.StructArray.from_arrays([pa.array(v) for v in rows.values()], names=list(rows))

    ddl = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>" if digests else "array<int>"
    return add_column(docs, [utf8("text")], name, ddl, encode)


def decode_ids(docs: DataFrame, ids: str, tokenizer: str, name: str) -> DataFrame:
    """``docs`` with the text ``name`` of the token ids in column ``ids``; null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def decode(packed: list[bytes | None], tokens: list[list[int] | None]) -> pa.Array:
        encoder = kept_encoder(spec.value)
        return pa.array([encoder.decode(np.array(t or [], np.uint32)) for t in tokens], pa.string())

    return add_column(docs, [F.lit(b""), F.col(ids)], name, "string", decode)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row of ``docs``."""
    ids = free_name(docs, "token_ids")
    return encode_texts(docs.select("doc_id", "text"), tokenizer, ids).select("doc_id", F.size(ids).cast("long").alias("n_tokens"), F.col(ids).alias("token_ids"))


def encoding_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file(tokenizer_dir), "coded", digests=True).select("doc_id", "coded.*")
