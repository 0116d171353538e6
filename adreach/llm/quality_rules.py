"""Quality rules: an isolation forest over rule statistics of each document.

Plain rules reject documents with very few words or mostly repeated passages. For
the others, short paths through random splits of the rule statistics mark outliers;
the score above which a document is rejected is set on labelled documents so that at
most a stated share of the good ones is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.words import WHITE, add_column, free_name, grouped, scan, utf8, windows
from adreach.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 100
TREE_ROWS = 256
DEPTH = 8
MAX_GOOD_LOSS = 0.002

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_DDL = f"struct<{','.join(f'{c}:bigint' for c in [*STATS, 'n_lines'])},base_failed:boolean,score:double,kept:boolean>"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_stats(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The rule statistics of each text, by name."""
    words = scan(texts, lower=False)
    letters = ~WHITE[words.data] & ((words.data & 0xC0) != 0x80)

    def per_text(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(before[np.minimum(words.offsets, len(flags))])

    found, inside = windows(words, 5)
    text = words.text_of_word()
    at = np.flatnonzero(inside)
    order, new = grouped(text[at], found[at])
    twice = np.zeros(len(words.hashes), bool)
    twice[at[order[1:][~new[1:]]]] = True
    twice[at[order[:-1][~new[1:]]]] = True
    covered = twice.copy()
    for k in range(1, 5):
        covered[k:] |= twice[:-k]
    lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": words.counts,
        "word_chars": per_text(letters),
        "n_symbols": per_text(_SYMBOL[words.data]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(text, covered, len(texts)).astype(np.int64),
        "n_lines": np.array([len(x) for x in lines], np.int64),
    }


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Length, word length, symbols, repeated lines and repeated words, one row per document."""
    s = {k: np.asarray(v, float) for k, v in stats.items()}
    words = np.maximum(s["n_words"], 1)
    return np.column_stack([
        np.log(words), s["word_chars"] / words, s["n_symbols"] / words,
        s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / words,
    ])


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n > 1)


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: the children of node i are 2i+1 and 2i+2; feature -1 marks a leaf."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    usual: float
    threshold: float = np.inf

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        feature, split, path = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        size = min(TREE_ROWS, len(rows))
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while todo:
                node, depth, part = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                usable = np.flatnonzero(high > low)
                if depth == DEPTH or not len(usable):
                    path[t, node] = depth + _usual_path(len(part))
                    continue
                f = rng.choice(usable)
                at = rng.uniform(low[f], high[f])
                right = part[:, f] > at
                feature[t, node], split[t, node] = f, at
                todo += [(2 * node + 1, depth + 1, part[~right]), (2 * node + 2, depth + 1, part[right])]
        return cls(feature, split, path, float(_usual_path(size)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher is more unusual."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[each, f] > split[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9))


def fit_rules(
    docs: DataFrame, labels: DataFrame, max_good_loss: float = MAX_GOOD_LOSS, trees: int = TREES
) -> IsolationForest | None:
    """Fit the forest on ``docs`` (doc_id, text) and its threshold on ``labels`` (doc_id, quality).

    Each tree sees ``TREE_ROWS`` documents that pass the plain rules, as the method has it; they are
    drawn from all documents by hash. Null labels say nothing. Without good labelled documents
    nothing is rejected beyond the plain rules. None if no document passes those.
    """
    stats = judge(docs.select("doc_id", "text"), None, "stats").select("doc_id", "stats.*")
    stats = stats.filter("NOT base_failed").select("doc_id", *STATS, "n_lines").persist()
    drawn = stats.orderBy(F.xxhash64("doc_id", *STATS), *STATS).limit(trees * TREE_ROWS).drop("doc_id").toPandas()
    if drawn.empty:
        stats.unpersist()
        return None
    forest = IsolationForest.fit(features(drawn.to_dict("series")), trees)
    good = stats.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id").drop("doc_id")

    def score(batches):
        for batch in batches:
            rows = features({c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names})
            yield pa.RecordBatch.from_arrays([pa.array(forest.score(rows))], names=["score"])

    scores = good.mapInArrow(score, "score double")
    limit = scores.agg(F.percentile_approx("score", F.lit(1 - max_good_loss), 10_000)).first()[0]
    forest.threshold = np.inf if limit is None else limit
    stats.unpersist()
    return forest


def judge(docs: DataFrame, forest: IsolationForest | None, name: str) -> DataFrame:
    """``docs`` with the struct ``name``: rule statistics, ``base_failed``, ``score`` and ``kept``."""

    def verdicts(texts: list[bytes | None]) -> pa.Array:
        s = text_stats(texts)
        failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
        score = forest.score(features(s)) if forest else np.zeros(len(texts))
        kept = ~failed & (score <= forest.threshold) if forest else ~failed
        s |= {"base_failed": failed, "score": score, "kept": kept}
        return pa.StructArray.from_arrays([pa.array(v) for v in s.values()], names=list(s))

    return add_column(docs, [utf8("text")], name, VERDICT_DDL, verdicts)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns.

    A null or empty text has no words and is rejected; repeated rows get the same verdict.
    """
    name = free_name(docs, "_rules")
    return judge(docs, fit_rules(docs, labels), name).filter(F.col(name)["kept"]).drop(name)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit_rules(docs, read_table(spark, data_dir, "labels")), "rules")
    return judged.select("doc_id", *(f"rules.{c}" for c in [*STATS, "base_failed", "kept", "score"]))
