import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm import hard_negatives
from adreach.llm.hard_negatives import SortedLists, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, anchor_ids):
    """Hard negatives by comparing every anchor with every row."""
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor in set(usable) & set(anchor_ids):
        label, own = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (_, v) in usable.items())
        positives = [(s, i) for s, i in ranked if usable[i][0] == label and i != anchor][:5]
        for p, positive in positives:
            fit = [(s, i) for s, i in ranked if usable[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fit)]
    return sorted(out)


def made_up(seed, n, width, labels=3):
    """Vectors made up for the test: copies, ties, zeros and odd rows among them."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([rng.gauss(0, 0.3), 0.25]) for _ in range(width)], rng.randrange(labels), "x") for i in range(n)]
    rows += [(n + i, rows[i % 7][1], rng.randrange(labels), "x") for i in range(n // 3)]
    rows += [(5000, None, 1, "x"), (5001, [0.1] * width, None, "x"), (5002, [float("nan")] * width, 1, "x"), (None, [0.1] * width, 1, "x")]
    rows += [(5003, [None] + [0.1] * (width - 1), 1, "x"), (5010, [0.0] * width, 1, "x"), (5020, [0.5], 1, "x"), (5030, [], 0, "x")]
    return rows + [rows[3], (4, [0.2] * width, 0, "x"), (5004, [float("inf")] * width, 2, "x")]


@pytest.mark.parametrize("seed, n, width, block_rows", [(1, 300, 8, 20_000), (2, 400, 3, 10), (3, 5, 2, 20_000)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, seed, n, width, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "MIN_BLOCKS", 3)
    rows = made_up(seed, n, width)
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, range(0, 6000, 10))


def test_lists_are_not_read_to_the_end():
    """Rows beyond the stop are never scored: the lists end in rows that only a full scan would reach."""
    vectors = np.arange(100_000)[:, None] * np.array([[1, 1]])
    lists = SortedLists(np.arange(100_000), np.zeros(100_000, np.int64), vectors)
    read, products = [], hard_negatives.products
    try:
        hard_negatives.products = lambda a, b: read.append(len(b)) or products(a, b)
        anchor = np.array([[1, 2]])
        a, _, r, score = lists.best(np.array([-1]), np.array([0]), anchor, np.array([[0]]), np.array([[1 << 40]]), 3, True)
    finally:
        hard_negatives.products = products
    assert r.tolist() == [99_999, 99_998, 99_997] and score.tolist() == [3 * x for x in r] and sum(read) < 100


def test_large_components_and_empty_table(spark):
    rows = [(i, [1e5 + i, -1e5], i % 2, "x") for i in range(20)]
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True), between=(0, 200))
    assert found.count() == 20 * 5 * 3
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
