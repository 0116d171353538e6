import math
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from adreach.features.terms import char_ngrams
from adreach.features.tfidf import fit_tfidf, term_counts, term_stats, terms_stats, vector_entries


def test_vocabulary_idf_and_unit_weights_match_brute_force(spark):
    docs = [["a", "b", "a"], ["b", "c"], ["a", "c", "d"], ["b", "e"], ["a"]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "row_no long, terms array<string>")
    counts = term_counts(df, "row_no", "terms")
    model = fit_tfidf(counts, len(docs), max_features=3, min_df=2, max_df=0.95)
    dfreq = Counter(t for d in docs for t in set(d))
    tf = Counter(t for d in docs for t in d)
    kept = [t for t in dfreq if 2 <= dfreq[t] <= 0.95 * len(docs)]
    kept = sorted(sorted(kept, key=lambda t: (-tf[t], t))[:3])
    assert model.terms == kept
    idf = {t: math.log((1 + len(docs)) / (1 + dfreq[t])) + 1 for t in kept}
    got = {(r["row_no"], r["term"]): r["weight"] for r in model.weights(counts, "row_no").collect()}
    for i, d in enumerate(docs):
        raw = {t: c * idf[t] for t, c in Counter(d).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            assert got[(i, t)] == pytest.approx(v / norm)
    vec = model.transform(df, "terms").filter(F.col("row_no") == 0).first()["tfidf"]
    assert sum(x * x for x in vec.toArray()) == pytest.approx(1.0)


def test_terms_are_counted_within_each_row_without_a_shuffle(spark):
    rows = [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["c"])]
    counts = term_counts(spark.createDataFrame(rows, "row_no long, terms array<string>"), "row_no", "terms")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (4, "c", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().toString()


def test_texts_are_cut_up_once_for_counting(spark):
    texts = spark.createDataFrame([(1, "a go go"), (2, ""), (3, None), (4, "\U0001f600")], "row_no long, text string")
    counts = term_counts(texts.select("row_no", char_ngrams("text").alias("terms")), "row_no", "terms")
    expected = {(1, " a "): 1, (1, " go"): 2, (1, "go "): 2, (1, " go "): 2, (4, " \U0001f600 "): 1}
    assert {(r["row_no"], r["term"]): r["count"] for r in counts.collect()} == expected
    assert counts._jdf.queryExecution().executedPlan().toString().count("split(") == 1


def test_vectors_are_taken_apart_row_by_row(spark):
    rows = [(1, Vectors.sparse(4, [0, 3], [0.6, 0.8])), (1, Vectors.sparse(4, [2], [1.0])), (2, Vectors.sparse(4, [], []))]
    found = vector_entries(spark.createDataFrame(rows, ["row_no", "tfidf"]), "row_no", "tfidf")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0.6), (1, 2, 1.0), (1, 3, 0.8)]


def test_counts_added_up_in_batches_equal_those_of_single_rows(spark):
    docs = [["a", "b", "a"], [], None, ["b", "c"], ["a"]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "row_no long, terms array<string>").repartition(2)
    found = {tuple(r) for r in terms_stats(df, "terms").collect()}
    assert found == {("a", 2, 3), ("b", 2, 2), ("c", 1, 1)}
    assert found == {tuple(r) for r in term_stats(term_counts(df, "row_no", "terms")).collect()}
