import re
from itertools import combinations

from adreach.llm.components import components
from adreach.llm.ngram_join import keep_one_of_each, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_match_a_comparison_of_all_pairs(made_up_docs, made_up_texts):
    want = expected(made_up_texts)
    for block in (1000, 3):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(made_up_docs, block_docs=block).collect()}
        assert got == want
    assert len({g for _, g in want.values()}) < len(want)
    kept = keep_one_of_each(made_up_docs)
    assert kept.columns == made_up_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, g) in want.items() if i == g}


def test_repeated_rows_and_empty_tables(spark, made_up_docs):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A b  c"), (None, "a b c"), (3, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in similar_documents(docs).collect())
    assert got == [(0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert similar_documents(made_up_docs.limit(0)).count() == 0


def test_a_table_appended_twice_keeps_unlike_documents(spark):
    texts = [(1, "a b c d e f"), (2, "p q r s t u"), (3, "a b c d e f"), (4, "one two three four five"), (4, "k l m n o"), (5, "k l m n o")]
    docs = spark.createDataFrame(texts * 2, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert got == [(1, 2, 1), (2, 2, 2), (3, 2, 1), (4, 2, 4), (5, 1, 5)]
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == {1, 2, 4, 5}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r["component"] for r in components(links).collect()} == {0}
    assert components(links).count() == 301
