import re

from pyspark.sql import functions as F

from adreach.llm.decontaminate import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, items):
    windows = []
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        windows += [(item, w[i : i + n]) for i in range(len(w) - n + 1) if n]
    out = {}
    for doc, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        out[doc] = (len(w), len(hit), found, bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_hits_match_a_search_for_every_window(spark, made_up_docs, made_up_texts):
    passage = words(made_up_texts[6] + " " + made_up_texts[9])
    items = [(1, " ".join(passage[:30])), (2, ", ".join(passage[5:22]).upper()), (3, "changed"), (4, None), (5, "..."), (6, "one TWO three")]
    items += [(7, " ".join(words(made_up_texts[12])[:13])), (7, " ".join(words(made_up_texts[12])[:13]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(made_up_texts, items)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"]), r["contaminated"]) for r in contamination(made_up_docs, benchmark).collect()}
    assert got == want
    kept = drop_contaminated(made_up_docs, benchmark)
    assert kept.columns == made_up_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if not w[3]}


def test_empty_tables(spark, made_up_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(made_up_docs, none).filter(F.col("n_hit") > 0).count() == 0
    assert contamination(made_up_docs.limit(0), none).count() == 0
