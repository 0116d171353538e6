from itertools import groupby

import numpy as np

from adreach.llm.passage_dedup import drop_repeated_passages, repeated_starts


def expected(texts):
    first, out = {}, []
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        spans = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = [False] * len(data)
        for i, span in enumerate(spans):
            if first.setdefault(span, doc) < doc:
                gone[i : i + 50] = [True] * 50
        runs = sum(k for k, _ in groupby(gone))
        out.append((len(data), bytes(b for b, g in zip(data, gone) if not g), runs))
    return out


def test_every_repeated_span_goes(spark, made_up_docs, made_up_texts):
    a, b = made_up_texts[1][:90], made_up_texts[2][:49]
    texts = [*made_up_texts, f"x{a}y{b}z" * 2, f"{a[20:75]}", f"q {a[30:79]}", "ab" * 200, "b" + "ab" * 100, "\0" * 60, "\0" * 55 + "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in drop_repeated_passages(docs, "r").select("doc_id", "r.*").collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)
    assert drop_repeated_passages(made_up_docs.limit(0), "r").count() == 0


def test_merged_shards_find_what_one_shard_finds():
    rng = np.random.default_rng(3)
    base = rng.integers(97, 100, 4000).astype(np.uint8).tobytes()
    strings = [base[i : i + 76] for i in rng.integers(0, 3900, 300)]
    docs = np.arange(300) % 7
    one, many = (set(zip(*map(np.ndarray.tolist, repeated_starts(strings, docs, size)))) for size in (1 << 20, 900))
    brute = {(i, k) for i, s in enumerate(strings) for k in range(27) if any(docs[j] < docs[i] and s[k : k + 50] in t for j, t in enumerate(strings))}
    assert one == many == brute


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "made-up text for this test, long enough to hold a span of fifty bytes"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, len(r["r"]["kept"])) for r in drop_repeated_passages(docs, "r").collect())
    assert got == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]
