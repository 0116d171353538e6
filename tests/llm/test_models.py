from pyspark.sql import functions as F

from adreach.llm.class_lm import classify_words, count_words, fit_classes, score_texts
from adreach.llm.language_id import fit_languages, label_languages
from adreach.llm.quality_classifier import judge_documents
from adreach.llm.words import scan

# Made-up sentences in two made-up languages.
KEL = "kelun moru tasik benolu sirat komelu tarun beliko"
ZOT = "zotch wrizz quajj vexyt zhojq wextch jizzov quytz"


def sentences(words, n):
    w = words.split()
    return [" ".join(w[(i * 3 + k * k) % 8] for k in range(12)) for i in range(n)]


def test_languages_and_mixed_spans(spark):
    rows = [(i, t, "kel") for i, t in enumerate(sentences(KEL, 40))] + [(100 + i, t, "zot") for i, t in enumerate(sentences(ZOT, 40))]
    model = fit_languages(spark.createDataFrame(rows + [(900, None, "kel"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = [(0, KEL), (1, ZOT), (2, f"{KEL} {KEL} {ZOT}"), (3, None), (4, ""), (5, "123 !!"), (6, "漢字")]
    got = {r["doc_id"]: r["f"] for r in label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model, "f").collect()}
    assert [got[i]["lang"] for i in range(6)] == ["kel", "zot", "kel", "und", "und", "und"]
    assert [tuple(s) for s in got[2]["spans"]] == [(0, 16, "kel"), (16, 24, "zot")]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert label_languages(spark.createDataFrame(asked, "doc_id long, text string"), nothing, "f").filter("f.lang <> 'und'").count() == 0


def test_digits_of_any_kind_are_no_letters(spark):
    model = fit_languages(spark.createDataFrame([(1, KEL, "kel")], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(0, "½ m² ³"), (1, "½ ² Ⅷ ٣ _"), (2, "² ª")], "doc_id long, text string")
    assert {r["doc_id"]: r["f"]["lang"] for r in label_languages(asked, model, "f").collect()} == {0: "kel", 1: "und", 2: "kel"}


def test_a_rare_language_is_learned_from_a_sample(spark):
    rows = [(i, t, "kel") for i, t in enumerate(sentences(KEL, 3000))] + [(5000 + i, t, "zot") for i, t in enumerate(sentences(ZOT, 3))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_docs=30)
    asked = spark.createDataFrame([(0, KEL), (1, ZOT)], "doc_id long, text string")
    assert {r["doc_id"]: r["f"]["lang"] for r in label_languages(asked, model, "f").collect()} == {0: "kel", 1: "zot"}


def test_word_scores_match_counts_and_classes_help(spark):
    import math
    from collections import Counter

    texts = sentences(KEL, 30) + sentences(ZOT, 30)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, None), (100, "never seen Kelun")], "doc_id long, text string")
    counts = Counter(w for t in texts for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 60).collect()}
    for doc, text in [*enumerate(texts), (99, ""), (100, "never seen kelun")]:
        words = [*text.split(), None]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert math.isclose(got[doc]["base_score"], want, rel_tol=1e-9)
        assert (got[doc]["n_tokens"], got[doc]["n_known"], got[doc]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up rare words that end alike; half of them stand where "pat" does, half where "qat" does.
    monkeypatch.setattr("adreach.llm.class_lm.COMMON", 900)
    texts = [t for i in range(600) for t in (f"p{i}zz kel moru", f"zot wriz q{i}zz") for _ in range(2)]
    texts += ["pat kel moru", "zot wriz qat"] * 500 + [f"c{i}" for i in range(800) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = count_words(docs).checkpoint()
    kinds = {r["word"]: r["kind"] for r in classify_words(docs, counts, fit_classes(docs, counts)).collect()}
    assert len(kinds) == 2007
    p, q = ({kinds[int(w)] for w in scan([f"{x}at".encode(), *(f"{x}{i}zz".encode() for i in range(600))]).hashes.view("int64")} for x in "pq")
    assert len(p) == len(q) == 1 and p != q
    assert score_texts(docs, F.lit(True)).filter("n_known = n_tokens").count() == len(texts)


def test_the_end_counts_where_many_words_are_commoner(spark, monkeypatch):
    import math

    monkeypatch.setattr("adreach.llm.class_lm.COMMON", 2)
    got = score_texts(spark.createDataFrame([(1, "a a a b b c c")], "doc_id long, text string"), F.lit(True)).first()
    assert (got["n_tokens"], got["n_known"]) == (8, 8)
    assert math.isclose(got["base_score"], sum(n * math.log10((n + 0.1) / (8 + 0.1 * 5)) for n in (3, 2, 2, 1)))


def test_bad_documents_go_and_sites_are_shrunk(spark):
    # Made-up labels: texts with the word "rotten" are bad.
    texts = [f"{t} rotten" if i % 5 == 0 else t for i, t in enumerate(sentences(KEL, 200))]
    rows = [(i, t, "bad" if i % 5 == 0 else "good", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (900, None, None, None)], "doc_id long, text string, source string, odds string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(100)] + [(7, None, None)], "doc_id long, quality int, toxic int")
    got = judge_documents(docs, labels, F.col("source"), F.col("source")).collect()
    assert len(got) == 202
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in got if r["doc_id"] < 200)
    priors = {r["doc_id"]: r["path_prior"] for r in got}
    assert priors[0] < priors[900] < priors[1]
    none = labels.limit(0)
    assert judge_documents(docs, none, F.col("source"), F.col("source")).count() == 202
    assert judge_documents(docs.limit(0), none, F.col("source"), F.col("source")).count() == 0


def test_one_endless_word_leaves_the_classifier_working(spark):
    # Made-up labels: texts with the word "rotten" are bad, and so is an unbroken run of letters.
    texts = [f"{t} rotten" if i % 5 == 0 else t for i, t in enumerate(sentences(KEL, 100))] + ["q" * 100_000, "#" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0 and i < 100), 0) for i in range(102)], "doc_id long, quality int, toxic int")
    got = judge_documents(docs, labels, F.col("source"), F.col("source")).collect()
    assert all(0 <= r["quality"] <= 1 for r in got)
    assert {r["doc_id"] for r in got if r["kept"]} == {i for i in range(100) if i % 5}
