import re
from collections import Counter

from pyspark.sql import functions as F

from adreach.llm.quality_rules import STATS, fit_rules, judge, keep_good_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_plain_rules(spark, made_up_docs, made_up_texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    forest = fit_rules(made_up_docs, labels)
    for row in judge(made_up_docs, forest, "rules").select("doc_id", "rules.*").collect():
        want = expected(made_up_texts[row["doc_id"]])
        assert tuple(row[c] for c in STATS) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_outliers_go_and_good_documents_stay(spark):
    plain = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80 + i % 40)), 1) for i in range(600)]
    # Made up for the test: texts that are mostly signs.
    odd = [(1000 + i, " ".join(f"##{'$' * (k % 5)}{(i + k * k) % 997}|" for k in range(90)), 0) for i in range(20)]
    rows = spark.createDataFrame(plain + odd, "doc_id long, text string, quality int")
    kept = keep_good_documents(rows.drop("quality"), rows)
    assert kept.columns == ["doc_id", "text"]
    assert kept.filter("doc_id >= 1000").count() == 0
    assert kept.filter("doc_id < 1000").count() >= 595


def test_empty_tables(spark, made_up_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good_documents(made_up_docs.limit(0), labels).count() == 0
    judged = judge(made_up_docs, fit_rules(made_up_docs, labels), "rules")
    assert judged.filter(F.col("rules.kept") == F.col("rules.base_failed")).count() == 0
