import random
import re

import pytest

from adreach.llm.license_scan import NOTICES, PHRASES, find_notices, license_scan_job

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def blocks(text, notice, percent):
    """Starts of all blocks of ``notice``'s length that hold enough of its words, and their shares."""
    words, own = words_of(text), words_of(notice)
    different = set(own)
    out = {}
    for start in range(max(1, len(words) - len(own) + 1)):
        common = len(different & set(words[start : start + len(own)]))
        if words and 100 * common >= percent * len(different):
            out[start] = common / len(different)
    return out


@pytest.fixture(scope="module")
def texts(made_up_texts):
    """Texts made up for the test: whole, damaged and repeated notices between other words."""
    rng = random.Random(3)
    out = list(made_up_texts)
    for notice in [*NOTICES, *PHRASES]:
        for damage in range(4):
            words = notice.split()
            for _ in range(damage):
                words[rng.randrange(len(words))] = rng.choice(["other", "the", ""])
            around = [" ".join(rng.choices(["the", "license", "under", "by", "cc", "is", "x"], k=rng.randint(0, 30))) for _ in range(3)]
            out += [" ".join(words), f"{around[0]} {' '.join(words)}, {around[1]} {notice.upper()}. {around[2]}"]
    return [*out, "cc by cc by", "CC-BY", "all rights\nreserved", "word " * 50_000 + "all rights reserved"]


def test_phrases_and_blocks_match_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(3)
    got = {r["doc_id"]: r["_n"] for r in find_notices(docs, "_n").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        assert got[i]["n_words"] == len(words)
        expected = sorted(
            (label, s) for phrase, label in PHRASES.items() for s in range(len(words)) if words[s : s + len(phrase.split())] == phrase.split()
        )
        assert sorted((f["label"], f["first_word"]) for f in got[i]["found"] if f["phrase"]) == expected
        if len(words) > 10_000:
            continue
        shares = {}
        for notice, label in NOTICES.items():
            for share in blocks(text, notice, 90).values():
                shares[label] = max(share, shares.get(label, 0))
        found = {}
        for f in got[i]["found"]:
            if not f["phrase"]:
                found[f["label"]] = max(f["share"], found.get(f["label"], 0))
        assert found == pytest.approx(shares)


def test_overlapping_blocks_are_one_notice(spark):
    text = "so released under the mit license it is and released under the mit license again"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_notices(docs, "n").first()["n"]["found"]
    assert [(f["label"], f["first_word"], f["last_word"]) for f in found] == [("mit", 1, 5), ("mit", 9, 13)]


def test_report_of_stored_documents(spark, scratch):
    rows = [(1, "All rights reserved. CC BY"), (2, None), (3, "Released under the MIT License."), (1, "All rights reserved. CC BY")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in license_scan_job(spark, scratch).collect())
    assert got == [
        (1, 5, 2, 0, 3, "cc-by,reserved", "cc-by,reserved", 1.0), (1, 5, 2, 0, 3, "cc-by,reserved", "cc-by,reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0), (3, 5, 0, None, None, "", "mit", 1.0),
    ]
    assert find_notices(spark.createDataFrame([], "doc_id long, text string"), "n").count() == 0
