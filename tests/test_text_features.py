import math
from collections import Counter

import pytest

from adreach.features.terms import char_ngrams, word_ngrams
from adreach.functions.text import length_bucket, remove_stopwords, sponsor_prefix, text_stats


def each(spark, values, column, schema="t string"):
    rows = spark.createDataFrame([(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)], f"i int, {schema}")
    return [r["out"] for r in rows.select("i", column.alias("out")).orderBy("i").collect()]


def test_stopwords_go_only_as_whole_words_in_equal_case(spark):
    texts = ["the cat of\n the  hat The other", "the of", "", None]
    assert each(spark, texts, remove_stopwords("t", ["the", "of"])) == ["cat hat The other", "", "", ""]


def test_sponsor_becomes_one_token_before_the_text(spark):
    rows = [("hello", "https://pages.example/Vote-4 Us!"), ("hello", None), (None, "a" * 40)]
    want = ["SPONSOR_vote_4_us hello", "SPONSOR_nan hello", f"SPONSOR_{'a' * 30} "]
    assert each(spark, rows, sponsor_prefix("t", "s"), "t string, s string") == want


@pytest.mark.parametrize("words, tag", [(0, "SHORT"), (19, "SHORT"), (20, "MEDIUM"), (79, "MEDIUM"), (80, "LONG")])
def test_length_tag(spark, words, tag):
    text = " ".join(["w"] * words)
    assert each(spark, [text], length_bucket("t")) == [f"ADLEN_{tag} {text}"]


def test_text_statistics(spark):
    stats = text_stats("t")
    got = {name: each(spark, ["Hi! Why? Go!", None], column) for name, column in stats.items()}
    want = {"log_chars": math.log(13), "log_words": math.log(4), "excl": 0.5, "quest": 0.25, "caps": 3 / 13}
    assert {name: values[0] for name, values in got.items()} == pytest.approx(want)
    assert {name: values[1] for name, values in got.items()} == dict.fromkeys(want, 0.0)


def test_word_ngrams_skip_single_characters(spark):
    texts = ["I vote, for x_1 été", "one", "a b", None]
    want = [["vote", "for", "x_1", "été", "vote for", "for x_1", "x_1 été"], ["one"], [], []]
    assert each(spark, texts, word_ngrams("t", 2)) == want
    assert each(spark, ["aa bb cc"], word_ngrams("t", 3)) == [["aa", "bb", "cc", "aa bb", "bb cc", "aa bb cc"]]


def test_char_ngrams_stay_within_padded_words(spark):
    got = each(spark, ["ab  c", "", None], char_ngrams("t"))
    assert Counter(got[0]) == Counter([" ab", "ab ", " ab ", " c "])
    assert got[1:] == [[], []]
    word = " longer "
    want = Counter(word[i : i + n] for n in (3, 4, 5) for i in range(len(word) - n + 1))
    assert Counter(each(spark, ["longer"], char_ngrams("t"))[0]) == want
