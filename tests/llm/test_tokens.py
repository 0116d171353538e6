import pytest
from tokenizers import Tokenizer

from adreach.llm.encoding import decode_ids, encode_texts, tokenizer_file
from adreach.llm.token_counts import PrefixCounts, count_tokens

ODD = ["don't 're 'll 'v", "a  b\n\n c \t", "x<|endoftext|> y", "aaaaaaaaa", "1234 ²½ _ \x1c!", "é　漢字 😀", "word," * 50]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_and_decoded_texts_match_the_tokenizer_library(spark, library, made_up_texts):
    texts = made_up_texts + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = decode_ids(encode_texts(docs, tokenizer_file(), "ids"), "ids", tokenizer_file(), "back").collect()
    for row in coded:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["back"] == library.decode(want, skip_special_tokens=False) == (texts[row["doc_id"]] or "")


def test_every_prefix_count_matches_an_encoding_of_the_prefix(library, made_up_texts):
    with open(tokenizer_file(), encoding="utf-8") as file:
        counts = PrefixCounts(file.read())
    for text in [t[:120] for t in made_up_texts if t] + [t for t in ODD if "<|" not in t]:
        sizes = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        for limit in (0, 2, 5, 20, 10_000):
            fit = next((i - 1 for i, n in enumerate(sizes) if n > limit), len(text)) if sizes[-1] > limit else len(text)
            assert counts.count([text], limit) == [(sizes[-1], fit)]


def test_counts_of_a_table(spark, library, made_up_docs, made_up_texts):
    for row in count_tokens(made_up_docs, tokenizer_file(), "t").select("doc_id", "t.*").collect():
        text = made_up_texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert count_tokens(made_up_docs.limit(0), tokenizer_file(), "t").count() == 0
