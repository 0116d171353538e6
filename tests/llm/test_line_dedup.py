from collections import defaultdict

import pytest

from adreach.llm.line_dedup import dedupe_lines, drop_repeated_lines

WHITE = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(texts):
    holders = defaultdict(set)
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != doc)]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_lines_of_three_documents_stay_in_the_last(made_up_docs, made_up_texts, broadcast_bytes):
    left = drop_repeated_lines(made_up_docs, "left", broadcast_bytes=broadcast_bytes).select("doc_id", "left.*").collect()
    assert {r[0]: tuple(r[1:]) for r in left} == expected(made_up_texts)
    assert any(r["n_dropped"] for r in left)


def test_columns_stay_and_empty_tables_work(made_up_docs):
    assert dedupe_lines(made_up_docs).columns == made_up_docs.columns
    assert dedupe_lines(made_up_docs.limit(0)).count() == 0


def test_rows_without_id_do_not_count(spark):
    line = "a line that is long enough to drop"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line), (2, line)], "doc_id long, text string")
    assert {r["left"]["n_dropped"] for r in drop_repeated_lines(docs, "left").collect()} == {0}
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r["doc_id"] or 0, r["left"]["n_dropped"]) for r in drop_repeated_lines(more, "left").collect()) == [
        (0, 1), (1, 1), (1, 1), (2, 1), (3, 0),
    ]
