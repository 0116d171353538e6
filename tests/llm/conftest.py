import random

import pytest


@pytest.fixture(scope="session")
def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiourstlnkm") for _ in range(rng.randint(1, 8))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    shared = [" ".join(words(20)) for _ in range(4)]
    texts: list[str | None] = []
    for i in range(60):
        lines = [" ".join(words(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(shared))
        texts.append("\n".join(lines))
    for i in range(0, 30, 3):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [texts[i], " ".join(copy), " ".join(copy[: len(copy) * 9 // 10])]
    texts += [None, "", " ", "\n\n", "one", "One two\tthree", "a " * 3000, "é" * 50, "漢字 " * 30, "x\r\ny\r\n", "### $$$ &&&"]
    texts += [" ".join(["Same", "words", "over"] * 20), shared[0].upper(), f"  {shared[0]}\t", "\x1c \x85 \xa0 zero​width"]
    return texts


@pytest.fixture(scope="session")
def made_up_docs(spark, made_up_texts):
    rows = [(i, t, "x", None) for i, t in enumerate(made_up_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, _input long").repartition(5)
