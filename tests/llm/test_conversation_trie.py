import hashlib
import random
from collections import defaultdict

import pytest

from adreach.llm.conversation_trie import prefix_nodes


def expected(conversations):
    """All beginnings by plain search; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        out.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode().split()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed, convs, texts, longest):
    """Conversations made up for the test, which share many beginnings."""
    rng = random.Random(seed)
    out = {}
    for c in range(convs):
        start = out[rng.randrange(c)] if c and rng.random() < 0.8 else []
        turns = start[: rng.randint(0, len(start))] + [(rng.choice("ab"), rng.choice(texts)) for _ in range(rng.randint(0, longest))]
        out[c * 7 - 50] = out[c] = turns
    return out


@pytest.mark.parametrize("seed, convs, longest, shard_paths", [(1, 120, 3, 20_000), (2, 90, 4, 2), (3, 12, 2, 1)])
def test_nodes_match_a_plain_search(spark, seed, convs, longest, shard_paths):
    found = made_up(seed, convs, ["", "one", "two words", " a\tb\nc ", "é\xa0x"], longest)
    rows = [(c, i, role, text, 5) for c, turns in found.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    assert sorted((tuple(r) for r in prefix_nodes(turns, ids, shard_paths).collect()), key=str) == expected(found)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "a", None), (2, 5, "", "x"), (2, 6, "a", ""), (None, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    got = prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    plain = {1: [("", "x"), ("a", "")], 2: [("", "x"), ("a", "")], 3: [("a", "x"), ("a", "x")]}
    assert sorted((tuple(r) for r in got), key=str) == expected(plain)


def test_long_conversation_and_empty_table(spark):
    rows = [(c, i, "user", f"turn {i}" if c or i < 2000 else "other") for c in (0, 1) for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["depth"]): r for r in prefix_nodes(turns).collect()}
    assert len(got) == 4001
    assert got[0, 0]["n_leaves"] == 2 and got[0, 0]["saved_tokens"] == 4000 and got[0, 2000]["n_children"] == 2
    assert prefix_nodes(turns.limit(0)).count() == 0
