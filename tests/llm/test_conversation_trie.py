"""The trie of conversations against one built turn by turn, on small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabgraph.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, path string, up int"


def plain_trie(rows, turnless=()):
    said = defaultdict(list, {c: [] for c in turnless})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in said.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    below = defaultdict(list)
    for path in members:
        if path:
            below[path[:-1]].append(path)

    def totals(path):
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        inner = [totals(p) for p in below[path]]
        return max(1, sum(x[0] for x in inner)), saved + sum(x[1] for x in inner)

    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(below[p]), *totals(p), hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def found(df):
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("limit", [50_000, 25, 1])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, limit):
    monkeypatch.setattr(trie, "CONTAINER_TURNS", limit)
    monkeypatch.setattr(trie, "CHUNK_IDS", 7)
    random.seed(limit)
    rows = [(c, t, random.choice(["user", "assistant"]), random.choice("aé") * random.randrange(1, 3), None, 1) for c in range(120) for t in range(random.randrange(1, 6))]
    rows += [(c, t, "system", f"long {t}", "x", 2) for c in range(200, 203) for t in range(30)] + [(202, 30, "user", "more", None, 0)]  # long shared beginning
    rows += [(c, 0, "user", "copy", None, 0) for c in range(300, 340)]
    rows += [(400, None, None, None, None, None), (400, 1, "user", "b", None, 0), (400, 1, "user", "b", None, 0), (400, 1, "user", "a", None, 0), (None, 1, "user", "lost", None, 0)]
    ids = spark.createDataFrame([(5,), (500,), (501,), (None,)], "conv_id long")
    got = found(trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids))
    assert got == plain_trie(rows, [5, 500, 501])


def test_no_conversations_give_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
