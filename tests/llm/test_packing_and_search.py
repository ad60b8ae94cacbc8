"""Packing, hard negatives and conversation tries against plain calculations on small made-up rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabgraph.llm import hard_negatives, packing

VECTORS = "vec_id long, embedding array<float>, label int, leaf string"


def plain_negatives(rows, anchor, positives=5, negatives=3, low=50, high=95, scale=256):
    least = {}
    for i, vec, label, _ in rows:
        if label is not None and vec is not None and all(x is not None and np.isfinite(x) for x in vec):
            least[i] = min(least.get(i, (label, vec)), (label, vec))
    rows = {i: (label, [int(np.floor(scale * float(np.float32(x)))) for x in vec]) for i, (label, vec) in least.items()}
    out = set()
    for a in filter(anchor, rows):
        own, vec = rows[a]
        score = {i: sum(x * y for x, y in zip(vec, v)) for i, (_, v) in rows.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == own][:positives]:
            fits = [i for i in order if rows[i][0] != own and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (40, 7)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "CHUNK", blocks[1])
    monkeypatch.setattr(hard_negatives, "SAMPLE", 150)
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=5) * 0.3], int(rng.integers(3)), "x") for i in range(600)]
    rows += [(i, [0.5, 0.5, 0.0, 0.25, 0.0], i % 3, None) for i in range(600, 900)]  # copies
    rows += [(900, None, 1, ""), (901, [1.0, None, 0.0, 0.0, 0.0], 1, ""), (902, [float("nan")] * 5, 1, ""), (903, [1.0] * 5, None, ""), (950, [1.0, 2.0], 1, ""), (1000, [], 0, "")]
    rows += [(0, [9.0] * 5, 2, "again"), rows[50], (-50, [-1.0] * 5, 1, "")]
    anchor = F.col("vec_id") % 50 == 0
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), anchor).collect()
    want = plain_negatives(rows, lambda i: i % 50 == 0)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_search_tree_leaves_out_far_leaves():
    rng = np.random.default_rng(1)
    rows = np.repeat(np.eye(8) * 100, 60, axis=0) + rng.normal(size=(480, 8))
    tree = hard_negatives.SplitTree(np.arange(480), np.zeros(480), rows, np.sqrt((rows**2).sum(1).max()))
    leaf, passed = tree.route(rows)
    for node, away, nearest in passed:
        for k in np.unique(nearest):
            tree.low[node][:, k], tree.high[node][:, k] = away[nearest == k].min(0), away[nearest == k].max(0)
    scores = rows[:5] @ rows.T
    seen = tree.reached(rows[:5], np.full(5, 5000.0), np.full(5, 1e9))
    assert all(seen[i, leaf[j]] for i, j in np.argwhere(scores >= 5000))
    assert seen.sum() < seen.size / 2


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 50 == 0).count() == 0


def one_by_one(counts, capacity) -> int:
    """How many sequences it takes to put each piece, longest first, where it leaves the least room."""
    rooms = []
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def test_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(2)
    for _ in range(60):
        capacity = int(rng.integers(3, 60))
        counts = np.append(0, rng.integers(0, rng.integers(1, 40), capacity)) * (rng.random(capacity + 1) < rng.random())
        runs, placed = packing.plan_sequences(counts, capacity), defaultdict(list)
        ends = {(n, r): e for (n, r), e in zip([(x[0], x[1]) for x in runs], [*(y[1] if y[0] == x[0] else counts[x[0]] for x, y in zip(runs, runs[1:])), *(counts[x[0]] for x in runs[-1:])])}
        for length, rank, first, each, place in runs:
            for r in range(ends[length, rank] - rank):
                placed[first + r // each].append((place + r % each * length, length))
        assert sum(map(len, placed.values())) == counts.sum()
        for own in placed.values():
            own.sort()
            assert [p for p, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
            assert sum(n for _, n in own) <= capacity
        assert len(placed) <= one_by_one(counts, capacity)


def test_packed_pieces_hold_the_tokens_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    random.seed(3)
    odd = [None, "", " ", "\x85\xa0  ᠎ x", "it's I'LL <|endoftext|> <|endoftext", "é́ é ß Σς 漢字 👩‍👩‍👧", "a" * 30_000, "\r\n\n  \t x  y", "x\x00y ½ ٣"]
    texts = odd + ["".join(random.choices("ab cd\n'ſé1", k=random.randrange(4000))) for _ in range(60)] + ["same text"] * 40
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, length string, offset int")
    rows = packing.pack(packing.token_pieces(docs.repartition(5), path, 300), 300).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(whole[i])
        ids = [x for p in pieces for x in p[3]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(p[2] == len(p[3]) == 300 for p in pieces[1:]) and pieces[0][1] == 0
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 300
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0
