"""Exact and near deduplication against brute force on small made-up texts."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from tabgraph.llm import exact_dedup, simhash
from tabgraph.llm.texts import fresh_name

SCHEMA = "doc_id long, text string, digest string, key int"
ROWS = [
    (5, "a  b\tc", None, 1), (2, "a b c", "x", 2), (9, "A b c", "x", 3), (7, None, None, 4), (3, "", None, 5),
    (4, " ", None, 6), (8, "a b c", "x", 7), (8, "a b c", "x", 7), (11, "ß é\n\n日本", None, 8), (12, "word " * 50_000, None, 9),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates_match_brute_force(docs):
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = sorted((i, hashlib.sha256(t.encode()).hexdigest(), min(g), len(g)) for t, g in groups.items() for i in g)
    got = sorted((r["doc_id"], r["digest"].hex(), r["keep_id"], r["copies"]) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == want


def test_one_row_of_each_text_stays_with_all_columns(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 9, 11, 12]


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 2**63, (5000, 4)).astype(np.uint64)
    table = exact_dedup.PerfectHash.build(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert len(exact_dedup.PerfectHash.build(digests[:0]).slots(digests)) == 5000


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "É é x y z a b c d", "r " * 70_000])
def test_fingerprint_matches_plain_version(text):
    assert simhash.fingerprint(text and text.encode()) % 2**64 == plain_fingerprint(text)


def test_every_close_pair_ends_in_one_component(spark):
    rng = np.random.default_rng(3)
    values = [int(x) for x in rng.integers(-(2**63), 2**63, 60)]
    for value in values[:20]:  # chains of values that differ by up to three bits
        for _ in range(6):
            for bit in rng.choice(63, rng.integers(1, 4), replace=False):
                value ^= 1 << int(bit)
            values.append(value)
    values = sorted(set(values))
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print long"))
    from tabgraph.operators.components import connected_components

    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert {v: got.get(v, v) for v in values} == {v: top(v) for v in values}


def test_near_duplicates_keep_the_smallest_id(spark, docs):
    text = " ".join(f"w{i}" for i in range(400))
    near = spark.createDataFrame([(1, text), (6, text + " end"), (10, "quite another text of its own")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(near).collect()}
    assert found == {1: 1, 6: 1, 10: 10}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    other = " ".join(f"v{i}" for i in range(400))
    odd = [(None, text, 1), (7, text + " end", 2), (7, text, 3), (7, text, 3), (9, text, 4), (None, other, 5), (None, other, 5), (7, "third text", 6)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(odd, "doc_id long, text string, row int")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in kept) == [(0, "v0"), (7, "third"), (7, "w0")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_fresh_name_avoids_taken_columns(docs):
    assert fresh_name(docs, "Digest") == "_Digest"
