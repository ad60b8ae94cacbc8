"""Decontamination, quality, language, scoring and tokens on small made-up texts."""

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabgraph.llm import bpe, decontaminate, language_id, lm_scoring, quality

DOCS = "doc_id long, text string, lang string, overlap int"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_benchmark_passages_are_found_with_their_place(spark):
    docs = spark.createDataFrame(
        [(1, f"Well, {PASSAGE.upper()}; so.", None, 1), (2, "one two three", None, 1), (3, None, None, 1), (4, "say short item now", None, 1), (4, PASSAGE[:40], None, 1)],
        DOCS,
    )
    items = spark.createDataFrame([("a", PASSAGE), ("b", "Short item"), ("c", None), ("b", "Short item"), ("d", "...")], "item_id string, text string")
    found = decontaminate.find_overlap(docs, items, name="seen")
    assert [(r["doc_id"], r["seen"]["n_words"], r["seen"]["hit"], r["seen"]["items"]) for r in found.collect()] == [
        (1, 14, [1, 13], ["a"]), (2, 3, [], []), (3, 0, [], []), (4, 4, [1, 3], ["b"]), (4, 8, [], []),
    ]
    best = decontaminate.longest_matches(docs, items).collect()
    assert sorted(map(tuple, best)) == [(1, 1, 12, "a", 0), (4, 1, 2, "b", 0)]
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 5
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b"), ("y", "b c"), ("z", "e f")], "item_id string, text string")
    blocks = decontaminate.benchmark_blocks
    monkeypatch.setattr(decontaminate, "benchmark_blocks", lambda b, w: blocks(b, w, 1))
    row = decontaminate.find_overlap(docs, items).first()["overlap"]
    assert (row["hit"], row["items"]) == ([0, 3, 4, 6], ["x", "y", "z"])


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_overlap_equals_a_plain_search(spark, monkeypatch, block_bytes):
    blocks = decontaminate.benchmark_blocks
    monkeypatch.setattr(decontaminate, "benchmark_blocks", lambda b, w: blocks(b, w, block_bytes))
    random.seed(8)
    items = {f"i{n}": random.choices("abcdé", k=random.randrange(0, 12)) for n in range(25)}
    docs = {n: random.choices("abcdéx", k=random.randrange(0, 60)) + random.choice(list(items.values())) * 2 for n in range(60)}
    tables = [spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{key}, text string") for rows, key in ((docs, "doc_id long"), (items, "item_id string"))]
    got = {r["doc_id"]: r["overlap"] for r in decontaminate.find_overlap(*tables, 4).collect()}
    for doc, words in docs.items():
        hit, held = set(), set()
        for item, own in items.items():
            width = min(4, len(own))
            for at in range(len(own) - width + 1 if own else 0):
                for place in range(len(words) - width + 1):
                    if words[place : place + width] == own[at : at + width]:
                        hit |= set(range(place, place + width))
                        held.add(item)
        assert {x for a, b in zip(got[doc]["hit"][::2], got[doc]["hit"][1::2]) for x in range(a, b)} == hit and got[doc]["items"] == sorted(held)
        assert {x for m in got[doc]["matches"] for x in range(m["doc_word"], m["doc_word"] + m["n_words"])} == hit
        for m in got[doc]["matches"]:
            own, place, length = items[m["item_id"]][m["item_word"] :], m["doc_word"], m["n_words"]
            assert own[:length] == words[place : place + length]
            longer = words[place : place + length + 1]
            if block_bytes > 1000 and len(longer) > max(4, length):
                assert not any(v[i : i + length + 1] == longer for v in items.values() for i in range(len(v)))


def test_quality_keeps_prose_and_drops_noise(spark, small_dir):
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = {r["doc_id"] for r in quality.drop_poor(docs).select("doc_id").collect()}
    rows = labels.collect()
    good = [r["doc_id"] in kept for r in rows if r["quality"] == 1]
    poor = [r["doc_id"] in kept for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.95 and np.mean(poor) < 0.3
    odd = spark.createDataFrame([(1, None), (None, " "), (2, "x")], "doc_id long, text string")
    assert [r["quality"] == 0 for r in quality.score_documents(odd).orderBy("doc_id").collect()][:2] == [True, True]
    assert quality.drop_poor(docs.limit(0)).columns == docs.columns


def test_languages_are_told_apart_on_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held = language_id.is_held_out()
    found = language_id.identify(docs.where(held), language_id.train(docs.where(~held)))
    hits = [r["lang"] == r["lang_pred"] for r in found.join(docs, "doc_id").collect()]
    assert np.mean(hits) > 0.95


@pytest.mark.parametrize("languages", [1, 2, 3, 5, 6, 40])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert len(code) == languages and (languages == 1 or len(np.unique(code, axis=0)) == languages)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "some text", "en", 1), (2, None, None, 1), (3, "12 !", "en", 1)], DOCS)
    for teachers in (docs, docs.limit(0)):
        rows = language_id.identify(docs, language_id.train(teachers)).orderBy("doc_id").collect()
        assert [r["lang_pred"] for r in rows][1:] == ["und", "und"]


def test_trie_predictions_add_up_to_one():
    sequences, counts = np.unique(lm_scoring.sequences_of([b"the", b"then", b"a", "été".encode()]), return_counts=True)
    levels = []
    for depth in range(lm_scoring.DEPTH + 1):
        keys, at = np.unique(sequences & (256 ** (depth + 1) - 1), return_inverse=True)
        levels.append(lm_scoring.Level(keys, np.bincount(at, counts), levels[-1] if levels else None))
    trie = lm_scoring.ContextTrie(levels)
    for context in (b"     ", b"  the", b"zzzzz", b"   th"):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.isclose((10 ** trie.logs(after)).sum(), 1)


def test_the_trie_learns_a_word_as_often_as_texts_have_it(monkeypatch):
    monkeypatch.setattr(lm_scoring, "SLICE_WORDS", 2)
    batch = pa.RecordBatch.from_pydict({"part": [7], "words": [["ab", "a", "new", "b"]], "counts": [[5, 3, 0, 2]]})
    (got,) = lm_scoring._list_sequences([batch])
    counts = dict(zip(got["sequence"].to_pylist(), got["n"].to_pylist()))
    (first, second, end), (_, short_end), new = (lm_scoring.sequences_of([w]).tolist() for w in (b"ab", b"a", b"new"))
    assert (counts[first], counts[second], counts[end], counts[short_end]) == (8, 5, 5, 3)
    assert all(counts[s] == 0 for s in new) and set(got["part"].to_pylist()) == {7}


def test_rare_sequences_stay_however_much_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "GROUP_SEQUENCES", 3)
    words = [b"the", b"then", b"tha", b"rare"]
    sequences, counts = np.unique(lm_scoring.sequences_of(words), return_counts=True)
    counts[sequences != lm_scoring.sequences_of([b"rare"])[-1]] *= 10_000_000
    new = np.setdiff1d(lm_scoring.sequences_of([b"thare", b"xe"]), sequences)
    rows = [(int(s), int(n)) for s, n in zip([*sequences, *new], [*counts, *[0] * len(new)])]
    got = {r["sequence"]: r["log"] for r in lm_scoring.sequence_logs(spark.createDataFrame(rows, "sequence long, n long")).collect()}
    learnt = np.append(sequences, lm_scoring.STOP_SEQUENCE), np.append(counts, 1)
    levels = []
    for depth in range(lm_scoring.DEPTH + 1):
        keys, at = np.unique(learnt[0] & (256 ** (depth + 1) - 1), return_inverse=True)
        levels.append(lm_scoring.Level(keys, np.bincount(at, learnt[1]), levels[-1] if levels else None))
    asked = np.array(sorted(got))
    assert set(got) == {*learnt[0].tolist(), *new.tolist()} and np.allclose([got[s] for s in asked.tolist()], lm_scoring.ContextTrie(levels).logs(asked))
    assert np.isclose(got[int(lm_scoring.sequences_of([b"rare"])[-1])], np.log10(1 / 2))


def test_texts_teach_the_model_their_own_words():
    texts, model = [[0, 1, 0, 0, 2, 1], [], [1, 1]], np.array([0.2, 0.1, 1e-9])
    words, ends = lm_scoring.adapted_logs(np.concatenate(texts).astype(np.int32), np.array([6, 0, 2]), np.log10(model)[[0, 1, 0, 0, 2, 1, 1, 1]])
    want, want_ends = [], []
    for text in texts:
        for i, word in enumerate(text):
            kinds = len(set(text[:i]))
            want.append((text[:i].count(word) + kinds * model[word]) / (i + kinds) if i else model[word])
        want_ends.append(len(set(text)) / (len(text) + len(set(text))) if text else 1)
    assert np.allclose(10**words, want) and np.allclose(10**ends, want_ends)


def test_base_scores_equal_a_plain_count(spark):
    random.seed(5)
    texts = [" ".join(random.choices(["a", "B", "b", "é", "long-word", "x" * 300], k=random.randrange(9))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "\t \n", "never\x0bSEEN a\u00a0b", *[f"only here {i}" for i in range(9)]])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, lm_scoring.is_held_out()).collect()}
    tokens = {i: [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + ["<end>"] for i, t in rows}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, own in tokens.items() if not held_out[i] for w in own)
    assert len(got) == len(rows) and 0 < sum(held_out.values()) < len(rows)
    for i, own in tokens.items():
        want = held_out[i], len(own), sum(counts[w] > 0 for w in own), counts.total()
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == want
        assert np.isclose(got[i]["base_score"], sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))
        assert np.isfinite(got[i]["score"])


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "b a A"), (2, None), (3, "zzz"), (3, "zzz"), (None, "a")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, docs["doc_id"].eqNullSafe(3)).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[1]["train_tokens"], got[3]["n_known"]) == (4, 4, 7, 1)
    assert got[3]["score"] < got[2]["score"]
    nothing = lm_scoring.score_texts(docs, F.lit(True)).where("doc_id = 2").first()
    assert nothing["base_score"] == 0 and nothing["train_tokens"] == 0
    assert lm_scoring.score_texts(docs.limit(0), docs["doc_id"] == 3).count() == 0


def test_tokens_equal_those_of_the_tokenizers_library(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)
    library = Tokenizer.from_file(path)
    odd = ["", "ΑΣ ΣΑΣ. aaaaaaaaaa x<|endoftext|>It'll  x\x85y 1234 ½", "日本語 😀😀 é", "bbbbbb ---- ....", "a\x1cb"]
    texts = odd + [r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()]
    with open(path, encoding="utf-8") as file:
        texts.append(" ".join(t.replace("</w>", "") + "s" for t in list(json.load(file)["model"]["vocab"])[::7]))
    ours = bpe.WordBPE(path)
    for ids, theirs in zip(ours.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, np.uint32).tolist() == theirs.ids
        assert ours.decode(ids) == library.decode(theirs.ids, skip_special_tokens=False)
    rows = bpe.token_report(spark.createDataFrame([(1, None), (None, "a")], "doc_id long, text string"), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [1, 0]
