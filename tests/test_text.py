"""Tokenising, prefix match and proximity search."""

from __future__ import annotations

from tabgraph.operators import text as X

# Short made-up overviews for the tests.
DOCS = [
    (1, "When x"),
    (2, "whenever it rains"),
    (3, "So when"),
    (4, " When spaced"),
    (5, None),
    (6, "Ñandú WHEN señor"),
]


def test_prefix_match_ascii_case_only(spark):
    df = spark.createDataFrame(DOCS, "id long, text string")
    assert sorted(r["id"] for r in X.prefix_match(df, "text", "when").collect()) == [1, 2]


def test_postings_fold_ascii_keep_non_ascii(spark):
    df = spark.createDataFrame(DOCS, "id long, text string")
    post = {(r["id"], r["pos"]): r["term"] for r in X.build_postings(df, "id", "text").collect()}
    assert post[(6, 0)] == "Ñandú" and post[(6, 1)] == "when" and post[(6, 2)] == "señor"
    assert not any(k[0] == 5 for k in post)


def test_a_search_reads_the_blocks_of_its_words(spark, scratch):
    docs = [(i, f"common common w{i} common") for i in range(300)]
    postings = X.build_postings(spark.createDataFrame(docs, "id long, text string"))
    X.write_index(postings, scratch, 12)
    everything, common, rare = (X.read_index(spark, scratch, t) for t in (None, ["common"], ["w7", "absent"]))
    assert sorted(everything.collect()) == sorted(postings.collect())
    assert common.count() == 900 and [tuple(r) for r in rare.collect()] == [("w7", 7, 2)]
    blocks = spark.read.parquet(f"{scratch}/directory").collect()
    assert sum(r["first"] <= "common" <= r["last"] for r in blocks) > 3
    plan = rare._jdf.queryExecution().executedPlan().toString()
    assert "block" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_larger_index_has_more_blocks_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(X, "BLOCK_ROWS", 50)
    docs = [(i, f"common common w{i} common") for i in range(300)]
    X.write_index(X.build_postings(spark.createDataFrame(docs, "id long, text string")), scratch)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/postings").groupBy("block").count().collect()]
    assert sum(sizes) == 1200 and len(sizes) > 20 and max(sizes) < 150


def test_near_search_gap_boundary(spark):
    seven = " ".join(["w"] * 7)
    eight = " ".join(["w"] * 8)
    docs = [(1, f"love {seven} hate"), (2, f"love {eight} hate"), (3, f"hate {seven} love"), (4, "hate"), (5, "love love")]
    df = spark.createDataFrame(docs, "id long, text string")
    got = sorted(r["id"] for r in X.near_search(X.build_postings(df), "hate", "love", 7).collect())
    assert got == [1, 3]
