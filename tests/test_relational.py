"""Relational operators: shares, ratios, pair shortcuts, numbering and running sums."""

from __future__ import annotations

import itertools
import random

import pytest

from pyspark.sql import functions as F

from tabgraph.operators import relational as R


def test_share_where_integer_percent(spark):
    rows = [("a", 40), ("a", 10), ("a", 35)] + [("b", 31)] + [("b", 0)] * 199 + [("c", 1)] * 4
    df = spark.createDataFrame(rows, "k string, d int")
    out = {r["k"]: (r["pct"], r["n_match"]) for r in R.share_where(df, "k", F.col("d") > 30).collect()}
    assert out["a"] == (66, 2) and out["b"] == (0, 1) and out["c"][1] == 0


def test_ratio_of_sums_filters_rows(spark):
    df = spark.createDataFrame([("x", 200.0, 10.0), ("x", 900.0, 30.0), ("x", 199.0, 10.0), ("y", None, 50.0)], "k string, n double, d double")
    assert [tuple(r) for r in R.ratio_of_sums(df, "k", "n", "d").collect()] == [("x", 27.5)]


def test_pair_count_and_farthest_match_brute_force(spark):
    rnd = random.Random(7)
    names = [f"n{rnd.randint(0, 30)}" for _ in range(120)] + [None, None]
    rows = [(nm, rnd.choice([None, round(rnd.uniform(-60, 60), 1)])) for nm in names]
    df = spark.createDataFrame(rows, "name string, lat double")
    pairs = [(a, b) for a, b in itertools.product(rows, rows) if a[0] is not None and b[0] is not None and a[0] < b[0]]
    assert R.pair_count(df, "name").first()[0] == len(pairs)
    scored = sorted(
        ((-(a[1] - b[1]) ** 2, a[0], b[0]) for a, b in pairs if a[1] is not None and b[1] is not None)
    )[:10]
    got = [(-r["distance"], r["name_a"], r["name_b"]) for r in R.farthest_pairs(df, "name", "lat", 10).collect()]
    assert [round(x[0], 6) for x in got] == [round(x[0], 6) for x in scored]
    assert [x[1:] for x in got] == [x[1:] for x in scored]


def test_ordered_positions_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "v")
    out = R.ordered_positions(df, [F.col("v").desc()], "pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(len(out)))
    assert all((r["v"], r["pos"]) == (4998 - 7 * ((4998 - r["v"]) // 7), (4998 - r["v"]) // 7) for r in out)


@pytest.mark.parametrize("block", [10_000, 7])
def test_running_sums_match_cumulative(spark, block):
    rnd = random.Random(3)
    rows = [(k, v, rnd.randint(0, 5)) for k in range(3) for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k int, v long, c int")
    got = {(r["k"], r["v"]): r["c_cum"] for r in R.running_sums(df, ["k"], "v", ["c"], 1000, block=block).collect()}
    for k in range(3):
        acc = 0
        for _, v, c in sorted(r for r in rows if r[0] == k):
            acc += c
            assert got[(k, v)] == acc


def test_newest_per_key_prefers_latest_then_larger(spark):
    rows = [(1, 10, 5), (1, 12, None), (1, 12, 3), (2, 9, None)]
    df = spark.createDataFrame(rows, "id long, at int, d int")
    out = {r["id"]: (r["at"], r["d"]) for r in R.newest_per_key(df, "id", ["at", "d"]).collect()}
    assert out == {1: (12, 3), 2: (9, None)}


def test_top_n_per_group_and_nest(spark):
    kids = spark.createDataFrame([(1, 5, 30.0), (1, 6, None), (1, 4, 30.0), (2, 9, 10.0)], "p int, id int, age double")
    top = R.top_n_per_group(kids.where("age is not null"), ["p"], [F.col("age"), F.col("id")], 1).collect()
    assert sorted((r["p"], r["id"]) for r in top) == [(1, 4), (2, 9)]
    parents = kids.sparkSession.createDataFrame([(1,), (2,), (3,)], "p int")
    nested = {r["p"]: [c["id"] for c in r["kids"]] for r in R.nest_join(parents, kids, "p", ["id", "age"], ["age", "id"], "kids").collect()}
    assert nested == {1: [6, 4, 5], 2: [9], 3: []}
