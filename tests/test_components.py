"""Connected components, groups of nodes and settled PageRank."""

from pyspark.sql import functions as F

from tabgraph.operators.components import _with_lowest, connected_components
from tabgraph.operators.graph import pagerank, pagerank_rounds, pagerank_settled


def test_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1, 7)] + [(50, 50), (61, 60), (60, 61)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 8)} | {60: 60, 61: 60}


def test_the_links_of_a_hub_are_spread_over_tasks(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(n) for n in names]
    try:
        spark.conf.set(names[0], "-1"), spark.conf.set(names[1], "false")
        found = _with_lowest(spark.createDataFrame([(900, i) for i in range(5, 300)], "u long, v long"))
        rows = found.select("u", "v", "low", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(rows) == 295 and {r["low"] for r in rows} == {5} and len({r["task"] for r in rows}) > 1


def test_settled_scores_hardly_move(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 4, 1), (1, 2, 1)], "src long, dst long, weight int")
    rows = {r["node"]: r for r in pagerank_settled(edges, 1e-6).collect()}
    rounds = rows[1]["rounds"]
    again = {r["node"]: r["score"] for r in pagerank(edges, rounds + 1).collect()}
    assert 1 < rounds <= 90 and sum(abs(again[n] - rows[n]["score"]) for n in again) < 1e-6


def test_a_hub_split_into_groups_keeps_all_scores(spark):
    edges = [(0, i) for i in range(1, 200)] + [(i, (i * 7) % 200) for i in range(1, 200)]
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src long, dst long, weight int")
    whole, split = ({r["node"]: r["score"] for r in pagerank_rounds(df, [6], links_per_group=n)[6].collect()} for n in (10**6, 10))
    assert whole.keys() == split.keys() and all(abs(whole[n] - split[n]) < 1e-12 for n in whole)
