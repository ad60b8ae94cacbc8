"""Flow layers, throughput and offsets on small hand-made flow graphs."""

from __future__ import annotations

import pytest

from tabgraph.operators import flow as FL

G = ["g"]


def graph(spark, links):
    names = sorted({n for s, t, _ in links for n in (s, t)})
    ids = {n: i for i, n in enumerate(names)}
    nodes = spark.createDataFrame([(0, ids[n], "x", n) for n in names], "g int, node_id int, stage string, name string")
    edges = spark.createDataFrame([(0, "s", ids[s], ids[t], float(v)) for s, t, v in links], "g int, stage string, source_id int, target_id int, value double")
    return ids, nodes, edges


def test_layers_push_sinks_last(spark):
    ids, nodes, links = graph(spark, [("a", "b", 1), ("b", "c", 1), ("a", "d", 2)])
    got = {r["node_id"]: r["layer"] for r in FL.layers(nodes, links, G).collect()}
    assert got == {ids["a"]: 0, ids["b"]: 1, ids["c"]: 2, ids["d"]: 2}


def test_layers_reject_cycles(spark):
    _, nodes, links = graph(spark, [("a", "b", 1), ("b", "a", 1)])
    with pytest.raises(ValueError):
        FL.layers(nodes, links, G).collect()


def test_a_small_cycle_among_many_nodes_is_found_early(spark):
    chain = [(f"n{i}", f"m{i}", 1) for i in range(60)]
    _, nodes, links = graph(spark, [*chain, ("a", "b", 1), ("b", "a", 1)])
    with pytest.raises(ValueError):
        FL.layers(nodes, links, G).collect()


def test_throughput_and_offsets(spark):
    ids, nodes, links = graph(spark, [("a", "b", 3), ("a", "c", 2), ("b", "c", 1), ("a", "c", 2)])
    tp = {r["node_id"]: (r["inflow"], r["outflow"], r["value"]) for r in FL.throughput(nodes, links, G).collect()}
    assert tp[ids["a"]] == (0.0, 7.0, 7.0) and tp[ids["c"]] == (5.0, 0.0, 5.0)
    off = sorted((r["source_id"], r["target_id"], r["source_offset"], r["target_offset"]) for r in FL.link_offsets(links, G).collect())
    assert off == [(0, 1, 0.0, 0.0), (0, 2, 3.0, 0.0), (0, 2, 5.0, 2.0), (1, 2, 0.0, 4.0)]
