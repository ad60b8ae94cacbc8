"""Graph operators on a tiny hand-checked graph, plus laws on the sample edges."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tabgraph.operators import graph as G

# (src, dst, weight); node 3 has no out-edge.
TINY = [(0, 1, 7), (0, 2, 5), (1, 2, 9), (2, 0, 4), (2, 3, 6), (0, 3, 2)]


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(TINY, "src long, dst long, weight int")


def by_node(df, col):
    return {r["node"]: r[col] for r in df.collect()}


def test_min_inbound_weight_true_minimum(spark, tiny):
    assert by_node(G.min_inbound_weight(tiny), "min_weight") == {0: 4, 1: 7, 2: 5, 3: 2}
    zero = spark.createDataFrame([(5, 9, 0), (6, 9, 5), (6, 8, None)], "src long, dst long, weight int")
    assert by_node(G.min_inbound_weight(zero), "min_weight") == {9: 0}


def test_net_inflow_and_balance(tiny):
    assert by_node(G.net_inflow(tiny, 5), "net") == {0: -12, 1: -2, 2: 8, 3: 6}
    assert by_node(G.net_inflow(tiny, 0), "net") == {0: -10, 1: -2, 2: 4, 3: 8}
    assert by_node(G.degree_balance(tiny), "balance") == {0: 2, 1: 0, 2: 0, 3: -2}
    hist = {r["balance"]: r["n_nodes"] for r in G.degree_balance_histogram(tiny).collect()}
    assert hist == {-2: 1, 0: 2, 2: 1}


def test_net_inflow_drops_light_only_nodes(spark):
    e = spark.createDataFrame([(1, 2, 9), (3, 4, 1), (4, 4, 7), (5, 6, None)], "src long, dst long, weight int")
    assert by_node(G.net_inflow(e, 5), "net") == {1: -9, 2: 9, 4: 0}


def test_pagerank_tiny(tiny):
    one = by_node(G.pagerank(tiny, 1), "score")
    assert [round(one[i], 6) for i in range(4)] == [0.14375, 0.108333, 0.320833, 0.214583]
    ten = by_node(G.pagerank(tiny, 10), "score")
    assert [round(ten[i], 6) for i in range(4)] == [0.086711, 0.062152, 0.115203, 0.111364]


def test_pagerank_sums_to_one_without_dead_ends(spark):
    ring = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 2)], "src long, dst long")
    total = G.pagerank(ring, 7).agg(F.sum("score")).first()[0]
    assert total == pytest.approx(1.0)


def test_average_degree(tiny):
    row = G.average_degree(tiny).first()
    assert (row["n_edges"], row["n_nodes"], row["average_degree"]) == (6, 4, 3.0)


def test_path_metrics_directed(tiny):
    m = G.path_metrics(G.hop_distances(tiny)).first()
    assert m["diameter"] == 2 and m["n_pairs"] == 9
    assert m["average_path_length"] == pytest.approx(12 / 9)


def test_hop_distances_from_seed_include_self(spark, tiny):
    d = G.hop_distances(tiny, spark.createDataFrame([(1,), (42,)], "node long"))
    assert {(r["node"], r["hops"]) for r in d.collect()} == {(1, 0), (2, 1), (0, 2), (3, 2)}


def test_ego_network_cap_and_repeats(tiny):
    got = sorted(tuple(r) for r in G.ego_network(tiny, 0, 1).collect())
    assert got == [(0, 1, 7), (0, 1, 7), (1, 2, 9)]


def test_degree_laws_on_sample(spark, small_dir):
    e = spark.read.parquet(f"{small_dir}/edges.parquet")
    d = G.degrees(e).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    n = e.count()
    assert d[0] == n and d[1] == n
    assert G.degree_balance(e).agg(F.sum("balance")).first()[0] == 0
    assert G.net_inflow(e).agg(F.sum("net")).first()[0] == 0
    nodes = G.vertices(e).count()
    assert G.degree_balance_histogram(e).agg(F.sum("n_nodes")).first()[0] == nodes


def _brute_paths(edges):
    adj = {}
    nodes = set()
    for s, d in edges:
        nodes |= {s, d}
        if s != d:
            adj.setdefault(s, set()).add(d)
    dists = []
    for s in nodes:
        seen, frontier, level = {s}, [s], 0
        while frontier:
            level += 1
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in seen:
                        seen.add(v)
                        nxt.append(v)
                        dists.append(level)
            frontier = nxt
    return max(dists, default=0), len(dists), (sum(dists) / len(dists) if dists else None)


def test_all_pairs_matches_brute_force(spark, small_dir):
    e = spark.read.parquet(f"{small_dir}/edges.parquet").select("src", "dst")
    want = _brute_paths([tuple(r) for r in e.collect()])
    got = G.path_metrics(G.hop_distances(e)).first()
    assert (got["diameter"], got["n_pairs"]) == want[:2]
    assert got["average_path_length"] == pytest.approx(want[2])


def test_undirected_paths_match_brute_force(spark, small_dir):
    e = spark.read.parquet(f"{small_dir}/edges.parquet").select("src", "dst")
    rows = [tuple(r) for r in e.collect()]
    want = _brute_paths(rows + [(d, s) for s, d in rows])
    got = G.path_metrics(G.hop_distances(G.undirected(e))).first()
    assert (got["diameter"], got["n_pairs"]) == want[:2]
    assert got["average_path_length"] == pytest.approx(want[2])


def _brute_pagerank(edges, rounds, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    r = {v: 1 / len(nodes) for v in nodes}
    history = [r]
    for _ in range(rounds):
        nxt = {v: (1 - d) / len(nodes) for v in nodes}
        for s, t in edges:
            nxt[t] += d * r[s] / out[s]
        r = nxt
        history.append(r)
    return history


def test_pagerank_deltas_match_brute_force(tiny):
    history = _brute_pagerank([(s, t) for s, t, _ in TINY], 6)
    got = {r["round"]: (r["total_change"], r["max_change"]) for r in G.pagerank_deltas(tiny, 6).collect()}
    assert sorted(got) == list(range(1, 7))
    for k in range(1, 7):
        moves = [abs(history[k][v] - history[k - 1][v]) for v in history[k]]
        assert got[k][0] == pytest.approx(sum(moves)) and got[k][1] == pytest.approx(max(moves))


@pytest.mark.parametrize("both_ways", [False, True])
def test_bit_parallel_all_pairs_matches_brute_force(spark, small_dir, both_ways):
    e = spark.read.parquet(f"{small_dir}/edges.parquet").select("src", "dst")
    rows = [tuple(r) for r in e.collect()]
    if both_ways:
        e, rows = G.undirected(e), rows + [(d, s) for s, d in rows]
    want = _brute_paths(rows)
    got = G.all_pairs_path_metrics(e).first()
    assert (got["diameter"], got["n_pairs"]) == want[:2]
    assert got["average_path_length"] == pytest.approx(want[2])


def test_bit_parallel_all_pairs_crosses_word_boundaries(spark):
    # A made-up chain of 150 nodes spans three 64-bit source blocks; a self-loop and a repeat are ignored.
    chain = [(i, i + 1) for i in range(149)] + [(5, 5), (0, 1)]
    got = G.all_pairs_path_metrics(spark.createDataFrame(chain, "src long, dst long")).first()
    want = _brute_paths(chain)
    assert (got["diameter"], got["n_pairs"]) == want[:2] == (149, 150 * 149 // 2)
    assert got["average_path_length"] == pytest.approx(want[2])


def test_bit_parallel_all_pairs_without_pairs(spark):
    got = G.all_pairs_path_metrics(spark.createDataFrame([(1, 1)], "src long, dst long")).first()
    assert (got["diameter"], got["average_path_length"], got["n_pairs"]) == (0, None, 0)


def test_clustering_of_small_graphs(spark):
    # a triangle 1-2-3, node 4 hanging on it, hub 9 linked to all, a self-loop on 5 and repeated rows
    rows = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 5), (1, 2)] + [(9, i) for i in (1, 2, 3, 4)]
    for flip in (False, True):
        edges = spark.createDataFrame([(b, a) if flip else (a, b) for a, b in rows], "src long, dst long")
        got = {r["node"]: tuple(r)[1:] for r in G.clustering(edges, most_hubs=1).collect()}
        assert got == {1: (3, 3, 1.0), 2: (3, 3, 1.0), 3: (4, 4, 4 / 6), 4: (2, 1, 1.0), 5: (0, 0, 0.0), 9: (4, 4, 4 / 6)}
    assert G.clustering(edges.limit(0)).count() == 0


def test_links_of_a_hub_in_several_groups_change_nothing(tiny):
    one, many = (G.pagerank_rounds(tiny, [3], links_per_group=n)[3] for n in (100_000, 1))
    assert by_node(one, "score") == pytest.approx(by_node(many, "score"))
    assert sorted(map(tuple, G.hop_distances(tiny).collect())) == sorted(map(tuple, G.hop_distances(tiny, links_per_group=1).collect()))


def test_pagerank_of_given_nodes_and_of_no_edges(spark, tiny):
    nodes = spark.createDataFrame([(0,), (1,), (8,)], "node long")
    got = by_node(G.pagerank(tiny, 1, nodes=nodes), "score")
    assert got == pytest.approx({0: 0.05, 1: 0.05 + 0.85 / 9, 8: 0.05})
    assert G.pagerank_settled(tiny.limit(0), 1e-6).count() == G.pagerank_deltas(tiny.limit(0), 2).count() == 0


def plain_suggestions(rows, k):
    follows = {}
    for a, b in rows:
        if a != b:
            follows.setdefault(a, set()).add(b)
    out = []
    for a, own in follows.items():
        counts = Counter(c for b in own for c in follows.get(b, ()) if c != a and c not in own)
        out += [(a, c, n, rank) for rank, (c, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return sorted(out)
