"""Graph report jobs over the ``edges`` table (``src bigint, dst bigint, weight int``).

Functions named after a report take ``(spark, data_dir)`` and read
``<data_dir>/edges.parquet``.  Functions ending in ``_job`` take file paths
instead: they read delimited or packed edge files and write their result as
text, which is how these reports are produced from raw exports.

The ``*_SQL`` constants state each result in plain SQL over a view named
``edges``; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabgraph.functions.scalars import classify_bands
from tabgraph.operators import graph as G
from tabgraph.operators import follows
from tabgraph.operators.communities import communities
from tabgraph.operators.components import connected_components
from tabgraph.operators.relational import ordered_positions
from tabgraph.session import cut_lineage, read_table, scratch_path
from tabgraph.sources.delimited import read_crawled_edges, read_edges, read_glob, write_delimited
from tabgraph.sources.packed import read_packed

# Hub ids used as breadth-first seeds by the hop-distance reports.
HUB_SEEDS = list(range(1, 21))
# Root account and per-step cap of the ego-network crawl.
EGO_ROOT = 7
EGO_CAP = 20


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edges").select("src", "dst", "weight")


# --- one-pass per-node reports ------------------------------------------------------------------

GRAPH_VERTICES_SQL = """
SELECT src AS node FROM edges UNION SELECT dst FROM edges
"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex list implied by the edge list."""
    return G.vertices(_edges(spark, data_dir))


NODE_DEGREES_SQL = """
WITH o AS (SELECT src AS node, count(*) AS out_degree FROM edges GROUP BY src),
     i AS (SELECT dst AS node, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node,
       coalesce(in_degree, 0)::BIGINT AS in_degree,
       coalesce(out_degree, 0)::BIGINT AS out_degree,
       (coalesce(in_degree, 0) + coalesce(out_degree, 0))::BIGINT AS degree
FROM o FULL OUTER JOIN i ON o.node = i.node
"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree, out-degree and total degree of every node."""
    return G.degrees(_edges(spark, data_dir)).select("node", "in_degree", "out_degree", "degree")


MIN_INBOUND_WEIGHT_SQL = """
SELECT dst AS node, min(weight) AS min_weight FROM edges WHERE weight IS NOT NULL GROUP BY dst
"""


def min_inbound_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest known incoming weight per node (0 wins when present)."""
    return G.min_inbound_weight(_edges(spark, data_dir))


NET_INFLOW_SQL = """
WITH heavy AS (SELECT * FROM edges WHERE weight >= 5),
     i AS (SELECT dst AS node, sum(weight) AS w FROM heavy GROUP BY dst),
     o AS (SELECT src AS node, sum(weight) AS w FROM heavy GROUP BY src)
SELECT coalesce(i.node, o.node) AS node, (coalesce(i.w, 0) - coalesce(o.w, 0))::BIGINT AS net
FROM i FULL OUTER JOIN o ON i.node = o.node
"""


def net_inflow(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """Weight in minus weight out per node over edges with weight >= ``min_weight``."""
    return G.net_inflow(_edges(spark, data_dir), min_weight)


DEGREE_BALANCE_SQL = """
WITH o AS (SELECT src AS node, count(*) AS c FROM edges GROUP BY src),
     i AS (SELECT dst AS node, count(*) AS c FROM edges GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, (coalesce(o.c, 0) - coalesce(i.c, 0))::BIGINT AS balance
FROM o FULL OUTER JOIN i ON o.node = i.node
"""


def degree_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree minus in-degree per node."""
    return G.degree_balance(_edges(spark, data_dir))


DEGREE_BALANCE_HISTOGRAM_SQL = f"""
SELECT balance, count(*)::BIGINT AS n_nodes FROM ({DEGREE_BALANCE_SQL}) GROUP BY balance
"""


def degree_balance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of nodes per degree-balance value."""
    return G.degree_balance_histogram(_edges(spark, data_dir))


AVERAGE_DEGREE_SQL = f"""
SELECT (SELECT count(*) FROM edges)::BIGINT AS n_edges,
       (SELECT count(*) FROM ({GRAPH_VERTICES_SQL}))::BIGINT AS n_nodes,
       2.0 * (SELECT count(*) FROM edges) / (SELECT count(*) FROM ({GRAPH_VERTICES_SQL})) AS average_degree
"""


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total degree, twice the edges over the nodes."""
    return G.average_degree(_edges(spark, data_dir))


EDGE_WEIGHT_BANDS_SQL = """
SELECT src, dst, weight,
       CASE WHEN weight IS NULL THEN NULL WHEN weight < 3 THEN 'low'
            WHEN weight <= 4 THEN 'mid' ELSE 'high' END AS band
FROM edges
"""


def edge_weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge labelled low, mid or high by weight (3 and 4 are both mid)."""
    e = _edges(spark, data_dir)
    return e.select("src", "dst", "weight", classify_bands("weight", 3, 4).alias("band"))


NODE_PROMINENCE_SQL = f"""
SELECT node, degree, 2 + 2 * ln(degree) AS radius, out_degree > 2 AS labelled
FROM ({NODE_DEGREES_SQL})
"""


def node_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display radius from the log of the degree and a flag for nodes worth labelling."""
    return G.node_prominence(_edges(spark, data_dir))


NODE_DENSE_IDS_SQL = f"""
SELECT node, (row_number() OVER (ORDER BY node) - 1)::BIGINT AS dense_id FROM ({GRAPH_VERTICES_SQL})
"""


def node_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes numbered 0..N-1 in ascending id order, for id-indexed algorithms."""
    v = G.vertices(_edges(spark, data_dir))
    return ordered_positions(v, [F.col("node").asc()], name="dense_id").select("node", "dense_id")


# --- PageRank -----------------------------------------------------------------------------------


def _pagerank_ctes(rounds: int) -> list[str]:
    """Unrolled PageRank over the ``edges`` view as CTEs ``r0 .. r<rounds>``, dead-end rank lost."""
    ctes = [
        f"v AS ({GRAPH_VERTICES_SQL})",
        "n AS (SELECT count(*)::DOUBLE AS n FROM v)",
        "od AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src)",
        "r0 AS MATERIALIZED (SELECT node, 1.0 / (SELECT n FROM n) AS score FROM v)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT v.node, 0.15 / (SELECT n FROM n) + 0.85 * coalesce(c.s, 0) AS score "
            f"FROM v LEFT JOIN (SELECT e.dst AS node, sum(r.score / od.d) AS s FROM edges e "
            f"JOIN r{i - 1} r ON r.node = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.node = v.node)"
        )
    return ctes


def _pagerank_sql(rounds: int) -> str:
    """Unrolled PageRank over the ``edges`` view, dead-end rank lost."""
    return "WITH " + ",\n".join(_pagerank_ctes(rounds)) + f"\nSELECT node, score FROM r{rounds}"


PAGERANK_SCORES_SQL = _pagerank_sql(10)


def pagerank_scores(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """PageRank after ten rounds, damping 0.85, rank of dead-end nodes lost."""
    return G.pagerank(_edges(spark, data_dir), iterations=rounds)


def _pagerank_round_deltas_sql(rounds: int) -> str:
    moves = "\nUNION ALL\n".join(
        f"SELECT {i}::INT AS round, sum(abs(b.score - a.score)) AS total_change, max(abs(b.score - a.score)) AS max_change "
        f"FROM r{i - 1} a JOIN r{i} b USING (node)"
        for i in range(1, rounds + 1)
    )
    return "WITH " + ",\n".join(_pagerank_ctes(rounds)) + "\n" + moves


PAGERANK_ROUND_DELTAS_SQL = _pagerank_round_deltas_sql(50)


def pagerank_round_deltas(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Total and largest score change in each of 50 PageRank rounds, to pick a round count from data."""
    return G.pagerank_deltas(_edges(spark, data_dir), rounds=rounds)


PAGERANK_TOP_NODES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT {r}::INT AS rounds, (row_number() OVER (ORDER BY score DESC, node))::INT AS position, "
    f"node, score FROM ({_pagerank_sql(r)})) WHERE position <= 10"
    for r in (10, 25, 50)
)


def pagerank_top_ranking(edges: DataFrame, rounds=(10, 25, 50), k: int = 10) -> DataFrame:
    """The ``k`` best nodes after each round count, from one PageRank run."""
    snaps = G.pagerank_rounds(edges, rounds)
    parts = [
        G.top_ranked(snaps[r], k).select(F.lit(r).cast("int").alias("rounds"), F.col("position").cast("int"), "node", "score")
        for r in sorted(snaps)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pagerank_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-scoring nodes after 10, 25 and 50 rounds."""
    return pagerank_top_ranking(_edges(spark, data_dir))


def pagerank_top_nodes_job(spark: SparkSession, edge_files: str, out_dir: str, packed: bool = False) -> DataFrame:
    """Rank nodes from edge files and write one tab-separated list per round count.

    ``edge_files`` holds tab-separated ``src dst weight`` lines, or 16-byte
    packed ``src dst`` records when ``packed`` is set.  Each list is written to
    ``<out_dir>/rounds=<r>`` as ``position node score`` lines.
    """
    edges = read_packed(spark, edge_files) if packed else read_edges(spark, edge_files)
    ranked = pagerank_top_ranking(edges.select("src", "dst"))
    for r in (10, 25, 50):
        write_delimited(
            ranked.where(F.col("rounds") == r).select("position", "node", "score").coalesce(1),
            f"{out_dir}/rounds={r}",
        )
    return ranked


NODE_INFLUENCE_REPORT_SQL = f"""
WITH d AS ({NODE_DEGREES_SQL}), n AS ({NET_INFLOW_SQL}), p AS ({PAGERANK_SCORES_SQL})
SELECT d.node, d.in_degree, d.out_degree, n.net, p.score,
       (row_number() OVER (ORDER BY p.score DESC, d.node))::BIGINT AS rank_position
FROM d LEFT JOIN n ON n.node = d.node JOIN p ON p.node = d.node
"""


def node_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: degrees, heavy-edge net inflow, ten-round PageRank and its rank position."""
    e = _edges(spark, data_dir)
    deg = G.degrees(e)
    net = G.net_inflow(e, 5)
    score = G.pagerank(e, 10)
    joined = deg.join(score, "node").join(net, "node", "left")
    ranked = ordered_positions(joined, [F.col("score").desc(), F.col("node").asc()], name="rank_position", start=1)
    return ranked.select("node", "in_degree", "out_degree", "net", "score", "rank_position")


# --- traversal ----------------------------------------------------------------------------------


def _ego_sql(root: int = EGO_ROOT, n: int = EGO_CAP) -> str:
    return f"""
WITH s1 AS (SELECT src, dst, weight FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst, weight NULLS FIRST) AS k
            FROM edges WHERE src = {root}) WHERE k <= {n}),
     f AS (SELECT DISTINCT dst AS friend FROM s1),
     o2 AS (SELECT src, dst, weight FROM (SELECT e.*, row_number() OVER (PARTITION BY src ORDER BY dst, weight NULLS FIRST) AS k
            FROM edges e WHERE src IN (SELECT friend FROM f)) WHERE k <= {n}),
     i2 AS (SELECT src, dst, weight FROM (SELECT e.*, row_number() OVER (PARTITION BY dst ORDER BY src, weight NULLS FIRST) AS k
            FROM edges e WHERE dst IN (SELECT friend FROM f)) WHERE k <= {n})
SELECT * FROM s1 UNION ALL SELECT * FROM o2 UNION ALL SELECT * FROM i2
"""


EGO_NETWORK_SQL = _ego_sql()


def ego_network_job(spark: SparkSession, data_dir: str, out_path: str, root: int = EGO_ROOT, n: int = EGO_CAP) -> DataFrame:
    """Collect the ego network and write it as comma-separated ``src,dst,weight`` lines."""
    ego = cut_lineage(G.ego_network(_edges(spark, data_dir), root, n))
    write_delimited(ego, out_path, sep=",")
    return ego


def ego_network(spark: SparkSession, data_dir: str, root: int = EGO_ROOT, n: int = EGO_CAP) -> DataFrame:
    """Two-step neighbourhood of the root account, capped at ``n`` edges per step, saved as CSV text."""
    return ego_network_job(spark, data_dir, scratch_path(spark, "ego-network"), root, n)


def ego_network_metrics(spark: SparkSession, data_dir: str, root: int = EGO_ROOT, n: int = EGO_CAP) -> DataFrame:
    """Size, mean degree, directed diameter and mean path length of the collected ego network."""
    ego = G.ego_network(_edges(spark, data_dir), root, n)
    return G.ego_metrics(cut_lineage(ego)).select(
        "n_edges", "n_nodes", "average_degree", "diameter", "average_path_length", "n_pairs"
    )


def undirected_path_metrics(spark: SparkSession, data_dir: str, root: int = EGO_ROOT, n: int = EGO_CAP) -> DataFrame:
    """Diameter and mean shortest-path length of the collected ego network with edge direction ignored.

    The directed figures count only pairs joined by a directed path; ignoring direction
    measures how closely the neighbourhood hangs together as a whole.
    """
    ego = cut_lineage(G.ego_network(_edges(spark, data_dir), root, n))
    return G.all_pairs_path_metrics(G.undirected(ego))


HOP_DISTANCES_FROM_HUBS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
     v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
     walk(source, node, hops) AS (
        SELECT node, node, 0 FROM v WHERE node BETWEEN 1 AND 20
        UNION
        SELECT w.source, l.dst, w.hops + 1 FROM walk w JOIN l ON l.src = w.node WHERE w.hops < 64)
SELECT source, node, min(hops)::INT AS hops FROM walk GROUP BY source, node
"""


def hop_distances_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed hop distance from each hub seed (ids 1..20) to every node it reaches."""
    e = _edges(spark, data_dir)
    d = G.hop_distances(e, G.seed_nodes(HUB_SEEDS, e))
    return d.select(F.col("source").cast("long"), F.col("node").cast("long"), F.col("hops").cast("int"))


DIAMETER_LOWER_BOUND_SQL = f"""
SELECT coalesce(max(hops), 0)::INT AS lower_bound, count(*) FILTER (WHERE hops > 0)::BIGINT AS n_reached
FROM ({HOP_DISTANCES_FROM_HUBS_SQL})
"""


def diameter_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farthest hop count reached from the hub seeds: a cheap lower bound on the diameter."""
    e = _edges(spark, data_dir)
    d = G.hop_distances(e, G.seed_nodes(HUB_SEEDS, e))
    return d.agg(
        F.coalesce(F.max("hops"), F.lit(0)).cast("int").alias("lower_bound"),
        F.count_if(F.col("hops") > 0).alias("n_reached"),
    )


def graph_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest directed shortest path over all reachable pairs (bit-parallel all-pairs search)."""
    m = G.all_pairs_path_metrics(_edges(spark, data_dir))
    return m.select("diameter", "n_pairs")


def average_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean directed shortest-path length over all reachable pairs (bit-parallel all-pairs search)."""
    m = G.all_pairs_path_metrics(_edges(spark, data_dir))
    return m.select("average_path_length", "n_pairs")


# --- file-based jobs ----------------------------------------------------------------------------

def _write_and_read(spark: SparkSession, df: DataFrame, out_path: str, schema: T.StructType) -> DataFrame:
    write_delimited(df, out_path)
    return read_glob(spark, out_path, schema)


def min_inbound_weight_job(spark: SparkSession, edge_files: str, out_path: str) -> DataFrame:
    """Edge files in, ``node TAB min_weight`` lines out; returns the written result."""
    result = G.min_inbound_weight(read_edges(spark, edge_files))
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("min_weight", T.IntegerType())])
    return _write_and_read(spark, result, out_path, schema)


def net_inflow_job(spark: SparkSession, edge_files: str, out_path: str, min_weight: int = 5) -> DataFrame:
    """Edge files in, ``node TAB net`` lines out; returns the written result."""
    result = G.net_inflow(read_edges(spark, edge_files), min_weight)
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("net", T.LongType())])
    return _write_and_read(spark, result, out_path, schema)


def degree_balance_histogram_job(spark: SparkSession, edge_files: str, out_path: str) -> DataFrame:
    """Edge files in, ``balance TAB n_nodes`` lines out; returns the written result."""
    result = G.degree_balance_histogram(read_edges(spark, edge_files))
    schema = T.StructType([T.StructField("balance", T.LongType()), T.StructField("n_nodes", T.LongType())])
    return _write_and_read(spark, result, out_path, schema)


EDGES_TSV_ROUNDTRIP_SQL = "SELECT src, dst, weight FROM edges"


def edges_tsv_read(spark: SparkSession, edge_files: str) -> DataFrame:
    """Read exported edge lines back under ``src bigint, dst bigint, weight int``."""
    return read_edges(spark, edge_files)


NODE_CLUSTERING_SQL = """
WITH l AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
     k AS (SELECT a AS node, count(*) AS k FROM l GROUP BY a),
     t AS (SELECT x.a AS node, count(*) // 2 AS n FROM l x JOIN l y ON x.b = y.a JOIN l z ON y.b = z.a AND z.b = x.a GROUP BY x.a),
     v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT node, coalesce(k, 0)::BIGINT AS n_neighbours, coalesce(n, 0)::BIGINT AS n_triangles,
       CASE WHEN coalesce(k, 0) < 2 THEN 0.0 ELSE coalesce(n, 0) / (k * (k - 1) / 2) END AS coefficient
FROM v LEFT JOIN k USING (node) LEFT JOIN t USING (node)
"""


def node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and clustering coefficient of every node: how closely its neighbours know each other."""
    return G.clustering(_edges(spark, data_dir))


FOLLOW_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
     c AS (SELECT a.src AS account, b.dst AS suggested, count(*) AS n_common FROM l a JOIN l b ON b.src = a.dst
           WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM l x WHERE x.src = a.src AND x.dst = b.dst) GROUP BY ALL)
SELECT account, suggested, n_common, (row_number() OVER (PARTITION BY account ORDER BY n_common DESC, suggested))::INT AS rank
FROM c QUALIFY rank <= 10
"""


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every account the ``k`` accounts that most of those it follows follow, and it does not yet."""
    return follows.follow_suggestions(_edges(spark, data_dir), k)


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every account, with its size and the account's links inside and outside it."""
    return communities(_edges(spark, data_dir))


CRAWLED_EDGES_INGEST_SQL = "SELECT src, dst, count(*)::BIGINT AS weight FROM edges GROUP BY src, dst"


def crawled_edges_job(spark: SparkSession, crawled_files: str, out_path: str) -> DataFrame:
    """Store the follow edges of crawled ``Source,Target`` files, weighted by how often each was seen."""
    seen = read_crawled_edges(spark, crawled_files).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    seen.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


PACKED_EDGES_INGEST_SQL = "SELECT src, dst FROM edges"


def packed_edges_read(spark: SparkSession, packed_files: str) -> DataFrame:
    """Read 16-byte little-endian ``src, dst`` records in parallel."""
    return read_packed(spark, packed_files, [("src", "int64"), ("dst", "int64")])


def connected_groups(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """The group of each node when only edges of at least ``min_weight`` hold nodes together."""
    edges = _edges(spark, data_dir)
    found = connected_components(edges.where(F.col("weight") >= min_weight), "src", "dst")
    groups = cut_lineage(G.vertices(edges).join(found, "node", "left").select("node", F.coalesce("component", "node").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("node", "group_id", "group_size")


def pagerank_until_settled(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """PageRank scores once a round changes them by less than ``tolerance`` in total, with the rounds used."""
    return G.pagerank_settled(_edges(spark, data_dir), tolerance)
