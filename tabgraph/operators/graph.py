"""Graph analytics over an edge table ``(src, dst[, weight])``.

A graph is a directed multigraph held as a DataFrame of edges; vertices are
implied by the edges.  Per-node sums emit two rows per edge with ``inline``
and aggregate once, so a node that is the endpoint of a third of all edges is
reduced by partial aggregation on the map side.  Iterative algorithms keep
their state in DataFrames cut from their lineage with reliable checkpoints;
the driver holds only the loop counter and the stop test.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgraph.operators.pagerank import rank_rounds
from tabgraph.operators.relational import ordered_positions, top_n_per_group
from tabgraph.session import stored

#: Links that a task holds in a round of PageRank.
LINKS_PER_PART = 10_000_000


def _ends(edges: DataFrame, src_value, dst_value, name: str = "v") -> DataFrame:
    """Two rows per edge: ``(src, src_value)`` and ``(dst, dst_value)``."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("node"), src_value.alias(name)),
                F.struct(F.col("dst").alias("node"), dst_value.alias(name)),
            )
        )
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring as ``src`` or ``dst``, as column ``node``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree per node; every row counts, parallel edges and loops included."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        )
    )
    return ends.groupBy("node").agg(
        F.sum("i").cast("long").alias("in_degree"),
        F.sum("o").cast("long").alias("out_degree"),
    ).withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def min_inbound_weight(edges: DataFrame) -> DataFrame:
    """Smallest known incoming weight per target node; nodes without one are absent."""
    return (
        edges.where(F.col("weight").isNotNull())
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("weight").alias("min_weight"))
    )


def net_inflow(edges: DataFrame, min_weight: int = 5) -> DataFrame:
    """Weight flowing in minus weight flowing out per node, over edges with ``weight >= min_weight``.

    One scan and one shuffle: each counted edge emits ``(dst, +w)`` and ``(src, -w)``.
    """
    heavy = edges.where(F.col("weight") >= min_weight)
    w = F.col("weight").cast("long")
    return _ends(heavy, -w, w).groupBy("node").agg(F.sum("v").cast("long").alias("net"))


def degree_balance(edges: DataFrame) -> DataFrame:
    """Out-degree minus in-degree per node."""
    return _ends(edges, F.lit(1), F.lit(-1)).groupBy("node").agg(F.sum("v").cast("long").alias("balance"))


def degree_balance_histogram(edges: DataFrame) -> DataFrame:
    """Number of nodes holding each degree-balance value."""
    return degree_balance(edges).groupBy("balance").agg(F.count(F.lit(1)).alias("n_nodes"))


def average_degree(edges: DataFrame) -> DataFrame:
    """One row: edge count, node count and mean total degree ``2E / N``."""
    per_node = degrees(edges)
    return per_node.agg(
        F.sum("out_degree").cast("long").alias("n_edges"),
        F.count(F.lit(1)).alias("n_nodes"),
    ).select(
        F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
        "n_nodes",
        F.try_divide(2.0 * F.col("n_edges"), F.col("n_nodes")).alias("average_degree"),
    )


def node_prominence(edges: DataFrame, label_out_degree: int = 2) -> DataFrame:
    """Display radius ``2 + 2 ln(degree)`` and a label flag for nodes with out-degree above a limit.

    The log scale maps degrees ``[1, e^9]`` onto radii ``[2, 20]`` and is not
    clamped.
    """
    d = degrees(edges)
    return d.select(
        "node",
        "degree",
        (F.lit(2.0) + F.lit(2.0) * F.ln(F.col("degree").cast("double"))).alias("radius"),
        (F.col("out_degree") > label_out_degree).alias("labelled"),
    )


def with_node_values(links: DataFrame, end: str, other: str, values: DataFrame, large: DataFrame) -> DataFrame:
    """``links`` with the columns of ``values`` for the node in column ``end``.

    Links of the few nodes in ``large`` find their values there and are then dealt
    by their ``other`` end, so no task gets all links of a hub.
    """
    names = [c for c in values.columns if c != "node"]
    hubs = large.select(F.col("node").alias(end), F.struct(*names).alias("_hub"))
    marked = links.join(F.broadcast(hubs), end, "left")
    place = F.when(F.col("_hub").isNull(), 0).otherwise(F.xxhash64(other).bitwiseOR(F.lit(1)))
    zero = F.xxhash64("node").bitwiseAND(F.lit(0))  # by a plain 0, Spark would leave the place out of the shuffle
    rest = values.select(F.col("node").alias(end), zero.cast("long").alias("_place"), F.struct(*names).alias("_own"))
    found = marked.withColumn("_place", place.cast("long")).join(rest, [end, "_place"], "left")
    return found.select(*links.columns, *[F.coalesce(F.col(f"_hub.{c}"), F.col(f"_own.{c}")).alias(c) for c in names])


def clustering(edges: DataFrame, most_hubs: int = 10_000) -> DataFrame:
    """How closely each node's neighbours are linked: ``(node, n_neighbours, n_triangles, coefficient)``.

    Direction, weights, repeated rows and self-loops do not matter.  Every link
    points from the end with fewer neighbours to the one with more, so a node has at
    most about ``sqrt(2 * links)`` outgoing ones, hubs included.  Only pairs of those
    are looked up among the links, and each triangle is found once, at its least end.
    """
    ordered = edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = stored(ordered.distinct(), "links")
    sizes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("k")), "neighbours")
    hubs = sizes.orderBy(F.col("k").desc(), "node").limit(most_hubs)
    known = with_node_values(links, "a", "b", sizes, hubs).withColumnRenamed("k", "ka")
    known = with_node_values(known, "b", "a", sizes, hubs).withColumnRenamed("k", "kb")
    low, high = F.struct(F.col("ka").alias("k"), F.col("a").alias("node")), F.struct(F.col("kb").alias("k"), F.col("b").alias("node"))
    aimed = stored(known.select(F.least(low, high).alias("u"), F.greatest(low, high).alias("v")).select(F.col("u.node").alias("u"), "v"), "aimed-links")
    pairs = aimed.join(aimed.withColumnRenamed("v", "w"), "u").where(F.col("v") < F.col("w"))
    sides = aimed.select(F.col("u").alias("v_node"), F.col("v.node").alias("w_node"))
    triangles = pairs.select("u", F.col("v.node").alias("v_node"), F.col("w.node").alias("w_node")).join(sides, ["v_node", "w_node"])
    counts = triangles.select(F.explode(F.array("u", "v_node", "w_node")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    k, n = F.coalesce("k", F.lit(0)).cast("long"), F.coalesce("n", F.lit(0)).cast("long")
    return vertices(edges).join(sizes, "node", "left").join(counts, "node", "left").select(
        "node", k.alias("n_neighbours"), n.alias("n_triangles"), F.when(k < 2, 0.0).otherwise(2.0 * n / (k * (k - 1))).alias("coefficient")
    )


def _dealt_links(links: DataFrame, per_group: int) -> tuple[DataFrame, DataFrame | None]:
    """``links`` with a ``group`` within their source, dealt by both, and ``(node, groups)`` of sources with several, if any.

    A group has about ``per_group`` links, so those of a hub spread over many
    tasks.  The links are persisted, not checkpointed: a cached relation keeps its
    partitioning, so a search never shuffles links again.
    They are read from a stored table if an executor is lost.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = links.groupBy(F.col("src").alias("node")).agg((F.floor(F.count(F.lit(1)) / per_group) + 1).alias("groups"))
    large = stored(groups.where("groups > 1"), "hubs")
    place = F.pmod(F.xxhash64("dst"), F.coalesce("groups", F.lit(1)))
    dealt = links.join(large.withColumnRenamed("node", "src"), "src", "left").withColumn("group", place).drop("groups")
    return dealt.repartition(parts, "src", "group").persist(StorageLevel.MEMORY_AND_DISK), None if large.isEmpty() else large


def _to_all_groups(rows: DataFrame, large: DataFrame | None) -> DataFrame:
    """``rows`` by ``src`` in place of ``node``, once for each ``group`` of its links."""
    if large is None:
        return rows.withColumnRenamed("node", "src").withColumn("group", F.lit(0).cast("long"))
    groups = F.sequence(F.lit(0).cast("long"), F.coalesce("groups", F.lit(1)) - 1)
    return rows.join(large, "node", "left").withColumn("group", F.explode(groups)).drop("groups").withColumnRenamed("node", "src")


def pagerank_rounds(
    edges: DataFrame, rounds: Iterable[int], damping: float = 0.85, nodes: DataFrame | None = None, links_per_group: int = LINKS_PER_PART
) -> dict[int, DataFrame]:
    """PageRank scores after each of the given round counts, from one run.

    Scores start at ``1/N``; each round ``r(v) = (1 - d)/N + d * sum r(u)/outdeg(u)``
    over the edge rows ``u -> v`` (parallel edges count, weights are ignored).
    Rank held by nodes without out-edges is not redistributed, so the scores
    may sum to less than one.  ``nodes`` defaults to the vertices of ``edges``;
    ``N`` is its size.
    """
    wanted, out = set(map(int, rounds)), {}
    if wanted:
        with closing(rank_rounds(edges, damping, nodes, links_per_group)) as run:
            for step, ranks in enumerate(run):
                if step in wanted:
                    out[step] = ranks.scores()
                if len(out) == len(wanted):
                    break
    return out


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85, nodes: DataFrame | None = None) -> DataFrame:
    """PageRank scores ``(node, score)`` after ``iterations`` rounds; see :func:`pagerank_rounds`."""
    return pagerank_rounds(edges, [iterations], damping=damping, nodes=nodes)[iterations]


def pagerank_settled(edges: DataFrame, tolerance: float, damping: float = 0.85, links_per_group: int = LINKS_PER_PART) -> DataFrame:
    """``(node, score, rounds)`` after the first round whose total score change is below ``tolerance``."""
    with closing(rank_rounds(edges, damping, None, links_per_group)) as run:
        next(run)
        for rounds, ranks in enumerate(run, 1):
            if ranks.total_change is None or ranks.total_change < tolerance:
                return ranks.scores().withColumn("rounds", F.lit(rounds))


def pagerank_deltas(edges: DataFrame, rounds: int = 50, damping: float = 0.85, nodes: DataFrame | None = None) -> DataFrame:
    """How much PageRank scores move in each round: ``(round, total_change, max_change)``.

    ``total_change`` sums ``|r_round(v) - r_(round-1)(v)|`` over all nodes and
    ``max_change`` is the largest single move, for rounds ``1..rounds`` of one
    run.  It shows when the scores have settled, so a round count can be
    chosen from the data.
    """
    moves = []
    with closing(rank_rounds(edges, damping, nodes, LINKS_PER_PART)) as run:
        for step, ranks in zip(range(rounds + 1), run):
            if step:
                moves.append((step, ranks.total_change, ranks.max_change))
    return edges.sparkSession.createDataFrame([m for m in moves if m[1] is not None], "round int, total_change double, max_change double")


def top_ranked(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores, positions 1..k, ties by node ascending."""
    top = scores.orderBy(F.col("score").desc(), F.col("node").asc()).limit(k)
    return top_n_per_group(
        top.withColumn("_g", F.lit(0)), ["_g"], [F.col("score").desc(), F.col("node").asc()], k
    ).drop("_g")


WORD = 64


def _search(edges: DataFrame, sources: DataFrame, links_per_group: int) -> Iterator[tuple[int, DataFrame]]:
    """Breadth-first search from many sources at once: how many pairs each hop count adds, and which.

    ``sources`` are ``(node, number)``.  Each 64 numbers share a block, and a row
    ``(block, node, fresh)`` has a bit for every source of the block that first
    reaches the node with this many hops.  The state is one row per block and node with
    the bits seen so far, so a level is one join with the links and one
    aggregation, however many levels came before.
    """
    links = stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "links")
    dealt, large = _dealt_links(links, links_per_group)
    own = F.expr(f"shiftleft(cast(1 as bigint), cast(number % {WORD} as int))")
    state = stored(sources.select(F.expr(f"number div {WORD}").alias("block"), "node", own.alias("fresh"), own.alias("seen")), "reached")
    none = F.lit(0).cast("long")
    try:
        while pairs := state.agg(F.sum(F.bit_count("fresh"))).first()[0]:
            fresh = state.where("fresh != 0").drop("seen")
            yield pairs, fresh
            moved = dealt.join(_to_all_groups(fresh, large), ["src", "group"]).select("block", F.col("dst").alias("node"), "fresh", none.alias("seen"))
            both = moved.unionByName(state.withColumn("fresh", none)).groupBy("block", "node").agg(F.bit_or("fresh").alias("fresh"), F.bit_or("seen").alias("seen"))
            new = F.col("fresh").bitwiseAND(F.bitwise_not("seen"))
            state = stored(both.select("block", "node", new.alias("fresh"), F.col("seen").bitwiseOR(F.col("fresh")).alias("seen")), "reached")
    finally:
        dealt.unpersist()


def hop_distances(edges: DataFrame, sources: DataFrame | None = None, max_hops: int | None = None, links_per_group: int = 100_000) -> DataFrame:
    """Directed breadth-first hop distances ``(source, node, hops)``.

    ``sources`` is a one-column DataFrame ``node`` of start nodes (default: all
    vertices, which gives all-pairs distances and is quadratic in the node
    count).  Each source reaches itself at 0.  Weights, repeated rows and
    self-loops do not change distances.
    """
    starts = vertices(edges)
    if sources is not None:
        starts = starts.join(sources.select("node").distinct(), "node", "left_semi")
    numbered, levels = stored(ordered_positions(starts, [F.col("node")], name="number"), "sources"), []
    bits = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: F.call_function("getbit", F.col("fresh"), i) == 1)
    with closing(_search(edges, numbered, links_per_group)) as run:
        for hops, (_, fresh) in enumerate(run):
            single = fresh.withColumn("bit", F.explode(bits))
            levels.append(single.select((F.col("block") * WORD + F.col("bit")).alias("number"), "node", F.lit(hops).alias("hops")))
            if hops == max_hops:
                break
    names = numbered.select("number", F.col("node").alias("source"))
    if not levels:
        return names.select("source", F.col("source").alias("node"), F.lit(0).alias("hops"))
    return reduce(DataFrame.unionByName, levels).join(names, "number").select("source", "node", "hops")


def all_pairs_path_metrics(edges: DataFrame, links_per_group: int = 100_000) -> DataFrame:
    """Exact diameter, mean shortest-path length and pair count over all reachable ordered pairs.

    All nodes are sources of one search whose levels are only counted.  Its state is
    quadratic in the node count by definition, but 64 times smaller than a list of pairs.
    """
    numbered = ordered_positions(vertices(edges), [F.col("node")], name="number")
    with closing(_search(edges, numbered, links_per_group)) as run:
        counts = [pairs for pairs, _ in run][1:]  # the first ones are the sources themselves
    total, hops = sum(counts), sum(n * pairs for n, pairs in enumerate(counts, 1))
    row = (len(counts), hops / total if total else None, total)
    return edges.sparkSession.createDataFrame([row], "diameter int, average_path_length double, n_pairs long")


def undirected(edges: DataFrame) -> DataFrame:
    """Each edge row in both directions, for searches that ignore edge direction."""
    return edges.select(
        F.inline(F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    )


def path_metrics(distances: DataFrame) -> DataFrame:
    """Diameter, mean shortest-path length and pair count over reachable pairs of distinct nodes."""
    pairs = distances.where(F.col("hops") > 0)
    return pairs.agg(
        F.coalesce(F.max("hops"), F.lit(0)).cast("int").alias("diameter"),
        F.avg(F.col("hops").cast("double")).alias("average_path_length"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def ego_network(edges: DataFrame, root, n: int = 20) -> DataFrame:
    """The neighbourhood a capped two-step crawl collects from ``root``.

    Step 1: the root's first ``n`` out-rows.  Step 2: for each friend (a target
    of step 1), its first ``n`` out-rows and its first ``n`` in-rows.  Out-rows
    are ordered by ``dst`` then ``weight`` (nulls first), in-rows by ``src``
    then ``weight``.  Rows are concatenated without removing repeats.

    The friend list has at most ``n`` ids, so it is broadcast; the per-node
    caps are window group limits, which keep ``n`` rows per node before the
    shuffle even for a node holding a third of all edges.
    """
    cols = ["src", "dst", "weight"]
    out_order = [F.col("dst").asc(), F.col("weight").asc_nulls_first()]
    in_order = [F.col("src").asc(), F.col("weight").asc_nulls_first()]
    step1 = top_n_per_group(edges.where(F.col("src") == F.lit(root)), ["src"], out_order, n).select(*cols)
    friends = F.broadcast(step1.select(F.col("dst").alias("friend")).distinct())
    out2 = top_n_per_group(
        edges.join(friends, F.col("src") == F.col("friend"), "left_semi"), ["src"], out_order, n
    ).select(*cols)
    in2 = top_n_per_group(
        edges.join(friends, F.col("dst") == F.col("friend"), "left_semi"), ["dst"], in_order, n
    ).select(*cols)
    return step1.unionByName(out2).unionByName(in2)


def ego_metrics(ego_edges: DataFrame) -> DataFrame:
    """Size, mean degree and directed path metrics of a collected edge set."""
    return _one_row_zip(average_degree(ego_edges), all_pairs_path_metrics(ego_edges))


def _one_row_zip(a: DataFrame, b: DataFrame) -> DataFrame:
    """Place the columns of two one-row DataFrames side by side.

    Each side is padded with typed nulls for the other's columns, the two rows
    are stacked and one aggregate keeps the non-null value of every column.
    """
    fields = list(a.schema.fields) + list(b.schema.fields)

    def padded(df: DataFrame) -> DataFrame:
        own = set(df.columns)
        return df.select(*[F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])

    stacked = padded(a).unionByName(padded(b))
    return stacked.agg(*[F.max(f.name).alias(f.name) for f in fields])


def seed_nodes(ids: Sequence[int], edges: DataFrame) -> DataFrame:
    """The given ids that occur in ``edges``, as column ``node``."""
    spark = edges.sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in ids], "node long")
    return wanted.join(vertices(edges), "node", "left_semi")
