"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgraph.operators.graph import with_node_values
from tabgraph.session import cut_lineage, stored

#: Nodes with the most links, whose lowest neighbours are broadcast, so that their links need no common task.
MOST_HUBS = 10_000


def _with_lowest(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with ``low``: the smallest of ``u`` and its neighbours."""
    around = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("k"))
    around = stored(around.select("node", F.least("node", "low").alias("low"), "k"), "lowest-neighbours")
    hubs = around.orderBy(F.col("k").desc(), "node").limit(MOST_HUBS).select("node", "low")
    return with_node_values(links, "u", "v", around.select("node", "low"), hubs)


def _point_larger_to_lowest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the lowest node around that node."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    moved = _with_lowest(both).where(F.col("v") > F.col("u"))
    return moved.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _point_smaller_to_lowest(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the lowest of them; ``links`` have ``u > v``."""
    moved = _with_lowest(links)
    ends = moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return ends.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another one.

    ``component`` is the smallest node that a chain of links reaches.  The two
    star operations of the published MapReduce algorithm alternate until each
    component is a star around its smallest node, which takes a number of
    rounds that grows with the logarithm of the component size.  A hub's links
    are never gathered in one row or task: its smallest neighbour is a partial
    aggregate, and is broadcast back to them.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    stars = cut_lineage(pairs.where(F.col("u") != F.col("v")).distinct())
    before, now = None, _fingerprint(stars)
    while before != now:
        stars = cut_lineage(_point_smaller_to_lowest(cut_lineage(_point_larger_to_lowest(stars))))
        before, now = now, _fingerprint(stars)
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
