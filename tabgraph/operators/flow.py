"""Layered flow graphs (for Sankey-style charts) held as node and link tables.

A flow graph is a set of independent groups (for example one per series
season).  ``nodes(group..., node_id, stage, name)`` and
``links(group..., stage, source_id, target_id, value)``; parallel links stay
separate.  All operators work on every group at once with joins and
aggregations keyed by the group columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgraph.operators.relational import stack_offsets
from tabgraph.session import cut_lineage


def number_nodes(names: DataFrame, group: Sequence[str], stage_order: Sequence[str]) -> DataFrame:
    """Number each group's distinct ``(stage, name)`` nodes from 0: stages in the given
    order, names ascending within a stage (binary string order)."""
    rank = F.array_position(F.array(*[F.lit(s) for s in stage_order]), F.col("stage"))
    distinct = names.select(*group, "stage", "name").distinct().withColumn("_stage_rank", rank)
    w = Window.partitionBy(*group).orderBy("_stage_rank", "name")
    return distinct.select(*group, (F.row_number().over(w) - 1).cast("int").alias("node_id"), "stage", "name")


def throughput(nodes: DataFrame, links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per node: total inflow, total outflow and ``value``, the larger of the two."""
    ends = links.select(
        *group,
        F.inline(
            F.array(
                F.struct(F.col("target_id").alias("node_id"), F.col("value").alias("i"), F.lit(0.0).alias("o")),
                F.struct(F.col("source_id").alias("node_id"), F.lit(0.0).alias("i"), F.col("value").alias("o")),
            )
        ),
    )
    sums = ends.groupBy(*group, "node_id").agg(F.sum("i").alias("inflow"), F.sum("o").alias("outflow"))
    out = nodes.select(*group, "node_id").join(sums, [*group, "node_id"], "left")
    inflow = F.coalesce("inflow", F.lit(0.0))
    outflow = F.coalesce("outflow", F.lit(0.0))
    return out.select(*group, "node_id", inflow.alias("inflow"), outflow.alias("outflow"), F.greatest(inflow, outflow).alias("value"))


def layers(nodes: DataFrame, links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Layer of each node: the longest path (in links) from a node with no incoming link,
    with every node that has no outgoing link moved to the last layer of its group.

    Each round places the nodes whose incoming links all come from placed ones
    and drops the links that leave them.  There are as many rounds as layers.  A
    round that frees no link has come to a cycle, which is an error.
    """
    keys = [*group, "node_id"]
    edges = cut_lineage(links.select(*group, "source_id", "target_id").distinct())
    waiting = edges.select(*group, F.col("target_id").alias("node_id")).distinct()
    steps = nodes.select(*keys).join(waiting, keys, "left_anti").withColumn("step", F.lit(0))
    left, count, step = edges, edges.count(), 0
    while count:
        blocked = waiting.withColumnRenamed("node_id", "source_id")
        left = cut_lineage(left.join(blocked, [*group, "source_id"], "left_semi"))
        before, count, step = count, left.count(), step + 1
        if count == before:
            raise ValueError("flow graph has a cycle: layers did not settle")
        still = left.select(*group, F.col("target_id").alias("node_id")).distinct()
        steps = steps.unionByName(waiting.join(still, keys, "left_anti").withColumn("step", F.lit(step)))
        waiting = still
    steps = cut_lineage(steps)
    last = steps.groupBy(*group).agg(F.max("step").alias("_last"))
    sources = edges.select(*group, F.col("source_id").alias("node_id")).distinct().withColumn("_has_out", F.lit(True))
    placed = steps.join(last, list(group)).join(sources, keys, "left")
    return placed.select(
        *keys, F.when(F.col("_has_out").isNull(), F.col("_last")).otherwise(F.col("step")).cast("int").alias("layer")
    )


def layer_totals(layer_table: DataFrame, node_values: DataFrame, group: Sequence[str]) -> DataFrame:
    """Node count and total value per layer."""
    joined = layer_table.join(node_values.select(*group, "node_id", "value"), [*group, "node_id"])
    return joined.groupBy(*group, "layer").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.sum("value").alias("total_value")
    )


def link_offsets(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Where each link starts within its source node and ends within its target node.

    Source offsets stack a node's outgoing links by target then value; target
    offsets stack incoming links by source then value.
    """
    with_src = stack_offsets(links, [*group, "source_id"], ["target_id", "value"], "value", "source_offset")
    return stack_offsets(with_src, [*group, "target_id"], ["source_id", "value"], "value", "target_offset")
