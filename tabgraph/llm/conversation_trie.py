"""Shared beginnings of conversations, as a trie with one node per distinct beginning.

The trie shows what a cache of prompt prefixes would save, and which
conversations branch off where.  It is built as a burst trie: a head (the turns
that some conversations have in common) keeps the rest of them in a container.
A container with more than ``CONTAINER_TURNS`` turns bursts: its conversations
move to new heads by the next turn in which they differ.  The containers that
remain are dealt to tasks, sorted and swept once each; heads add up what lies
below them.

A turn stands for itself by a digest of its role and text, so texts are read
once and never gathered.  Equal conversations collapse into one before the trie
is built, however many there are.  A task holds one container, or one
conversation if that alone is larger, at about 40 bytes a turn.

Defined results: a null role or text is empty; turns of a conversation are taken
by number (null first), then role and text, and repeated turns all count; rows
without a ``conv_id`` are left out; other columns are ignored; without any
conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tabgraph.session import cut_lineage, scratch_path

CONTAINER_TURNS = 50_000
#: Letters that stand for a turn in a path.
WIDTH = 22
#: Ids of equal conversations that are joined into one text before hashing.
CHUNK_IDS = 50_000
NODE_BATCH = 20_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, up string"
NOTHING = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, path, sizes)``: the digests of each conversation's turns in a row, and their texts' bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.substring(F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)), 1, 16)
    rows = (
        turns.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(order))
        .select("conv_id", F.struct("place", F.left(F.base64(digest), F.lit(WIDTH)).alias("id"), F.octet_length("text").cast("long").alias("size")).alias("said"))
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = F.array_sort(F.collect_list("said"))  # leaves nulls out
    rows = rows.groupBy("conv_id").agg(said.alias("said"))
    return rows.select("conv_id", F.array_join("said.id", "").alias("path"), F.col("said.size").alias("sizes"))


def _equal_conversations(paths: DataFrame) -> DataFrame:
    """``(conv_id, n, ends)`` per distinct path: smallest id, number and digest of all ids.

    Ids are first joined into texts wherever they lie, so the one task that must
    hash all of them in order reads a few long texts.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []
        for batch in batches:
            made = []
            for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (k != key or len(ids) == CHUNK_IDS):
                    made.append((key, ids[0], len(ids), ",".join(map(str, ids))))
                    ids = []
                key = k
                ids.append(i)
            yield table(made)
        yield table([(key, ids[0], len(ids), ",".join(map(str, ids)))] if ids else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["key", "conv_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, count, sha = None, 0, 0, None
        for batch in batches:
            made = []
            for k, i, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    if key is not None:
                        made.append((key, first, count, sha.hexdigest()))
                    key, first, count, sha = k, i, 0, hashlib.sha256()
                sha.update(("," * (count > 0) + ids).encode())
                count += n
            yield table(made)
        yield table([(key, first, count, sha.hexdigest())] if key is not None else [])

    kinds = "key string, conv_id long, n long, ids string"
    keyed = paths.select(F.md5("path").alias("key"), "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    texts = keyed.mapInArrow(join, kinds).repartition("key").sortWithinPartitions("key", "conv_id")
    return texts.mapInArrow(digest, kinds).select("conv_id", "n", F.col("ids").alias("ends"))


def _head(depth: Column | int) -> Column:
    """The name of the head that the first ``depth`` turns of a path lead to."""
    return F.md5(F.substring("path", F.lit(1), F.lit(WIDTH) * depth))


@F.udf(IntegerType())
def _shared_turns(a: str, b: str) -> int:
    """How many turns two paths have in common from the start on."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: WIDTH * middle] == b[: WIDTH * middle] else (low, middle - 1)
    return low


def _burst(rows: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Conversations in small containers, and for each round the heads whose containers burst.

    ``rows`` are ``(path, sizes, conv_id, n, ends)`` and get ``depth``, the number
    of turns of their head.  Heads are ``(name, depth, shared, sizes, n, conv_id, ends)``:
    ``shared`` turns are common to the container, and the last three belong to the
    conversation that ends there, if any.
    """
    open_, settled, heads = cut_lineage(rows.withColumn("depth", F.lit(0))), None, []
    while True:
        turns = F.sum(F.size("sizes") + 1)
        large = open_.groupBy("depth", _head(F.col("depth")).alias("head")).agg(
            F.min("path").alias("least"), F.max("path").alias("most"), turns.alias("turns"), F.count(F.lit(1)).alias("paths")
        )
        large = large.where((F.col("turns") > CONTAINER_TURNS) & (F.col("paths") > 1))
        large = cut_lineage(large.select("head", _shared_turns("least", "most").alias("shared")))
        if large.isEmpty():
            return open_ if settled is None else settled.unionByName(open_), heads
        moved = cut_lineage(open_.withColumn("head", _head(F.col("depth"))).join(large, "head", "left").drop("head"))
        rest = moved.where("shared is null").drop("shared")
        settled = rest if settled is None else settled.unionByName(rest)
        bursting = moved.where("shared is not null")
        own = F.when(F.size("sizes") == F.col("shared"), F.struct("n", "conv_id", "ends"))
        heads.append(
            cut_lineage(
                bursting.groupBy(_head(F.col("shared")).alias("name"), "depth", "shared")
                .agg(F.min(own).alias("own"), F.min(F.slice("sizes", F.lit(1), F.col("shared"))).alias("sizes"), F.min(_head(F.col("depth") - 1)).alias("up"))
                .select("name", "depth", "shared", "sizes", "up", "own.*")
            )
        )
        open_ = bursting.where(F.size("sizes") > F.col("shared")).withColumn("depth", F.col("shared") + 1).drop("shared")


def _sweep(rows: DataFrame) -> DataFrame:
    """All nodes of the containers.  ``up`` names the head above a container's top node."""
    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, made = [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if own and (row[0] != own[0][0] or row[1][: WIDTH * row[0]] != own[0][1][: WIDTH * row[0]]):
                    made += nodes(own)
                    own = []
                    if len(made) >= NODE_BATCH:
                        yield table(made)
                        made = []
                own.append(row)
        yield table(made + (nodes(own) if own else []))

    def table(rows: list[list]) -> pa.RecordBatch:
        kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 9, kinds)], [x.split()[0] for x in NODE.split(", ")])

    def nodes(rows: list[tuple]) -> list[list]:
        """One container's nodes, from its sorted conversations ``(depth, path, sizes, conv_id, n, ends)``."""
        head, path = rows[0][:2]
        up = hashlib.md5(path[: WIDTH * (head - 1)].encode()).hexdigest() if head else None
        made, above, bytes_, line, before = [], [], [], [], ""
        for _, path, sizes, conv_id, n, ends in rows:
            shared = head
            while shared < min(head + len(line) - 1, len(sizes)) and path[WIDTH * shared : WIDTH * (shared + 1)] == before[WIDTH * shared : WIDTH * (shared + 1)]:
                shared += 1
            for d in range(shared + 1 if line else head, len(sizes) + 1):
                del line[d - head :]
                if line:
                    made[line[-1]][4] += 1
                above.append(line[-1] if line else None)
                bytes_.append(sizes[d - 1] if d else 0)
                line.append(len(made))
                made.append([conv_id, d, None, 0, 0, 0, 0, NOTHING, None])
            end = made[line[-1]]
            end[0], end[3], end[7], before = min(end[0], conv_id), n, ends, path
        for at in range(len(made) - 1, -1, -1):  # those below a node come after it
            node = made[at]
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * bytes_[at]
            if at:
                parent = made[above[at]]
                parent[0] = min(parent[0], node[0])
                parent[3], parent[5], parent[6] = parent[3] + node[3], parent[5] + node[5], parent[6] + node[6]
        for node, at in zip(made[1:], above[1:]):
            node[2] = made[at][0]
        made[0][8] = up
        return made

    dealt = rows.repartition(_head(F.col("depth"))).sortWithinPartitions("path")
    return dealt.select("depth", "path", "sizes", "conv_id", "n", "ends").mapInArrow(swept, NODE)


def _add_up(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes from each head to the last turn its container shares, from the nodes right below."""
    ended = heads.where("n is not null").select("name", "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    branches = below.select(F.col("up").alias("name"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    totals = branches.unionByName(ended).groupBy("name").agg(F.min("conv_id").alias("conv_id"), *sums)
    chain = heads.select("name", "depth", "shared", "sizes", "up", "ends").join(totals, "name").withColumn("at", F.explode(F.sequence("depth", "shared")))
    lowest, top = F.col("at") == F.col("shared"), F.col("at") == F.col("depth")
    first = F.greatest("at", F.lit(1))  # the root has no text
    later = F.aggregate(F.slice("sizes", first, F.col("shared") - first + 1), F.lit(0).cast("long"), lambda a, x: a + x)
    return chain.select(
        "conv_id",
        F.col("at").cast("long").alias("depth"),
        F.when(~top, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(lowest, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * later).alias("saved_tokens"),
        F.when(lowest, F.coalesce("ends", F.lit(NOTHING))).otherwise(NOTHING).alias("ends_sha256"),
        F.when(top & (F.col("depth") > 0), F.col("up")).alias("up"),
        F.when(lowest, F.col("name")).alias("name"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: a distinct sequence of first turns.

    ``turns`` are ``(conv_id, turn, role, text)``.  ``conversations`` may add ids
    (``conv_id``) of conversations that have no turns; they belong to the root.
    The result: ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below,
    ``saved_tokens`` (text bytes that repeat below, counted once less than they
    occur) and ``ends_sha256``, a digest of the ids of conversations ending there.
    """
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "paths")
    _paths(turns, conversations).write.parquet(path)
    paths = spark.read.parquet(path)
    settled, heads = _burst(paths.join(_equal_conversations(paths), "conv_id"))
    swept = cut_lineage(_sweep(settled))
    parts, tops = [swept.withColumn("name", F.lit(None).cast("string"))], swept.where("up is not null")
    for bursts in reversed(heads):
        added = cut_lineage(_add_up(bursts, tops.join(bursts.select(F.col("name").alias("up")), "up", "left_semi")))
        parts.append(added)
        tops = tops.unionByName(added.drop("name").where("up is not null"))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    parents = nodes.where("name is not null").select(F.col("name").alias("up"), F.col("conv_id").alias("head_conv_id"))
    return nodes.join(parents, "up", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "head_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
