"""Hard negatives: for a text's vector, rows of other labels that come close but not too close.

Vectors are searched through a tree of split points.  Each row belongs to the
nearest split point of a node, so hyperplanes part the subtrees.  A split point
stores, for the subtree of each sibling and its own, the least and greatest
distance to any row there.  Scores are inner products; with one more component
that gives all rows the same length, a range of scores is a ring of distances
around the anchor, and a subtree whose stored ranges do not meet the ring is
left out.  The remaining leaves are compared row by row, so results are exact.

The split points come from a sample of ``SAMPLE`` rows; ranges cover all rows.
The sample's own scores bound the ring from the start.  Leaves are cut into
blocks of about ``BLOCK`` rows and meet ``CHUNK`` anchors at a time, so neither
a leaf full of copies nor the number of anchors decides a task's memory.

Defined results: rows with a null label, a null vector or a component that is
null or not finite take no part.  Of rows that share an id, the least (label,
vector) counts.  Missing components of a shorter vector count as zero.  Scores
are exact below 2**53.  Other columns are ignored; an empty table has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgraph.session import scratch_path

#: Rows from which split points are chosen, and which bound the first search.
SAMPLE = 4096
#: Split points of a node, and the sample rows at which a node is not split further.
WAYS, LEAF_SAMPLE = 8, 128
BLOCK, CHUNK = 16_384, 8_192
#: Anchors that are compared with a block at once.
SLICE = 256
#: Allowance for rounding in distances, as a part of the longest vector.
SLACK = 1e-5


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles, filled up with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of each row of ``a`` to each row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def first_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` highest finite scores of each line, ties by smaller id."""
    wanted = scores > -np.inf
    if scores.shape[1] > count:
        wanted &= scores >= np.partition(scores, -count, axis=1)[:, -count, None]
    line, at = np.nonzero(wanted)
    order = np.lexsort((ids[at], -scores[line, at], line))
    line, at = line[order], at[order]
    keep = np.arange(len(line)) - np.searchsorted(line, line) < count
    return line[keep], at[keep]


def dealt(ids: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """A part for each id, the same in every run, whatever the ids have in common."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return (mixed % np.uint64(parts) if np.isscalar(parts) else mixed % parts.astype(np.uint64)).astype(np.int32)


class SplitTree:
    """Split points with the distance ranges of all rows to each of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, longest
        self.points: list[np.ndarray] = []
        self.kids: list[list[int]] = []  # numbers of nodes, or -1 - the number of a leaf
        self.leaves = 0
        self.root = self._grow(self.lifted(vectors))
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Rows with the component that makes all of them equally long."""
        rest = np.maximum(self.longest**2 - (vectors * vectors).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, rows: np.ndarray) -> int:
        """Split ``rows`` at points far from each other; returns the node's or leaf's number."""
        chosen, away = [0], distances(rows, rows[:1])[:, 0] if len(rows) > LEAF_SAMPLE else np.zeros(1)
        while len(chosen) < WAYS and away.max() > SLACK * self.longest:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            self.leaves += 1
            return -self.leaves
        node, points = len(self.points), rows[chosen]
        self.points.append(points)
        self.kids.append([])
        nearest = distances(rows, points).argmin(1)
        self.kids[node] = [self._grow(rows[nearest == k]) for k in range(len(points))]
        return node

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """Each row's leaf; and per node passed, the rows' distances to its points and their nearest."""
        rows, leaf, passed = self.lifted(vectors), np.zeros(len(vectors), np.int32), []
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                leaf[own] = -1 - node
            elif len(own):
                away = distances(rows[own], self.points[node])
                nearest = away.argmin(1)
                passed.append((node, away, nearest))
                todo += [(kid, own[nearest == k]) for k, kid in enumerate(self.kids[node])]
        return leaf, passed

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor, the leaves that may hold rows with scores from ``least`` to ``most``."""
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        reach = (anchors * anchors).sum(1) + self.longest**2
        slack = SLACK * self.longest
        outer = np.sqrt(np.maximum(reach - 2 * least, 0)) + slack
        inner = np.sqrt(np.maximum(reach - 2 * most, 0)) - slack
        out = np.zeros((len(anchors), self.leaves), bool)
        todo = [(self.root, least <= most)]
        while todo:
            node, open_ = todo.pop()
            if node < 0:
                out[:, -1 - node] = open_
                continue
            away = distances(flat, self.points[node])
            nearest_row = np.maximum(away - outer[:, None], inner[:, None] - away)
            farthest_row = away + outer[:, None]
            for k, kid in enumerate(self.kids[node]):
                meets = (self.high[node][:, k] >= nearest_row) & (self.low[node][:, k] <= farthest_row)
                todo.append((kid, open_ & meets.all(1)))
        return out


def _prepared(vectors: DataFrame, anchors: Column, columns: tuple[str, str, str], scale: int) -> DataFrame:
    """``(id, label, vec, is_anchor)`` of the rows that take part, written once to shared storage."""
    vec_id, vector, label = (F.col(f"`{c}`") for c in columns)
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.select(vec_id.alias("id"), label.alias("label"), vector.cast("array<double>").alias("vec"), anchors.alias("is_anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vec").isNotNull() & finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vec", "is_anchor")).alias("row"))
        .select("id", "row.label", F.transform("row.vec", lambda x: F.floor(x * scale)).alias("vec"), "row.is_anchor")
    )
    path = scratch_path(vectors.sparkSession, "vectors")
    rows.write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _fit(rows: DataFrame) -> tuple[SplitTree, int, np.ndarray] | None:
    """The tree, the vectors' width and each leaf's row count; nothing for an empty table."""
    square = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    longest, width = rows.agg(F.sqrt(F.max(square)), F.max(F.size("vec"))).first()
    if width is None:
        return None
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vec").toArrow()
    tree = SplitTree(sample["id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vec"], width), longest)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            leaf, passed = tree.route(matrix(batch.column(0), width))
            counts += np.bincount(leaf, minlength=tree.leaves)
            for node, away, nearest in passed:
                for k in np.unique(nearest):
                    own = away[nearest == k]
                    tree.low[node][:, k] = np.minimum(tree.low[node][:, k], own.min(0))
                    tree.high[node][:, k] = np.maximum(tree.high[node][:, k], own.max(0))
        found = [(-1, 0, leaf, 0.0, 0.0, int(n)) for leaf, n in enumerate(counts) if n]
        for node, low in enumerate(tree.low):
            found += [(node, int(i), int(k), low[i, k], tree.high[node][i, k], 0) for i, k in np.argwhere(low < np.inf)]
        names = ["node", "point", "kid", "low", "high", "n"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in found], pa.schema([*[(c, pa.int32()) for c in names[:3]], ("low", pa.float64()), ("high", pa.float64()), ("n", pa.int64())]))

    ranges = rows.select("vec").mapInArrow(measure, "node int, point int, kid int, low double, high double, n long")
    sizes = np.zeros(tree.leaves, np.int64)
    for x in ranges.groupBy("node", "point", "kid").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect():
        if x.node < 0:
            sizes[x.kid] = x.n
        else:
            tree.low[x.node][x.point, x.kid], tree.high[x.node][x.point, x.kid] = x.low, x.high
    return tree, width, sizes


def _compare(rows: DataFrame, seekers: DataFrame, fitted: tuple, same_label: bool, count: int, window: tuple[int, int]) -> DataFrame:
    """For each seeker and goal, candidates ``(anchor_id, goal, id, score)`` that hold its first ``count`` rows.

    ``seekers`` are ``(id, label, vec, goals)``.  Without ``same_label`` a goal is the score of
    a positive and the window around it counts; with it, goals are null and all scores count.
    """
    tree, width, sizes = fitted
    blocks = np.maximum(-(-sizes // BLOCK), 1)
    chunks = max(1, -(-seekers.count() // CHUNK))
    low, high = window

    def wanted(scores, labels, ids, own_labels, own_ids, goal):
        """The scores that count towards the goal, others minus infinity."""
        if same_label:
            fits = (labels == own_labels[:, None]) & (ids != own_ids[:, None])
        else:
            goal = goal[:, None]
            fits = (labels != own_labels[:, None]) & (100 * scores >= low * goal) & (100 * scores <= high * goal)
        return np.where(fits, scores, -np.inf)

    def goals_of(table) -> np.ndarray:
        """One line per seeker, one column per goal, not a number where there is none."""
        if same_label:
            return np.zeros((table.num_rows, 1))
        lists = table.column("goals").to_pylist()
        out = np.full((len(lists), max([1, *map(len, lists)])), np.nan)
        for line, goals in zip(out, lists):
            line[: len(goals)] = goals
        return out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each seeker to all blocks of the leaves it must see, with the least score worth returning."""
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                own, ids, labels = matrix(batch.column("vec"), width), batch.column("id").to_numpy(), batch.column("label").to_numpy()
                goals, scores = goals_of(batch), own @ tree.vectors.T
                floors, seen = np.full(goals.shape, np.inf), np.zeros((len(ids), tree.leaves), bool)
                for g in range(goals.shape[1]):
                    there = ~np.isnan(goals[:, g])
                    known = wanted(scores, tree.labels, tree.ids, labels, ids, goals[:, g])
                    least = np.partition(known, -count, axis=1)[:, -count] if known.shape[1] >= count else np.full(len(ids), -np.inf)
                    least = least if same_label else np.maximum(least, goals[:, g] * low / 100)
                    most = np.full(len(ids), np.inf) if same_label else goals[:, g] * high / 100
                    floors[there, g] = least[there]
                    # np.inf - np.inf is avoided: scores never exceed the product of lengths.
                    bound = np.sqrt((own * own).sum(1)) * tree.longest
                    seen[there] |= tree.reached(own, np.maximum(least, -bound), np.minimum(most, bound * (1 + SLACK) + 1))[there]
                line, leaf = np.nonzero(seen)
                times = blocks[leaf]
                line, leaf = np.repeat(line, times), np.repeat(leaf, times)
                block = np.arange(len(line)) - np.repeat(np.cumsum(times) - times, times)
                sent = batch.take(pa.array(line))
                columns = [pa.array(leaf, pa.int32()), pa.array(block, pa.int32()), pa.array(dealt(ids[line], chunks))]
                yield pa.RecordBatch.from_arrays([*columns, *sent.columns, pa.array(list(floors[line]), pa.list_(pa.float64()))], ["leaf", "block", "chunk", *batch.schema.names, "floors"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row to its leaf and block, once for every chunk of seekers."""
        for batch in batches:
            leaf, _ = tree.route(matrix(batch.column("vec"), width))
            block = dealt(batch.column("id").to_numpy(), blocks[leaf])
            for chunk in range(chunks):
                columns = [pa.array(leaf, pa.int32()), pa.array(block), pa.array(np.full(len(leaf), chunk), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["leaf", "block", "chunk", *batch.schema.names])

    def search(seekers: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if seekers.num_rows and rows.num_rows:
            vectors, ids, labels = matrix(rows["vec"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
            for at in range(0, seekers.num_rows, SLICE):
                some = seekers.slice(at, SLICE)
                own_ids, own_labels = some["id"].to_numpy(), some["label"].to_numpy()
                scores, goals = matrix(some["vec"], width) @ vectors.T, goals_of(some)
                floors = some["floors"].to_pylist()
                for g in range(goals.shape[1]):
                    floor = np.array([x[g] if g < len(x) else np.inf for x in floors])
                    fit = wanted(scores, labels, ids, own_labels, own_ids, goals[:, g])
                    line, place = first_rows(np.where(scores >= floor[:, None], fit, -np.inf), ids, count)
                    found.append((own_ids[line], np.full(len(line), g), ids[place], scores[line, place].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor_id", "goal", "id", "score"], [pa.array(c, pa.int64()) for c in columns])))

    head = "leaf int, block int, chunk int, id long, label long, vec array<long>"
    goals = "" if same_label else ", goals array<long>"
    sent = seekers.mapInArrow(send, f"{head}{goals}, floors array<double>")
    placed = rows.select("id", F.col("label").cast("long"), "vec").mapInArrow(place, head)
    keys = ["leaf", "block", "chunk"]
    return sent.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(search, "anchor_id long, goal long, id long, score long")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    columns: tuple[str, str, str] = ("vec_id", "embedding", "label"),
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` says which rows are anchors; ``columns`` names id, vector and
    label.  Components become ``floor(scale * x)``.  Each anchor's first
    ``positives`` other rows of its label are its positives.  For each, the
    first ``negatives`` rows of other labels follow whose scores lie within
    ``window`` per cent of the positive's.  Higher scores come first, then smaller ids.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, anchors, columns, scale)
    fitted = _fit(rows)
    if fitted is None:
        kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], kinds)
    seekers = rows.where("is_anchor").select("id", F.col("label").cast("long"), "vec")

    near = _compare(rows, seekers, fitted, True, positives, window)
    by_score = [F.col("score").desc(), F.col("id")]
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))).where(F.col("place") <= positives)
    path = scratch_path(spark, "positives")
    near.select("anchor_id", (F.col("place") - 1).cast("long").alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    near = spark.read.parquet(path)

    goals = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("goal", "positive_score"))).alias("goals"))
    seekers = seekers.join(goals.select(F.col("anchor_id").alias("id"), "goals.positive_score"), "id")
    seekers = seekers.select("id", "label", "vec", F.col("positive_score").alias("goals"))
    far = _compare(rows, seekers, fitted, False, negatives, window)
    far = far.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(*by_score))).where(F.col("rank") <= negatives)
    return far.join(near, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
