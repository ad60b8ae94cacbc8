"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A text's 64-bit fingerprint takes each bit from the majority of its hashed
word shingles, so texts with few edits differ in few bits.  Two fingerprints
are linked when at most ``radius`` bits differ, and documents that a chain of
links joins form one group.

Distinct fingerprints are cut into shards that share some of their bits.  With
``radius + 2`` blocks of bits, two linked fingerprints agree on at least two
whole blocks, so every link lies inside a shard of one pair of blocks and none
is lost.  Each shard is a BK-tree: a child hangs on its parent by their integer
Hamming distance, and a search follows only the edges within the radius.  A
search also takes what it finds out of the tree, so a shard full of near
copies empties after few searches instead of comparing all pairs.

Defined results: texts without words, null or empty, have fingerprint zero and
are linked like any other; equal texts share a fingerprint; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.texts import fresh_name, map_texts
from tabgraph.operators.components import connected_components
from tabgraph.session import cut_lineage, read_table, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    A to Z count as lower-case; words are parted by white space.  A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    width = min(shingle_words, len(words))
    digest, total = xxhash.xxh64_intdigest, len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        spans = zip(starts[at : min(at + BLOCK, total)], ends[at + width - 1 :])
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


class BKTree:
    """Distinct 64-bit values, each child keyed by its Hamming distance to the parent."""

    def __init__(self, values: Iterable[int]):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        self.inside: list[int] = []  # values left in the subtree
        self.left: list[bool] = []
        for value in values:
            self._insert(value)

    def _insert(self, value: int) -> None:
        new, at = len(self.values), -1
        if new:
            at = 0
            while (edge := (self.values[at] ^ value).bit_count()) in self.children[at]:
                at = self.children[at][edge]
            self.children[at][edge] = new
        self.values.append(value)
        self.children.append({})
        self.parent.append(at)
        self.inside.append(0)
        self.left.append(True)
        self._count(new, 1)

    def _count(self, at: int, change: int) -> None:
        while at >= 0:
            self.inside[at] += change
            at = self.parent[at]

    def take(self, value: int, radius: int) -> list[int]:
        """Remove and return the values within ``radius`` bits of ``value``."""
        found, open_ = [], [0]
        while open_:
            at = open_.pop()
            if not self.inside[at]:
                continue
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius and self.left[at]:
                self.left[at] = False
                self._count(at, -1)
                found.append(self.values[at])
            children = self.children[at]
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_.append(children[edge])
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join every value of a shard to those it is connected with inside the shard."""
    tree = BKTree(values)
    for value in values:
        if not tree.inside[0]:
            return
        reached = [x for x in tree.take(value, radius) if x != value]
        while reached:
            near = reached.pop()
            yield value, near
            reached += tree.take(near, radius)


def block_masks(radius: int) -> list[int]:
    """Bit masks of all pairs of ``radius + 2`` blocks; values within the radius agree on one of them."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_of_sorted_shards(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in _with_end(batches):
            rows = rest if batch is None else np.concatenate([rest, np.column_stack(batch.columns)])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            if batch is not None:  # the last shard may go on in the next batch
                rest, starts, ends = rows[starts[-1] :], starts[:-1], ends[:-1]
            shared = ends - starts > 1
            links = [
                (_signed(a), _signed(b))
                for s, e in zip(starts[shared], ends[shared])
                for a, b in shard_links(rows[s:e, 2].view(np.uint64).tolist(), radius)
            ]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``prints(print)`` within ``radius`` bits."""
    keys = [F.struct(F.lit(i).cast("long").alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("shared")) for i, m in enumerate(block_masks(radius))]
    shards = prints.select(F.explode(F.array(*keys)).alias("key"), "print").select("key.mask", "key.shared", "print")
    dealt = shards.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return dealt.mapInArrow(_links_of_sorted_shards(radius), "a long, b long")


def _lowest_in_group(docs: DataFrame, keep: list[str], rank: Column, shingle_words: int, radius: int) -> DataFrame:
    """The columns ``keep`` of each row with its fingerprint ``print`` and the least ``rank`` of its near-duplicate group."""

    def fingerprints():
        return lambda texts: ((fingerprint(text, shingle_words),) for text in texts)

    prints = cut_lineage(map_texts(docs, keep, fingerprints, {"print": "long"}))
    firsts = prints.groupBy("print").agg(F.min(rank).alias("first"))
    components = connected_components(fingerprint_links(firsts.select("print"), radius), "a", "b")
    grouped = firsts.join(components, firsts["print"] == components["node"], "left")
    grouped = cut_lineage(grouped.select("print", "first", F.coalesce("component", "print").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("lowest"))
    return prints.join(grouped.join(lowest, "component").select("print", "lowest"), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, print, component_id)`` for each row: the fingerprint and the group's smallest ``doc_id``."""
    found = _lowest_in_group(docs, ["doc_id"], F.col("doc_id"), shingle_words, radius)
    return found.select("doc_id", "print", F.col("lowest").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest ``doc_id``.

    Rows are told apart by numbers that are stored with them, so rows that share a
    ``doc_id`` or have none are judged like others.  A row without one stays only if no row of its group has one.
    """
    row = fresh_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row"))
    found = _lowest_in_group(rows, ["doc_id", row], rank, shingle_words, radius)
    dropped = stored(found.where(F.col(row) != F.col("lowest.row")).select(row), "near-duplicates")
    return rows.join(dropped, row, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its fingerprint in hex and the smallest ``doc_id`` of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
