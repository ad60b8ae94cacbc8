"""Packing tokenised documents into as few training sequences of one length as possible.

What fits with what depends on lengths alone, and there are at most as many
lengths as a sequence has places.  So the plan is made from the count of each
length and names ranks: "the 300th to 900th piece of 700 tokens go to sequences
40 to 640, at place 1300".  Its size does not grow with the corpus.  Pieces then
look up their place by length and rank.

The plan first pairs large pieces, those above a third of a sequence, of which
two fit at most: from the longest on, each gets the longest partner that fits.
Smaller pieces follow, longest first, each into the sequence with the least
room that still holds it.

Ranks come from counters within each task, which are written with the pieces,
plus the counts of the tasks before.  A length that a third of all pieces share
is thus numbered in many tasks.

Defined results: a null or empty text is one piece with the end token alone; rows
that share a ``doc_id`` are packed each; no documents give no sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tabgraph.llm.bpe import byte_letters
from tabgraph.llm.texts import each_text, fresh_name
from tabgraph.session import read_table, scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0
#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces are handed on in batches of about so many tokens.
BATCH_TOKENS = 1 << 20


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level vocabulary whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {ord(letter): value for value, letter in enumerate(byte_letters())}
    ranks = {t.translate(byte).encode("latin-1"): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's tokens and its end token.

    Documents longer than ``capacity`` are cut into pieces of that length; the
    first piece takes what is left over.  ``ids`` are little-endian 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(path).encode_to_numpy
        for batch in batches:
            rows, tokens = [], 0
            for at, text in enumerate(each_text(batch.column(1))):
                ids = np.append(encode((text or b"").decode(), allowed_special="all"), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((at, piece, start, stop - start, ids[start:stop].tobytes()))
                    tokens += stop - start
                    if tokens >= BATCH_TOKENS:
                        yield made(batch, rows)
                        rows, tokens = [], 0
            yield made(batch, rows)

    def made(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        at, *values = zip(*rows) if rows else [()] * 5
        arrays = [pa.array(v, kind) for v, kind in zip(values, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int32())), *arrays], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Runs of pieces ``(length, first rank, first sequence, pieces a sequence, place)``, sorted.

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    left, ranks, runs, sequences = counts.astype(np.int64), np.zeros(capacity + 1, np.int64), [], 0
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, how many

    def put(length: int, pieces: int, first: int, each: int, room: int) -> None:
        runs.append((length, ranks[length], first, each, capacity - room))
        ranks[length] += pieces
        left[length] -= pieces

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            own, left[length] = left[length], left[length] - 1  # no piece is its own partner
            partners = np.flatnonzero(left[third + 1 : min(length, capacity - length) + 1])
            left[length] = own
            if not len(partners):
                number, room = own, capacity - length
                put(length, own, sequences, 1, capacity)
            elif (other := third + 1 + int(partners[-1])) == length:
                number, room = own // 2, capacity - 2 * length
                put(length, 2 * number, sequences, 2, capacity)
            else:
                number, room = min(own, left[other]), capacity - length - other
                put(length, number, sequences, 1, capacity)
                put(other, number, sequences, 1, capacity - length)
            rooms[room].append((sequences, number))
            sequences += number

    for length in range(third, 0, -1):
        room = length
        while left[length]:
            while room < capacity and not rooms[room]:
                room += 1
            each = room // length
            if not rooms[room]:
                number = -(-left[length] // each)
                rooms[room].append((sequences, number))
                sequences += number
            first, number = rooms[room].pop()
            if left[length] < each:
                each = left[length]
            filled = min(number, left[length] // each)
            put(length, filled * each, first, each, room)
            rooms[room - each * length].append((first, filled))
            if filled < number:
                rooms[room].append((first + filled, number - filled))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by their column ``length`` (1 to ``capacity``).

    All other columns are kept, so pieces that carry their ids give whole
    sequences when sorted by these two, which replace columns of the same names.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spark, names, fields = pieces.sparkSession, pieces.columns, pieces.schema.fields
    task, nth, before = (fresh_name(pieces, c) for c in ("task", "nth", "before"))
    at = names.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(at).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), own, np.int32)), pa.array(ranks)], [*names, task, nth])

    path = scratch_path(spark, "pieces")
    pieces.mapInArrow(number, StructType([*fields, StructField(task, IntegerType()), StructField(nth, LongType())])).write.parquet(path)
    numbered = spark.read.parquet(path)
    sizes = numbered.groupBy("length", task).agg((F.max(nth) + 1).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = plan_sequences(counts, capacity)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    earlier = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", task, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    ranked = numbered.join(sizes, ["length", task]).select(*[f"`{c}`" for c in names], (F.col(nth) + F.col(before)).alias(nth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column(at).to_numpy(), batch.column(len(names)).to_numpy()
            _, rank, first, each, offset = runs[np.searchsorted(keys, (lengths << 48) + ranks, side="right") - 1].T
            sequence, turn = np.divmod(ranks - rank, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(first + sequence), pa.array(offset + turn * lengths)], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
