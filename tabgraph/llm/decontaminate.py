"""Benchmark decontamination with suffix arrays over the training texts.

Every Arrow batch of documents is a shard.  Its words become numbers, and a
suffix array sorts the shard's word positions by the text that follows them.
Each suffix of each benchmark item is then binary-searched in every shard, which gives
all places where its first ``window`` words occur and the longest verbatim
match from there.  Documents never leave their task, so nothing is shuffled and no
passage is too common.

Most suffixes of a large benchmark occur nowhere in a shard.  Hashes of the
documents' windows, looked up among those of the benchmark, tell which can, and only
those are searched.  The array holds the stretches that such windows cover.  So the
time for a shard hardly grows with the benchmark.

The benchmark is read in blocks of bounded size.  Each block is broadcast and
adds its matches to those of the blocks before.

Defined results: null and empty texts have no words and match nothing; a
benchmark item without words is ignored; items that share a text are all
reported; with an empty benchmark every document is clean.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.texts import each_text, fresh_name
from tabgraph.session import read_table

WINDOW = 10
#: Bytes of benchmark text that are broadcast at a time.
BLOCK_BYTES = 16 << 20
#: Words of a shard that are searched at a time; a longer document is one piece.
PIECE_WORDS = 4_000_000

#: Lower-cases A to Z, keeps digits and all non-ASCII bytes, and makes the rest a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

MATCH = ("doc_word", "n_words", "item_id", "item_word")
#: Multiplier of the window hashes.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

OVERLAP = "struct<n_words: bigint, hit: array<bigint>, items: array<string>, matches: array<struct<doc_word: bigint, n_words: bigint, item_id: string, item_word: bigint>>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text: lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Coded texts one after another, each with a 0 behind it, and where each one starts."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint32)
    for start, text in zip(starts, texts):
        out[start : start + len(text)] = text
    return out, starts


def window_hashes(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places from which ``width`` words follow without a 0, and a hash of those words."""
    size = max(0, len(words) - width + 1)
    total, whole = np.zeros(size, np.uint64), np.ones(size, bool)
    for nth in range(width):
        part = words[nth : nth + size]
        total = total * FACTOR + part
        whole &= part != 0
    places = np.flatnonzero(whole)
    return places, total[places]


@dataclass
class Windows:
    """The distinct windows of one width: ``hashes`` ascending, and for each the suffixes that begin with it."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    suffixes: np.ndarray


class SuffixArray:
    """The positions of ``words`` (0 parts texts) sorted by the words that follow, up to the next 0."""

    def __init__(self, words: np.ndarray, depth: int):
        rank, step = words.astype(np.int64), 1
        while step < depth:  # ranks by 2 * step words from ranks by step words
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            after[rank == 0] = 0
            pair = rank * (int(rank.max(initial=0)) + 1) + after
            rank = np.unique(pair, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.positions = order[words[order] != 0]
        self.data = words.astype(">u4").tobytes()

    def range(self, pattern: bytes) -> np.ndarray:
        """Positions where the word sequence ``pattern`` occurs."""

        def cut(at: int) -> bytes:
            return self.data[4 * at : 4 * at + len(pattern)]

        low = bisect_left(self.positions, pattern, key=cut)
        return self.positions[low : bisect_right(self.positions, pattern, low, key=cut)]


@dataclass
class TestItems:
    """Benchmark items as word numbers, their sorted suffixes and windows; 0 is kept for words that no item has."""

    ids: list[str]
    starts: np.ndarray
    numbers: dict[bytes, int]
    longest: int
    array: SuffixArray
    windows: dict[int, Windows]

    @classmethod
    def of(cls, rows: list[tuple[str, bytes | None]], window: int) -> TestItems:
        """An item with fewer words than ``window`` is one window."""
        numbers: dict[bytes, int] = {}
        split = [(i, w) for i, t in sorted(rows, key=lambda r: (r[0], r[1] or b"")) if (w := words_of(t))]
        text, starts = laid_out([np.array([numbers.setdefault(x, len(numbers) + 1) for x in w], np.uint32) for _, w in split])
        lengths = np.array([len(w) for _, w in split], np.int64)
        longest = int(lengths.max(initial=1))
        array, windows = SuffixArray(text, longest), {}
        for width in sorted({min(window, n) for n in lengths.tolist()}):
            hashes = np.zeros(len(text), np.uint64)
            places, own = window_hashes(text, width)
            hashes[places] = own
            wanted = np.zeros(len(text), bool)
            wanted[places if width == window else starts[lengths == width]] = True
            suffixes = array.positions[wanted[array.positions]]
            first = np.flatnonzero(np.r_[True, np.diff(hashes[suffixes]) != 0])
            order = np.argsort(hashes[suffixes[first]], kind="stable")
            last = np.r_[first[1:], len(suffixes)]
            windows[width] = Windows(hashes[suffixes[first]][order], first[order], last[order], suffixes)
        return cls([i for i, _ in split], starts, numbers, longest, array, windows)

    def item(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def longest_match(self, suffixes: np.ndarray, text: bytes) -> tuple[int, int]:
        """Of the sorted ``suffixes``, how many words the one that agrees longest with ``text`` shares with it, and where it is."""
        data, size = self.array.data, len(text)
        low = bisect_left(suffixes, text, key=lambda at: data[4 * at : 4 * at + size])
        best = (0, 0)
        for at in suffixes[max(0, low - 1) : low + 1].tolist():
            here = data[4 * at : 4 * at + size]
            differ = np.flatnonzero(np.frombuffer(here, ">u4") != np.frombuffer(text, ">u4", len(here) // 4))
            best = max(best, (int(differ[0]) if len(differ) else len(here) // 4, -at))
        return best[0], -best[1]


class Shard:
    """Coded words of some documents and the suffix array over the stretches that can match."""

    def __init__(self, coded: list[np.ndarray], items: TestItems):
        self.lengths = np.array([len(c) for c in coded], np.int64)
        text, self.starts = laid_out(coded)
        change, self.sought = np.zeros(len(text) + 1, np.int64), []
        for width, windows in items.windows.items():
            places, hashes = window_hashes(text, width)
            known = windows.hashes[np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)] == hashes
            places, hashes = places[known], np.unique(hashes[known])
            change[places] += 1
            change[places + width] -= 1
            for low, high in zip(np.searchsorted(windows.hashes, hashes), np.searchsorted(windows.hashes, hashes, side="right")):
                self.sought += [(width, windows.suffixes[windows.first[i] : windows.last[i]]) for i in range(low, high)]
        runs = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change[:-1]) > 0, 0])).reshape(-1, 2)
        sizes = runs[:, 1] - runs[:, 0] + 1  # with a 0 after it
        ends = np.cumsum(sizes)
        self.origin = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - ends + sizes, sizes)
        words = text[self.origin]
        words[ends - 1] = 0
        self.ends, self.array = ends - 1, SuffixArray(words, int(min(sizes.max(initial=1), items.longest)))

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def search(self, items: TestItems) -> tuple[np.ndarray, list[set[int]], list[list[tuple]]]:
        """Which words (by position) lie in an occurrence of a window, and each document's items and matches.

        The matches of a document ``(first word, words, item, first word there)`` hold all words hit: each is the
        longest from its place on, and the next one begins with the first window that reaches beyond it.
        """
        change = np.zeros(int((self.lengths + 1).sum()) + 1, np.int64)
        found: list[set[int]] = [set() for _ in self.lengths]
        held: dict[int, tuple[int, np.ndarray]] = {}
        for width, suffixes in self.sought:
            first = 4 * int(suffixes[0])
            places = self.array.range(items.array.data[first : first + 4 * width])
            at = self.origin[places]
            change[at] += 1
            change[at + width] -= 1
            holders = np.unique(items.item(suffixes)).tolist() if len(at) else []
            for doc in np.unique(self.document(at)).tolist():
                found[doc].update(holders)
            held.update(dict.fromkeys(places.tolist(), (width, suffixes)))
        matches: list[list[tuple]] = [[] for _ in self.lengths]
        reached = 0
        for place in sorted(held):
            width, suffixes = held[place]
            if place + width > reached:
                end = min(int(self.ends[np.searchsorted(self.ends, place)]), place + items.longest)
                length, there = items.longest_match(suffixes, self.array.data[4 * place : 4 * end])
                doc, item = int(self.document(self.origin[place])), int(items.item(there))
                matches[doc].append((int(self.origin[place] - self.starts[doc]), length, items.ids[item], int(there - items.starts[item])))
                reached = place + length
        return np.cumsum(change[:-1]) > 0, found, matches


def _shards(texts: Iterator[bytes | None], items: TestItems) -> Iterator[Shard]:
    number, coded, size = items.numbers.get, [], 0
    for text in texts:
        words = words_of(text)
        coded.append(np.fromiter((number(w, 0) for w in words), np.uint32, len(words)))
        size += len(words)
        if size >= PIECE_WORDS:
            yield Shard(coded, items)
            coded, size = [], 0
    if coded:
        yield Shard(coded, items)


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[TestItems]:
    """The benchmark in blocks of about ``block_bytes`` of text; one empty block if it has no rows."""
    rows, size, some = [], 0, False
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("item_id IS NOT NULL")
    for item_id, text in items.toLocalIterator():
        rows.append((item_id, bytes(text) if text is not None else None))
        size += len(text or b"")
        if size >= block_bytes:
            yield TestItems.of(rows, window)
            rows, size, some = [], 0, True
    if rows or not some:
        yield TestItems.of(rows, window)


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, name: str = "overlap") -> DataFrame:
    """``docs`` with a column ``name``: word count, spans of words hit, ids of the items found and longest matches.

    All columns stay, so a caller can report on the documents or drop the
    affected ones without a join.
    """
    out = docs.withColumn(name, F.lit(None).cast(OVERLAP))
    for block in benchmark_blocks(benchmark, window):
        out = out.mapInArrow(_add_overlap(docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")), out.schema)
    return out


def _add_overlap(shared, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            before, made = batch.column(batch.num_columns - 1), []
            for shard in _shards(each_text(batch.column(text)), items):
                hit, found, matches = shard.search(items)
                for start, length, held, own in zip(shard.starts, shard.lengths, found, matches):
                    old = before[len(made)].as_py() or {"hit": [], "items": [], "matches": []}
                    spans = old["hit"]
                    if held:
                        now = hit[start : start + length]
                        for a, b in zip(spans[::2], spans[1::2]):
                            now[a:b] = True
                        spans = np.flatnonzero(np.diff(np.r_[0, now, 0])).tolist()
                    listed = sorted([*map(tuple, map(dict.values, old["matches"])), *own])
                    made.append({"n_words": int(length), "hit": spans, "items": sorted({*old["items"], *(items.ids[i] for i in held)}), "matches": [dict(zip(MATCH, m)) for m in listed]})
            columns = [*batch.columns[:-1], pa.array(made, before.type)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat the benchmark: ``(doc_id, doc_word, n_words, item_id, item_word)``, words counted from 0.

    Together the matches of a document hold all its words that lie in a window of an item.  Each is the
    longest from its place on.  A passage that several items share is listed with one of them.
    """
    return find_overlap(docs.select("doc_id", "text"), benchmark, window).select("doc_id", F.inline("overlap.matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item, with all their columns."""
    name = fresh_name(docs, "overlap")
    return find_overlap(docs, benchmark, window, name).where(F.size(f"{name}.items") == 0).drop(name)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many words repeat benchmark passages, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_overlap(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "overlap.*")
    spans = F.transform("hit", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "matches",
    )
