"""Language-model scores by prediction by partial matching over a byte-context trie.

A text is scored as its lower-cased words and one end sign.  The model predicts
each byte of a word, and the word's end, from up to ``DEPTH`` bytes before it
within the word.  Where a context has never been followed by the byte, it
escapes to the next shorter context with the probability that method C of the
published algorithm gives, and bytes that the longer context knows are
excluded there.

The longest context is the word so far as a whole, for which the word's own
count stands.  It is blended with the trie's prediction by the weight of an
escape, the number of distinct words: ``(count + kinds * trie) / (total +
kinds)``.  The trie learns every word of the training texts as often as they have it.

The model adapts to each text as it reads it.  The words that the text has had
so far are one more context, blended in the same way: ``(times before + kinds
before * model) / (words before + kinds before)``.  So a text pays in full only
for the first use of a name or a term, and a text in a rare language or on a
narrow subject soon gets the values that suit it.

The trie keeps every sequence it learns, so it grows with the corpus.  It is a
table keyed by context, to which the distinct sequences of the words are joined;
no task holds more of it than these need.

Before that last blend, a word's code length depends on the word alone.  So the
texts are cut into shards with a word list each; the distinct words of the whole corpus are
counted and coded once; and every shard gets back the values of its own words.
Words travel once per shard, not once per occurrence, so the commonest word
costs one row from each shard.

Defined results: a null or empty text is just the end sign; rows with a null
``doc_id`` count as training texts; equal rows get equal scores; without any
training text all bytes are equally likely.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.texts import each_text
from tabgraph.session import cut_lineage, read_table, scratch_path

#: Bytes of text in a shard.
SHARD_BYTES = 12 << 20
#: Parts words in the trie, as a space does in the text; the end sign is a byte no word can have.
GAP, STOP = 0x20, 0x0A
#: Bytes of context.
DEPTH = 5
#: Words in a list of the vocabulary, words handled at once, and sequences valued together.
LIST_WORDS, SLICE_WORDS, GROUP_SEQUENCES = 500_000, 100_000, 200_000
STOP_SEQUENCE = int.from_bytes(bytes([GAP] * DEPTH + [STOP]), "big")

SHARD_SCHEMA = "shard long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, codes binary, words array<string>, counts array<long>"
LIST_SCHEMA = "part long, words array<string>, counts array<long>"
RESULT_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, word_log double"


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Level:
    """The trie's contexts of one length: what follows each of them, how often, and of how many kinds."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, shorter: Level | None):
        order = np.argsort(sequences)
        self.sequences, self.counts = sequences[order], counts[order].astype(float)
        self.contexts, at, self.kinds = np.unique(self.sequences >> 8, return_index=True, return_counts=True)
        self.totals = np.add.reduceat(self.counts, at) if len(at) else np.zeros(0)
        if shorter is not None and len(at):  # how often the shorter context is followed by the same bytes
            places, _ = find(shorter.sequences, self.sequences & shorter.mask)
            self.excluded = np.add.reduceat(shorter.counts[places], at)
        else:
            self.excluded = np.zeros(len(at))
        self.mask = 255 if shorter is None else (shorter.mask << 8) | 255


class ContextTrie:
    """Predicts a byte from those before it; ``levels`` have the contexts by length, the empty one first."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def logs(self, sequences: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each sequence after the bytes before it."""
        size = len(sequences)
        result, reach = np.full(size, np.nan), np.zeros(size)
        known_total, known_kinds = np.zeros(size), np.zeros(size)
        for level in reversed(self.levels):
            context, there = find(level.contexts, (sequences & level.mask) >> 8)
            if not there.any():
                continue
            place, seen = find(level.sequences, sequences & level.mask)
            total = level.totals[context] - known_total
            kinds = level.kinds[context] - known_kinds
            open_ = there & np.isnan(result) & (kinds > 0)
            now = open_ & seen
            result[now] = reach[now] + np.log10(level.counts[place[now]] / (total + kinds)[now])
            escape = open_ & ~seen
            reach[escape] += np.log10((kinds / np.maximum(total + kinds, 1))[escape])
            known_total = np.where(there, level.excluded[context], 0)
            known_kinds = np.where(there, level.kinds[context], 0)
        return np.where(np.isnan(result), reach - np.log10(np.maximum(256 - known_kinds, 1)), result)


def sequences_of(words: list[bytes]) -> np.ndarray:
    """Each byte of the words, and each end, behind the ``DEPTH`` bytes before it in the word (gaps at its start)."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    inside = np.arange(len(data)) - np.repeat(word_starts(words), [len(w) + 1 for w in words])
    result = data.copy()
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), GAP)
        before[back:] = data[:-back]
        result |= np.where(inside >= back, before, GAP) << (8 * back)
    return result


def word_starts(words: list[bytes]) -> np.ndarray:
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return np.cumsum(sizes) - sizes


def is_held_out(folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's checksum leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _cut_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row() -> pa.RecordBatch:
        columns = [[uuid.uuid4().int >> 65], [ids], [held], [sizes], [b"".join(codes)], [[w.decode() for w in numbers]], [counts]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "doc_ids", "held_out", "sizes", "codes", "words", "counts"])

    ids, held, sizes, codes, numbers, counts, size = [], [], [], [], {}, [], 0
    for batch in batches:
        for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), each_text(batch.column(2))):
            words = (text or b"").lower().split()
            found = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            counts.extend([0] * (len(numbers) - len(counts)))
            if not out:
                for code, n in zip(*(x.tolist() for x in np.unique(found, return_counts=True))):
                    counts[code] += n
            ids.append(doc_id), held.append(out), sizes.append(len(words)), codes.append(found.tobytes())
            size += len(text or b"")
            if size >= SHARD_BYTES:
                yield row()
                ids, held, sizes, codes, numbers, counts, size = [], [], [], [], {}, [], 0
    if ids:
        yield row()


def _cut_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``(word, count)`` into rows of ``LIST_SCHEMA``."""

    def row() -> pa.RecordBatch:
        columns = [pa.concat_arrays([b.column(i) for b in held]) for i in (0, 1)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), *lists], ["part", "words", "counts"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LIST_WORDS:
            yield row()
            held = []
    if sum(map(len, held)):
        yield row()


def slices(words: list[bytes]) -> Iterator[list[bytes]]:
    for at in range(0, len(words), SLICE_WORDS):
        yield words[at : at + SLICE_WORDS]


def _list_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct sequences of each list, and how often the training texts have them."""
    for batch in batches:
        for part, words, counts in zip(*batch.columns):
            found, times = [], iter(np.split(counts.values.to_numpy(), range(SLICE_WORDS, len(counts.values), SLICE_WORDS)))
            for some in slices(list(each_text(words.values))):
                sequences, at = np.unique(sequences_of(some), return_inverse=True)
                found.append((sequences, np.bincount(at, np.repeat(next(times), [len(w) + 1 for w in some]))))
            distinct, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([f[1] for f in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), part.as_py())), pa.array(distinct), pa.array(n)], ["part", "sequence", "n"])


def _group_logs(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Values of the ``asked`` sequences by the part of the trie that their contexts need."""
    levels: list[Level] = []
    paths, n = known["path"].to_numpy(np.int64), known["n"].to_numpy()
    for depth in range(DEPTH + 1):
        mark = 256 ** (depth + 1)
        own = (paths >= mark) & (paths < 2 * mark)
        levels.append(Level(paths[own] - mark, n[own], levels[-1] if levels else None))
    sequences = asked["sequence"].to_numpy(np.int64)
    return pd.DataFrame({"sequence": sequences, "log": ContextTrie(levels).logs(sequences)})


def sequence_logs(sequences: DataFrame, ends: int = 1) -> DataFrame:
    """``(sequence, log)`` for each of ``sequences(sequence, n)`` and the end sign, by the trie of those with a count.

    ``ends`` is how often the end sign was learnt.

    The trie is a table with a row for each context and byte after it.  A path is
    the last bytes of a sequence behind a 1, which tells paths of different length
    apart.  Sequences with like contexts are valued together, so that they share
    the rows they need.
    """
    stops = sequences.sparkSession.createDataFrame([(STOP_SEQUENCE, ends)], "sequence long, n long")
    whole = cut_lineage(sequences.select("sequence", "n").unionByName(stops).groupBy("sequence").agg(F.sum("n").alias("n")))
    groups = whole.count() // GROUP_SEQUENCES + 1
    nearest_first = [F.shiftright("sequence", 8 * back).bitwiseAND(F.lit(255)) for back in range(1, DEPTH + 1)]
    asked = cut_lineage(whole.repartitionByRange(groups, *nearest_first, "sequence").select(F.spark_partition_id().alias("group"), "sequence"))
    paths = F.explode(F.array(*[F.col("sequence").bitwiseAND(F.lit(256 ** (k + 1) - 1)) + F.lit(256 ** (k + 1)) for k in range(DEPTH + 1)])).alias("path")
    trie = whole.where("n > 0").select(paths, "n").groupBy("path").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("path", 8))
    needed = asked.select("group", paths).select("group", F.shiftright("path", 8).alias("context")).distinct()
    known = needed.join(trie, "context").select(F.col("group").alias("to_group"), "path", "n")
    return cut_lineage(asked.groupBy("group").cogroup(known.groupBy("to_group")).applyInPandas(_group_logs, "sequence long, log double"))


def adapted_logs(codes: np.ndarray, sizes: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each word given its text so far, and that of the escape before each text's end.

    ``codes`` numbers the words of all texts in a row, ``sizes`` gives the texts'
    lengths, and ``logs`` the model's value of each word.
    """
    starts = np.cumsum(sizes) - sizes
    keys = np.repeat(np.arange(len(sizes)), sizes) * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(keys, kind="stable")
    group = np.flatnonzero(np.diff(keys[order], prepend=-1))
    times = np.empty(len(codes), np.int64)
    times[order] = np.arange(len(codes)) - np.repeat(group, np.diff(group, append=len(codes)))
    new = np.append(0, np.cumsum(times == 0))
    before = np.arange(len(codes)) - np.repeat(starts, sizes)
    kinds = new[:-1] - np.repeat(new[starts], sizes)
    escape = np.log10(np.maximum(kinds, 1) / np.maximum(before + kinds, 1)) + logs
    known = np.log10(np.maximum(times, 1) + kinds * 10.0**logs) - np.log10(np.maximum(before + kinds, 1))
    kinds_at_end = new[starts + sizes] - new[starts]
    return np.where(times > 0, known, escape), np.log10(np.maximum(kinds_at_end, 1) / np.maximum(sizes + kinds_at_end, 1))


def _add_up(shard: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    """Sum the values of its words over each document of a shard."""
    row = shard.iloc[0]
    codes, sizes = np.frombuffer(row["codes"], np.int32), np.asarray(row["sizes"], np.int64)
    ends = np.cumsum(sizes)

    def each(values: np.ndarray) -> np.ndarray:
        by_word = np.zeros(len(words) + 1)
        by_word[words["place"].to_numpy()] = values
        return by_word[codes]

    def sums(values: np.ndarray) -> np.ndarray:
        running = np.append(0.0, np.cumsum(values))
        return running[ends] - running[ends - sizes]

    count = words["count"].to_numpy(float)
    adapted, end = adapted_logs(codes, sizes, each(words["word_log"].to_numpy(float)))
    return pd.DataFrame({
        "doc_id": pd.array(list(row["doc_ids"]), "Int64"),
        "held_out": list(row["held_out"]),
        "n_tokens": sizes,
        "n_known": np.rint(sums(each(count > 0))).astype(np.int64),
        "known_log": sums(each(np.log10(count + 1))),
        "word_log": sums(adapted) + end,
    })


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` by a model of those that are not ``held_out``.

    ``base_score`` is the log10 probability under add-one word counts, ``score``
    the one under the context trie as it adapts to the text.
    """
    spark = docs.sparkSession
    shard_path, word_path = scratch_path(spark, "word-shards"), scratch_path(spark, "vocabulary")
    texts_in = docs.select("doc_id", held_out.alias("held_out"), "text")
    texts_in.mapInArrow(_cut_shards, SHARD_SCHEMA).write.parquet(shard_path, compression="zstd")
    shards = spark.read.parquet(shard_path)
    texts = shards.select(F.sum(F.size(F.filter("held_out", lambda x: ~x)))).first()[0] or 0
    listed = shards.select("shard", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "_"))
    listed = listed.select("shard", "place", F.col("_.words").alias("word"), F.col("_.counts").alias("count"))
    counted = listed.groupBy("word").agg(F.sum("count").alias("count"))
    counted.mapInArrow(_cut_lists, LIST_SCHEMA).write.parquet(word_path)
    vocabulary = spark.read.parquet(word_path)
    in_list = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n), F.size(F.filter("counts", lambda n: n > 0))
    words, kinds = vocabulary.agg(*map(F.sum, in_list)).first()
    total, kinds = (words or 0) + texts, (kinds or 0) + (texts > 0)
    sequences = vocabulary.mapInArrow(_list_sequences, "part long, sequence long, n long")
    logs = sequence_logs(sequences, max(texts, 1))
    stop_log = logs.where(F.col("sequence") == STOP_SEQUENCE).first()["log"]

    def blend(count: np.ndarray, log: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):  # a count of 0 adds nothing
            sum_log = np.logaddexp(np.log(count), np.log(max(kinds, 1)) + log * np.log(10)) / np.log(10)
        return sum_log - np.log10(total + max(kinds, 1))

    def code(lists: pa.Table, known: pa.Table) -> pa.Table:
        words, counts = (lists.column(c).combine_chunks().values for c in ("words", "counts"))
        order = np.argsort(known.column("sequence").to_numpy())
        keys, values = known.column("sequence").to_numpy()[order], known.column("log").to_numpy()[order]
        sums = [np.add.reduceat(values[np.searchsorted(keys, sequences_of(some))], word_starts(some)) for some in slices(list(each_text(words)))]
        return pa.table({"word": words, "count": counts, "word_log": pa.array(blend(counts.to_numpy(), np.concatenate(sums)), pa.float32())})

    of_list = sequences.select("part", "sequence").join(logs, "sequence").select("part", "sequence", "log")
    valued = vocabulary.groupBy("part").cogroup(of_list.groupBy("part")).applyInArrow(code, "word string, count long, word_log float")
    own = listed.select("shard", "place", "word").join(valued, "word").select("shard", "place", "count", "word_log")
    texts_of = spark.read.parquet(shard_path).select("shard", "doc_ids", "held_out", "sizes", "codes")
    found = texts_of.groupBy("shard").cogroup(own.groupBy("shard")).applyInPandas(_add_up, RESULT_SCHEMA)
    stop_known, n_tokens = int(texts > 0), F.col("n_tokens") + 1
    spread = float(np.log10(total + kinds + 1))  # one more kind for all unknown words
    return found.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + stop_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + float(np.log10(texts + 1)) - n_tokens * spread).alias("base_score"),
        (F.col("word_log") + float(blend(texts, stop_log))).alias("score"),
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a seventh of them is held out of training."""
    return score_texts(read_table(spark, data_dir, "documents"), is_held_out())
