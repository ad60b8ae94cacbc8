"""Exact deduplication against an index of digests seen before.

Texts count as equal when they agree after every run of white space is
replaced by one space.  Distinct digests of earlier documents are kept in a
minimal perfect hash: ``n`` digests fill exactly ``n`` slots, and a slot holds
the full digest, the id of the document that stays and the number of copies.
A lookup computes one slot and compares all digest bytes, so it never takes a
new text for an old one.  Digests that are not in the index are grouped among
themselves.

The index is cut into shards by digest, each of a bounded number of digests.
Copies are counted before they are shuffled, so a text that makes up a third
of the table reaches its shard as one row from each task.

Defined results: a null text counts as empty; repeated rows are copies of each
other; the smallest non-null ``doc_id`` stays; an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.texts import fresh_name
from tabgraph.session import cut_lineage, read_table

SHARD_DIGESTS = 5_000
INDEX_SCHEMA = "shard long, levels binary, ranks binary, digests binary, keep_ids binary, copies binary"


def text_digest(text: str = "text"):
    """SHA-256 of the text with each run of white space replaced by one space, as hex."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest (rows of four 64-bit words), different on each level."""
    mixed = (digests[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash: every one of ``n`` distinct digests has its own slot below ``n``.

    On each level the digests that are alone at their place keep it; the rest
    try again on the next level.  The slot is the number of taken places before
    the digest's own, over all levels.
    """

    def __init__(self, taken: list[np.ndarray]):
        self.taken = taken
        self.before = np.cumsum([0, *(t.sum() for t in taken)])
        self.rank = [np.cumsum(t) - 1 for t in taken]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        taken, left = [], digests
        while len(left):
            size = 2 * len(left)
            places = _places(left, len(taken), size)
            alone = np.bincount(places, minlength=size) == 1
            taken.append(alone)
            left = left[~alone[places]]
        return cls(taken)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that find no taken place and so are new."""
        found = np.full(len(digests), -1, np.int64)
        open_ = np.arange(len(digests))
        for level, taken in enumerate(self.taken):
            places = _places(digests[open_], level, len(taken))
            hit = taken[places]
            found[open_[hit]] = self.before[level] + self.rank[level][places[hit]]
            open_ = open_[~hit]
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _words(rows["digest"])
    table = PerfectHash.build(digests)
    order = np.argsort(table.slots(digests))
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]],
        "levels": [np.array([len(t) for t in table.taken], np.int64).tobytes()],
        "ranks": [np.packbits(np.concatenate(table.taken)).tobytes()],
        "digests": [digests[order].tobytes()],
        "keep_ids": [rows["keep_id"].to_numpy(np.int64)[order].tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
    })


def _look_up_shard(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = new[["digest", "copies"]].assign(keep_id=new["keep_id"].astype("Int64"), known=False)
    if len(new) and len(index):
        row = index.iloc[0]
        sizes = np.frombuffer(row["levels"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["ranks"], np.uint8), count=int(sizes.sum())).astype(bool)
        table = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]))
        digests = _words(new["digest"])
        slots = table.slots(digests)
        same = (slots >= 0) & (np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)[slots] == digests).all(axis=1)
        out.loc[same, "keep_id"] = np.frombuffer(row["keep_ids"], np.int64)[slots[same]]
        out["known"] = same
    return out[["digest", "keep_id", "copies", "known"]]


def digest_groups(ids: DataFrame) -> DataFrame:
    """One row per distinct digest of ``ids(doc_id, digest)``: the smallest id and the number of copies."""
    return ids.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The digest index of :func:`digest_groups` rows, one row per shard, to store and look up later."""
    return _sharded(groups, shards).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)


def look_up(index: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """Find the digests of ``groups`` in ``index``: ``known`` ones get the ``keep_id`` stored there."""
    new = _sharded(groups, shards).groupBy("shard")
    return new.cogroup(index.groupBy("shard")).applyInPandas(
        _look_up_shard, "digest binary, keep_id long, copies long, known boolean"
    )


def deduplicate(ids: DataFrame, past: DataFrame) -> DataFrame:
    """Groups of equal texts over ``past`` and the new ``ids``, both ``(doc_id, digest)``.

    ``past`` goes into the index and its documents win over new ones.  Returns
    ``(digest, keep_id, copies)`` for every distinct digest of the two.
    """
    old, new = digest_groups(past), digest_groups(ids)
    size = past.count() + ids.count()
    shards = 1 + size // SHARD_DIGESTS
    named = old.where(F.col("keep_id").isNotNull())
    found = look_up(build_index(named, shards), new, shards)
    everything = old.unionByName(found.drop("known"))
    return everything.groupBy("digest", "keep_id").agg(F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Equal texts of one table: its lower half by ``doc_id`` is indexed, the rest looked up.

    Returns ``(doc_id, digest, keep_id, copies)``, one row per row of ``docs``.
    """
    ids = cut_lineage(docs.select("doc_id", F.unhex(text_digest()).alias("digest")))
    middle = ids.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_past = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = deduplicate(ids.where(~is_past), ids.where(is_past))
    return ids.join(groups, "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    digest, key = fresh_name(docs, "digest"), fresh_name(docs, "key")
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    winners = exact_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    winners = winners.select(F.lower(F.hex("digest")).alias(digest), id_key.alias(key)).distinct()
    marked = docs.withColumn(digest, text_digest()).withColumn(key, id_key)
    return marked.join(winners, [digest, key], "left_semi").dropDuplicates([digest, key]).select(*docs.columns)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts, and the group's size."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
