"""Preference examples from pairs of conversations: one shared prompt, two masked completions.

The turns that a chosen and a rejected conversation have in common from the
start on are the prompt and are rendered once.  What follows is the completion
of each side, as pieces of text with a flag that tells whether to learn them:
only what the assistant says is learned, not role headers or other turns.

Everything is made of DataFrame functions.  Each pair is one example in one row, as
trainers read it, so a task holds one pair of conversations at a time.

Defined results: a null text is empty and a null role is ``user``; equal rows
for one turn count once, and different ones all stay, ordered by role and text;
turns without a number come first; a turn that only one side has differs; two
equal conversations are all prompt with empty completions; turn markers inside a
text or role are broken up, and line breaks in a role are spaces, so that neither can
pass for a turn; rows without a ``pair_id`` form a pair; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _turns(df: DataFrame, side: str) -> DataFrame:
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return df.select("pair_id", F.lit(side).alias("side"), said.alias("said"))


def _harmless(text: Column) -> Column:
    """``text`` without anything that reads as a marker."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _pieces(said: Column) -> Column:
    """A turn as two pieces: its header, and its text with the end marker."""
    role = F.translate(_harmless(said["role"]), "\r\n", "  ")
    header = F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("learn"))
    body = F.struct(F.concat(_harmless(said["text"]), F.lit(f"{END}\n")).alias("text"), (said["role"] == LEARNED_ROLE).alias("learn"))
    return F.array(header, body)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One preference example per pair, from two tables ``(pair_id, turn, role, text)``.

    Returns ``(pair_id, prompt, chosen, rejected)``; the completions are arrays of
    ``(text, learn)`` whose texts, joined, follow the prompt.
    """
    both = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected")).distinct()
    sides = [F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("said")))).alias(side) for side in ("chosen", "rejected")]
    pairs = both.groupBy("pair_id").agg(*sides)
    parting = F.transform(F.arrays_zip("chosen", "rejected"), lambda t, i: F.when(~t["chosen"].eqNullSafe(t["rejected"]), i))
    pairs = pairs.withColumn("shared", F.coalesce(F.array_min(parting), F.size("chosen")))

    def completion(side: str) -> Column:
        return F.flatten(F.transform(F.slice(side, F.col("shared") + 1, F.size(side)), _pieces)).alias(side)

    prompt = F.flatten(F.transform(F.slice("chosen", F.lit(1), F.col("shared")), _pieces))
    return pairs.select("pair_id", F.array_join(prompt["text"], "").alias("prompt"), completion("chosen"), completion("rejected"))
