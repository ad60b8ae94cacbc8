"""The training-corpus pipeline: raw documents in, token counts of the clean ones out.

Each stage gets the documents that the stage before kept and decides on whole
texts.  Every stage's result is written as Parquet and read back, so a lost
executor costs one stage at most and no stage repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabgraph.llm import bpe, decontaminate, exact_dedup, quality, simhash
from tabgraph.session import read_table, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return quality.drop_poor(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def count_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of each document."""
    return bpe.token_report(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("decontaminate", keep_untested),
    ("tokenize", count_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last stage's rows."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
