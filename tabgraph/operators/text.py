"""Text search: positional postings, case-folded prefix match and proximity search.

Tokens are maximal runs of ASCII letters, ASCII digits or non-ASCII
characters, after ASCII capitals are lowered (non-ASCII letters keep their
case); every other character separates tokens.  Tokenising is one built-in
regular-expression call per document, so it runs inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.functions.scalars import ascii_lower

# A token: a run of lower-case ASCII letters, digits or non-ASCII characters.
TOKEN_PATTERN = r"[a-z0-9\P{ASCII}]+"
#: Postings in a block of a stored index, which one task sorts.
BLOCK_ROWS = 250_000


def build_postings(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """One row ``(term, id, pos)`` per token occurrence; ``pos`` is 0-based.

    Null or token-free texts give no rows.  The whole text is tokenised.
    """
    tokens = docs.select(
        F.col(id_col).alias("id"),
        F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0).alias("_toks"),
    )
    return tokens.select("id", F.posexplode("_toks").alias("pos", "term")).select(
        "term", "id", F.col("pos").cast("int").alias("pos")
    )


def write_index(postings: DataFrame, path: str, blocks: int | None = None) -> None:
    """Store postings under ``path``, ordered by term and cut into ``blocks`` of about equal size.

    Without a number, there are as many blocks as keep each at about ``BLOCK_ROWS``
    postings, so a task needs no more memory for a larger index.  A frequent term
    fills several blocks.  The directory, one row per block with its first and last
    term, tells a search which blocks to read.
    """
    order = ["term", "id", "pos"]
    blocks = blocks or postings.count() // BLOCK_ROWS + 1
    ordered = postings.repartitionByRange(blocks, *order).sortWithinPartitions(*order).withColumn("block", F.spark_partition_id())
    ordered.write.mode("errorifexists").partitionBy("block").parquet(f"{path}/postings")
    kept = postings.sparkSession.read.parquet(f"{path}/postings")
    kept.groupBy("block").agg(F.min("term").alias("first"), F.max("term").alias("last")).write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str, terms: Sequence[str] | None = None) -> DataFrame:
    """The stored postings of ``terms``, from their blocks alone, or of all terms."""
    postings = spark.read.parquet(f"{path}/postings")
    if terms is None:
        return postings.drop("block")
    wanted = [F.lit(t).between(F.col("first"), F.col("last")) for t in terms]
    blocks = spark.read.parquet(f"{path}/directory").where(reduce(or_, wanted)).select("block").collect()
    return postings.where(F.col("block").isin([r["block"] for r in blocks]) & F.col("term").isin(list(terms))).drop("block")


def prefix_match(docs: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix``, ASCII letters compared without case.

    A plain text prefix: leading white space is not skipped and ``Whenever``
    matches ``when``; non-ASCII characters must match exactly.
    """
    folded = prefix.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    head = F.left(F.col(text_col), F.lit(len(prefix)))
    return docs.where(ascii_lower(head) == F.lit(folded))


def near_search(postings: DataFrame, a: str, b: str, gap: int = 7) -> DataFrame:
    """Ids of documents where ``a`` and ``b`` occur with at most ``gap`` tokens between them.

    Either order counts: ``1 <= |pos_a - pos_b| <= gap + 1``.  Positions are
    cut into buckets of ``gap + 1``; an ``a`` occurrence is matched only to
    ``b`` occurrences in its own and the two neighbouring buckets of the same
    document, so the join is an equi-join on ``(id, bucket)`` and a long
    document with many occurrences never pairs all of them.
    """
    width = gap + 1
    pa = postings.where(F.col("term") == a).select(
        "id",
        F.col("pos").alias("pa"),
        F.explode(F.array(*[F.floor(F.col("pos") / width) + d for d in (-1, 0, 1)])).alias("bucket"),
    )
    pb = postings.where(F.col("term") == b).select(
        "id", F.col("pos").alias("pb"), F.floor(F.col("pos") / width).alias("bucket")
    )
    close = pa.join(pb, ["id", "bucket"]).where(F.abs(F.col("pa") - F.col("pb")).between(1, width))
    return close.select("id").distinct()
