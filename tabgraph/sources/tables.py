"""JSON sources and stored table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType, array_file: bool = True) -> DataFrame:
    """Read JSON with a declared schema.

    ``array_file`` reads documents that hold one JSON array of objects (each
    file is then one split); large inputs should use JSON Lines instead.
    """
    return spark.read.json(path, schema=schema, multiLine=array_file, mode="FAILFAST")


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str, files_per_bucket: int = 4) -> DataFrame:
    """Store ``df`` as table ``table`` bucketed and sorted by ``key`` at ``path``.

    Later joins and aggregations on ``key`` with the same bucket count read the
    buckets in place instead of shuffling the table, and a lookup of one key
    value reads a single bucket.  Rows are dealt by bucket first, so a bucket has at
    most ``files_per_bucket`` files, and a frequent key is written by that many tasks.
    Returns the stored table.
    """
    bucket, part = F.pmod(F.hash(key), F.lit(buckets)), F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
    (
        df.repartition(buckets * files_per_bucket, bucket, part)
        .write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
