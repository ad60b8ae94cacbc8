"""Session helpers: table loading, shared scratch folders and lineage cuts.

Iterative jobs (PageRank, breadth-first search, tree growth) cut their lineage
with ``DataFrame.checkpoint``, which writes to the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster, so
it is read from the session and never invented there.  Only a local-mode
session without a configured folder (a test or a laptop run) gets a fresh
temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode."""
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running iterative jobs"
        )
    local = tempfile.mkdtemp(prefix="tabgraph-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tabgraph-scratch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return a DataFrame reading it back.

    Reliable checkpoints survive the loss of executors, unlike local checkpoints.
    The read-back relation does not record how ``df`` was partitioned, so a
    table that must stay co-partitioned across iterations (the PageRank link
    table) is persisted instead, and its short lineage is the recovery path.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Unlike a checkpoint, the stored table has a known size, by which Spark
    chooses how to join it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
