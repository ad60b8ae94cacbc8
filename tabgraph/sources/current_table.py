"""Current-state tables: the newest row of each key, from all versions ever stored.

New versions are only appended, by a Parquet write or a stream's Parquet sink, and
reading keeps the newest one of each key.  Rows may arrive in any order, and rows
stored twice change nothing, so a job that was stopped anywhere is simply run
again.  When many old versions make reads slow, :func:`rewrite_current` stores
the current rows as a new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabgraph.operators.relational import newest_per_key


def append_versions(rows: DataFrame, path: str, key: str, version: Sequence[str]) -> None:
    """Add ``rows`` to the table at ``path``, of each key the newest one only."""
    newest_per_key(rows, key, version).write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, schema: T.StructType, key: str, version: Sequence[str]) -> DataFrame:
    """One row per ``key`` of the table at ``path``: the greatest by the columns ``version``.

    The choice is a partial aggregate, so a key updated very often is no hot spot.
    """
    return newest_per_key(spark.read.schema(schema).parquet(path), key, version)


def rewrite_current(current: DataFrame, new_path: str) -> None:
    """Store the current rows as a table of their own, which later versions can be added to."""
    current.write.mode("errorifexists").parquet(new_path)
