"""Readers, writers and the keyed current-state table."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import types as T

from tabgraph.plans.graph_reports import crawled_edges_job
from tabgraph.sources import  read_json
from tabgraph.sources.current_table import append_versions, read_current, rewrite_current
from tabgraph.sources.tables import write_bucketed


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_array(spark, scratch):
    folder = _local(scratch)
    os.makedirs(folder)
    with open(os.path.join(folder, "states.json"), "w") as f:
        f.write('[\n {"id": 1, "v": 2.5},\n {"id": 2, "v": null}\n]\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.DoubleType())])
    assert sorted(tuple(r) for r in read_json(spark, scratch, schema).collect()) == [(1, 2.5), (2, None)]


def test_a_join_reads_stored_buckets_in_place(spark, scratch):
    rows = spark.range(2000).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) key", "id")
    table = write_bucketed(rows, "rows_by_key", "key", 4, scratch)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect()))
    files = [f for f in os.listdir(_local(scratch)) if f.endswith(".parquet")]
    assert len(files) <= 16
    other = spark.range(5).selectExpr("cast(id as string) key", "id as n")
    plan = table.hint("merge").join(other, "key")._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[: plan.index("rows_by_key")].splitlines()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan and len(stored_side) > 1
    spark.sql("DROP TABLE rows_by_key")


VERSIONED = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.IntegerType()), T.StructField("v", T.StringType())])


def test_current_table_keeps_the_newest_version_whatever_the_order(spark, scratch):
    newer = spark.createDataFrame([(1, 5, "new"), (2, 1, "only"), (1, 4, "mid")], VERSIONED)
    older = spark.createDataFrame([(1, 3, "old"), (3, None, "undated")], VERSIONED)
    for rows in (newer, older, older):
        append_versions(rows, scratch, "id", ["at"])
    current = read_current(spark, scratch, VERSIONED, "id", ["at"])
    want = [(1, 5, "new"), (2, 1, "only"), (3, None, "undated")]
    assert sorted(map(tuple, current.collect())) == want
    # what a stopped write leaves behind does not count
    os.makedirs(os.path.join(_local(scratch), "_temporary", "0"))
    rewrite_current(current, f"{scratch}-new")
    append_versions(spark.createDataFrame([(2, 2, "later")], VERSIONED), f"{scratch}-new", "id", ["at"])
    assert sorted(map(tuple, read_current(spark, f"{scratch}-new", VERSIONED, "id", ["at"]).collect())) == [want[0], (2, 2, "later"), want[2]]
