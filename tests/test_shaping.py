"""Bins, legends, scales and unpivoting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabgraph.functions.scalars import classify_bands, scale_linear, threshold_bin
from tabgraph.operators import shaping as S


def test_three_point_bins_with_value_on_a_cut(spark):
    vals = [0, 1, 2, 8, 12, 18, 31, 38, None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "x double")
    a, b, c = S.sorted_domain([F.lit(0.0), F.lit(8.0), F.lit(38.0)])
    got = [r[0] for r in df.select(S.three_point_bin(F.col("x"), a, b, c, 9)).collect()]
    assert got == [0, 0, 1, 4, 5, 6, 7, 8, None]


def test_threshold_bins_and_bands(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (20.0,), (None,)], "x double")
    assert [r[0] for r in df.select(threshold_bin("x", [10, 20])).collect()] == [0, 1, 2, None]
    w = spark.createDataFrame([(2,), (3,), (4,), (5,), (None,)], "w int")
    assert [r[0] for r in w.select(classify_bands("w", 3, 4)).collect()] == ["low", "mid", "mid", "high", None]


def test_scale_zero_width_domain(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    assert df.select(scale_linear("x", 0.0, 0.0, 2.0, 9.0)).first()[0] == 2.0
    assert df.select(scale_linear("x", 0.0, 10.0, 0.0, 1.0)).first()[0] == pytest.approx(0.5)


def test_bin_legend_closes_open_ends(spark):
    dom = spark.createDataFrame([(50.0,)], "m double")
    out = S.bin_legend(dom, [], F.lit(1.0), F.col("m"), [F.lit(10.0), F.lit(20.0)]).collect()
    assert [(r["bin"], r["lower"], r["upper"]) for r in out] == [(0, 1.0, 10.0), (1, 10.0, 20.0), (2, 20.0, 50.0)]


def test_melt(spark):
    df = spark.createDataFrame([(1, 2, 0.5)], "id int, a int, b double")
    assert sorted(tuple(r) for r in S.melt(df, ["id"], ["a", "b"]).collect()) == [(1, "a", 2.0), (1, "b", 0.5)]
