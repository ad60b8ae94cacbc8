"""Cleaning steps: ordered edits, dates, flags, markers, facets and numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabgraph.operators import cleaning as C


def test_edits_compose_in_order(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "v string")
    out = [r["v"] for r in C.remap_values(df, "v", [("a", "b"), ("b", "c")]).collect()]
    assert out == ["c", "c", "z", None]
    assert C.compose_edits([("a", "b"), ("a", "c")]) == {"a": "b"}


def test_spelling_edits_leave_one_spelling(spark):
    # made-up zoning codes
    cells = ["R1"] * 3 + ["r 1", "R1*-&", "r1"] + ["LCO"] * 2 + ["LC0"] * 2 + ["-*", "", " ", None, "R1*x", "é1", "É1", "RO*O", "R0*0"]
    df = spark.createDataFrame([(c,) for c in cells], "z string")
    edits = [tuple(r) for r in C.spelling_edits(df, "z").collect()]
    assert sorted(edits) == [("LCO", "LC0", 2), ("R1*-&", "R1", 1), ("RO*O", "R0*0", 1), ("r 1", "R1", 1), ("r1", "R1", 1)]
    assert C.spelling_edits(C.remap_values(df, "z", [e[:2] for e in edits]), "z").count() == 0


def test_long_date_keeps_non_dates_and_is_idempotent(spark):
    df = spark.createDataFrame([("2018-12-31",), ("junk",), (None,), ("01/05/2016",), ("2016-01-05 00:00:00",), ("0000-00-00",)], "d string")
    once = C.format_long_date(df, "d")
    twice = C.format_long_date(once, "d")
    got = [r["d"] for r in once.collect()]
    assert got == ["Monday, December 31, 2018", "junk", None, "Tuesday, January 05, 2016", "Tuesday, January 05, 2016", "0000-00-00"]
    assert [r["d"] for r in twice.collect()] == got


def test_flag_and_strip(spark):
    df = spark.createDataFrame([("3.0", "A**"), ("4", "A"), ("x", ""), (" 5 ", "*"), (None, None)], "n string, z string")
    out = C.strip_suffix(C.add_flag(df, "n", "flag", 3, 1), "z").collect()
    assert [r["flag"] for r in out] == [False, True, None, True, None]
    assert [r["z"] for r in out] == ["A*", "A", "", "", None]
    assert C.add_flag(df, "n", "flag", 3, 1).columns == ["n", "flag", "z"]


def test_numbers_and_facet(spark):
    df = spark.createDataFrame([("3.0", "4,660.20"), ("3.5", "$100,865"), ("", "252517.40"), (None, None)], "c string, t string")
    out = df.select(C.whole_number("c").alias("c"), C.money_number("t").alias("t")).collect()
    assert [(r["c"], r["t"]) for r in out] == [(3, 4660.2), (None, None), (None, 252517.4), (None, None)]
    facet = {r["value"]: r["n_rows"] for r in C.value_facet(df, "c").collect()}
    assert facet == {"3.0": 1, "3.5": 1, None: 2}


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, "", None), (2, None, "x")], "id int, e string, f string")
    assert C.drop_empty_columns(df).columns == ["id", "f"]


def test_recipe_runs_on_a_stream_shape(spark):
    df = spark.createDataFrame([("lar1*",)], "z string")
    steps = [C.remap_step("z", [("lar1*", "LAR1*")]), C.strip_suffix_step("z")]
    assert C.apply_recipe(df, steps).select(F.col("z")).first()[0] == "LAR1"


def test_long_fractions_are_not_rounded(spark):
    df = spark.createDataFrame([("3.00000000001",), ("3.0",), ("2.99999999999999",), ("123456789012.5",), ("x",), ("123456789.00000000001",), ("1.5e1",), ("12.",)], "n string")
    rows = df.select(C.flag_expr("n", 3), C.whole_number("n")).collect()
    assert [tuple(r) for r in rows] == [(True, None), (False, 3), (False, None), (True, None), (None, None), (True, None), (True, 15), (True, 12)]
