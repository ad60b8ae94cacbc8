"""Chart-ready tables: unpivoting, quantile cuts and bin legends.

A domain taken from the data is an aggregate (one row per group) joined back
or expanded, never an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Wide measures to long ``(ids, measure, value)`` rows, values as double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, value)


def three_point_cut(a: Column, b: Column, c: Column, i: int, k: int) -> Column:
    """Cut ``i`` (1..k-1) of the piecewise-linear quantile domain ``a <= b <= c``.

    ``t_i = a + (2i/k)(b - a)`` when ``2i <= k``, else ``b + ((2i - k)/k)(c - b)``.
    """
    if 2 * i <= k:
        return a + (b - a) * F.lit(2.0 * i) / F.lit(float(k))
    return b + (c - b) * F.lit(float(2 * i - k)) / F.lit(float(k))


def three_point_bin(x: Column, a: Column, b: Column, c: Column, k: int = 9) -> Column:
    """Number of cuts of :func:`three_point_cut` that are ``<= x``; null stays null.

    Compared as ``k * x >= k * t_i`` in exact form, so a value lying on a cut
    is never lost to rounding.
    """
    kx = x * F.lit(float(k))
    hits = F.lit(0)
    for i in range(1, k):
        if 2 * i <= k:
            kt = a * F.lit(float(k)) + (b - a) * F.lit(2.0 * i)
        else:
            kt = b * F.lit(float(k)) + (c - b) * F.lit(float(2 * i - k))
        hits = hits + F.when(kx >= kt, 1).otherwise(0)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(hits.cast("int"))


def sorted_domain(values: Sequence[Column]) -> tuple[Column, Column, Column]:
    """The three values sorted ascending, as ``(a, b, c)`` columns."""
    arr = F.array_sort(F.array(*[v.cast("double") for v in values]))
    return arr[0], arr[1], arr[2]


def bin_legend(domain: DataFrame, keys: Sequence[str], lower: Column, upper: Column, cuts: Sequence[Column]) -> DataFrame:
    """One row per bin ``0..n`` with its bounds: ``[lower, c1], [c1, c2], ..., [cn, upper]``.

    ``domain`` has one row per group (``keys``) holding the columns the
    bounds are computed from.
    """
    bounds = [lower, *cuts, upper]
    bins = [
        F.struct(F.lit(i).alias("bin"), bounds[i].cast("double").alias("lower"), bounds[i + 1].cast("double").alias("upper"))
        for i in range(len(bounds) - 1)
    ]
    return domain.select(*keys, F.inline(F.array(*bins)))


def pair_separation(df: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    """How well each two measures together tell the labels 0 and 1 apart, in units of their spread within a label.

    ``(measure_a, measure_b, n_patients, separation)``.  A row counts for a pair when both
    measures are known.  The separation is the distance of the two labels' means
    after the spread and correlation within the labels are evened out
    (Mahalanobis distance); null when a label is missing, a measure is constant
    or one follows from the other.  Each pair and label is one group of partial aggregates.
    """
    pairs = list(combinations(measures, 2))
    cells = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for i, (a, b) in enumerate(pairs)])
    known = df.select(F.col(label).alias("label"), F.inline(cells)).where("x is not null and y is not null")
    groups = known.groupBy("pair", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"), F.covar_pop("x", "y").alias("xy"),
    )
    gaps = [(F.max(F.when(F.col("label") == 1, F.col(c))) - F.max(F.when(F.col("label") == 0, F.col(c)))).alias(f"gap_{c}") for c in "xy"]
    sums = groups.groupBy("pair").agg(F.sum("n").alias("n_patients"), *gaps, *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("xx", "yy", "xy")])
    degrees = F.col("n_patients") - 2
    p, q = (F.col(f"gap_{c}") / F.sqrt(F.col(c * 2) / degrees) for c in "xy")
    r = F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))
    usable = (degrees > 0) & (F.col("xx") > 0) & (F.col("yy") > 0)
    apart = F.when(usable, F.when(r * r <= 0.999999999, F.sqrt(F.greatest((p * p + q * q - 2 * r * p * q) / (1 - r * r), F.lit(0.0)))))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, measure_a string, measure_b string")
    return names.join(sums, "pair", "left").select("measure_a", "measure_b", F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients"), apart.alias("separation"))
