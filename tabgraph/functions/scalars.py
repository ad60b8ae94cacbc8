"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and works on streaming DataFrames too.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII capitals only; other characters keep their case."""
    return F.translate(col_of(c), string.ascii_uppercase, string.ascii_lowercase)


def classify_bands(
    c: str | Column,
    lo: float = 3,
    hi: float = 4,
    labels: tuple[str, str, str] = ("low", "mid", "high"),
) -> Column:
    """Three bands: below ``lo``, from ``lo`` to ``hi`` with both ends inclusive, above ``hi``.

    A null value stays null.
    """
    x = col_of(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < lo, F.lit(labels[0]))
        .when(x <= hi, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def threshold_bin(c: str | Column, cuts: Sequence[float]) -> Column:
    """Number of ``cuts`` less than or equal to the value; null stays null.

    ``n`` cuts give bins ``0..n``; a value equal to a cut goes to the higher bin.
    """
    x = col_of(c)
    count = sum((F.when(x >= F.lit(float(t)), 1).otherwise(0) for t in cuts), F.lit(0))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(count.cast("int"))


def threshold_bin_array(c: str | Column, cuts: str | Column) -> Column:
    """Like :func:`threshold_bin` with the cuts held in an array column (per-row cuts)."""
    x = col_of(c)
    n = F.size(F.filter(col_of(cuts), lambda t: t <= x))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(n)


def scale_linear(
    c: str | Column,
    d0: str | Column | float,
    d1: str | Column | float,
    r0: float = 0.0,
    r1: float = 1.0,
) -> Column:
    """``r0 + (x - d0) / (d1 - d0) * (r1 - r0)``, unclamped.

    A zero-width domain maps every value to ``r0``.
    """
    x = col_of(c).cast("double")
    lo = d0 if isinstance(d0, Column) else (F.col(d0) if isinstance(d0, str) else F.lit(float(d0)))
    hi = d1 if isinstance(d1, Column) else (F.col(d1) if isinstance(d1, str) else F.lit(float(d1)))
    width = hi.cast("double") - lo.cast("double")
    scaled = F.lit(float(r0)) + (x - lo) / width * F.lit(float(r1 - r0))
    return F.when(width == 0, F.lit(float(r0))).otherwise(scaled)


def scale_sqrt(c: str | Column, d0: float | Column, d1: float | Column, r0: float = 0.0, r1: float = 1.0) -> Column:
    """Linear scale applied to signed square roots of value and domain."""

    def root(v):
        v = v if isinstance(v, Column) else F.lit(float(v))
        return F.signum(v) * F.sqrt(F.abs(v))

    return scale_linear(root(col_of(c)), root(d0), root(d1), r0, r1)


def scale_log(
    c: str | Column,
    d0: float | Column,
    d1: float | Column,
    r0: float = 0.0,
    r1: float = 1.0,
    floor: float | None = None,
) -> Column:
    """Linear scale applied to natural logs.

    With ``floor`` set, values below it are raised to it first, so zeros sit at
    the bottom of the axis instead of becoming null (``ln(0)`` is undefined).
    """
    x = col_of(c).cast("double")
    if floor is not None:
        x = F.when(x < floor, F.lit(float(floor))).otherwise(x)

    def ln(v):
        v = v if isinstance(v, Column) else F.lit(float(v))
        return F.ln(v)

    return scale_linear(F.ln(x), ln(d0), ln(d1), r0, r1)


def js_round(c: str | Column) -> Column:
    """Round half up towards positive infinity, as browsers' ``Math.round`` does."""
    return F.floor(col_of(c) + F.lit(0.5))


def strip_one_suffix(c: str | Column, suffix: str = "*") -> Column:
    """Remove exactly one trailing ``suffix``; other values (and nulls) are unchanged."""
    x = col_of(c)
    return F.when(x.endswith(suffix), F.left(x, F.length(x) - F.lit(len(suffix)))).otherwise(x)
