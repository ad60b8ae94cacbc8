"""Repeatable cleaning steps for raw text tables.

Each step is a row-local column expression, so a recipe of steps compiles to
one projection with no shuffle and also works on a streaming DataFrame.
Recipes are ordered lists of ``DataFrame -> DataFrame`` steps replayed with
``df.transform``; steps are never reordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgraph.functions.scalars import col_of, strip_one_suffix

Step = Callable[[DataFrame], DataFrame]

# Date layouts recognised in raw cells, tried in this order.
DATE_INPUT_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")
# Long English date text, e.g. "Tuesday, January 05, 2016".
LONG_DATE_FORMAT = "EEEE, MMMM dd, yyyy"


def compose_edits(edits: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Fold ordered literal edits into one mapping from original to final value.

    Edits apply in sequence and a later edit sees earlier results, so
    ``a -> b, b -> c`` sends ``a`` to ``c``.
    """
    final: dict[str, str] = {}
    for old, new in edits:
        for k, v in list(final.items()):
            if v == old:
                final[k] = new
        if old not in final:
            final[old] = new
    return {k: v for k, v in final.items() if k != v}


def remap_expr(c: str | Column, edits: Sequence[tuple[str, str]]) -> Column:
    """Whole-cell replacement by ordered literal edits (exact match; others unchanged)."""
    x = col_of(c)
    mapping = compose_edits(edits)
    if not mapping:
        return x
    out = None
    for old, new in mapping.items():
        out = (F.when(x == F.lit(old), F.lit(new)) if out is None else out.when(x == F.lit(old), F.lit(new)))
    return out.otherwise(x)


def remap_values(df: DataFrame, col: str, edits: Sequence[tuple[str, str]]) -> DataFrame:
    return df.withColumn(col, remap_expr(col, edits))


def spelling_key(c: str | Column) -> Column:
    """What spellings of one code have in common.

    Spaces, ASCII case and ``*``, ``-`` and ``&`` at the end do not count, and the
    letter O is the digit 0.  A value of which nothing is left has no key.
    """
    folded = F.translate(F.replace(col_of(c), F.lit(" "), F.lit("")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.nullif(F.replace(F.rtrim(folded, F.lit("*-&")), F.lit("O"), F.lit("0")), F.lit(""))


def spelling_edits(df: DataFrame, col: str, key: Column | None = None) -> DataFrame:
    """Whole-cell edits ``(from_value, to_value, n_rows)`` that leave one spelling of each code.

    Values with the same ``key`` (default :func:`spelling_key`) spell one code.  The
    one with the most rows stays, on ties the first in binary order.  No value is
    both replaced and a replacement, so the edits apply in any order.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("from_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = values.withColumn("_key", spelling_key("from_value") if key is None else key).where(F.col("_key").isNotNull())
    kept = keyed.groupBy("_key").agg(F.min_by("from_value", F.struct(-F.col("n_rows"), "from_value")).alias("to_value"))
    return keyed.join(kept, "_key").where(F.col("from_value") != F.col("to_value")).select("from_value", "to_value", "n_rows")


def parse_date(c: str | Column, formats: Sequence[str] = DATE_INPUT_FORMATS) -> Column:
    """The timestamp a cell spells in one of ``formats``, or null."""
    x = col_of(c)
    return F.coalesce(*[F.try_to_timestamp(x, F.lit(f)) for f in formats])


def long_date_expr(c: str | Column) -> Column:
    """Date text rewritten as ``Weekday, Month dd, yyyy``; cells that are not dates stay as they are."""
    x = col_of(c)
    return F.coalesce(F.date_format(parse_date(x), LONG_DATE_FORMAT), x)


def format_long_date(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, long_date_expr(col))


def is_blank(c: str | Column) -> Column:
    x = col_of(c)
    return x.isNull() | (x == F.lit(""))


def transform_where(df: DataFrame, col: str, expr: Column, facet: Column) -> DataFrame:
    """Apply ``expr`` to ``col`` only on rows the ``facet`` selects."""
    return df.withColumn(col, F.when(facet, expr).otherwise(F.col(col)))


def read_decimal(c: str | Column) -> Column:
    """Text read as a decimal number (surrounding spaces ignored); unreadable gives null."""
    return F.trim(col_of(c)).try_cast("decimal(38,10)")


def _fine_decimal(c: str | Column) -> Column:
    """Like :func:`read_decimal` with thirty decimals, for numbers of up to eight digits before the point."""
    return F.trim(col_of(c)).try_cast("decimal(38,30)")


def whole_number(c: str | Column) -> Column:
    """Text read as a decimal number, kept only when whole (``3.0`` gives 3).

    A fraction counts however long it is, also beyond the digits a decimal keeps.
    """
    d, text = read_decimal(c), col_of(c)
    fraction = text.rlike(r"\.[0-9]*[1-9]") & ~text.rlike("[eE]")
    return F.when((d == F.floor(d)) & ~fraction, d.try_cast("int"))


def money_number(c: str | Column) -> Column:
    """Text with thousands separators read as a number (``4,660.20`` gives 4660.2)."""
    return read_decimal(F.regexp_replace(col_of(c), ",", "")).cast("double")


def flag_expr(c: str | Column, threshold: float) -> Column:
    """``number > threshold`` for numeric text; null when the cell is not a number."""
    limit = F.lit(Decimal(str(threshold)))
    return F.coalesce(_fine_decimal(c) > limit, read_decimal(c) > limit)


def add_flag(df: DataFrame, col: str, name: str, threshold: float, index: int | None = None) -> DataFrame:
    """Insert the flag column ``name`` at 0-based position ``index`` (default: last)."""
    flagged = df.withColumn(name, flag_expr(col, threshold))
    cols = [c for c in df.columns if c != name]
    pos = len(cols) if index is None else index
    return flagged.select(*cols[:pos], name, *cols[pos:])


def strip_suffix(df: DataFrame, col: str, suffix: str = "*") -> DataFrame:
    """Remove exactly one trailing ``suffix`` from ``col``."""
    return df.withColumn(col, strip_one_suffix(col, suffix))


def value_facet(df: DataFrame, col: str) -> DataFrame:
    """Distinct values with row counts; null and the empty string share one null bucket."""
    return df.groupBy(F.when(~is_blank(col), F.col(col)).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: blanks, distinct values, cells that hold a number and the most frequent value.

    Blank cells are null or empty.  A number may have a minus sign, thousands separators,
    one decimal point and spaces around it.  All columns are counted together, each
    distinct value once, so a column of unique values is as little trouble as one with a
    single value.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias("value")) for c in df.columns])))
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.trim(F.replace("value", F.lit(","), F.lit(""))).rlike(r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    filled = F.col("value").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum(F.when(~filled, F.col("n"))).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.sum(F.when(number, F.col("n"))).alias("n_numbers"),
        F.min(F.when(filled, F.struct(-F.col("n"), "value"))).alias("top"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    none = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, none).alias(c) for c in ("n_blank", "n_distinct", "n_numbers")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.col1"), none).alias("top_count"),
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Columns holding only nulls or empty strings, found with one aggregate pass."""
    if not df.columns:
        return []
    counts = df.agg(
        *[F.count_if(~is_blank(F.col(c).cast("string"))).alias(c) for c in df.columns]
    ).first()
    return [c for c in df.columns if counts[c] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no data at all, keeping the others in order."""
    return df.drop(*empty_columns(df))


def apply_recipe(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Replay ``steps`` in their recorded order."""
    for step in steps:
        df = df.transform(step)
    return df


# Step constructors for recipes.


def remap_step(col: str, edits: Sequence[tuple[str, str]]) -> Step:
    return lambda df: remap_values(df, col, edits)


def long_date_step(col: str, only_where: Column | None = None) -> Step:
    if only_where is None:
        return lambda df: format_long_date(df, col)
    return lambda df: transform_where(df, col, long_date_expr(col), only_where)


def flag_step(col: str, name: str, threshold: float, index: int | None = None) -> Step:
    return lambda df: add_flag(df, col, name, threshold, index)


def strip_suffix_step(col: str, suffix: str = "*") -> Step:
    return lambda df: strip_suffix(df, col, suffix)
