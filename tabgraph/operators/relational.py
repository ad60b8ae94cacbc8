"""Relational report operators: filtered counts, shares, ratios, pairs, top-k, numbering.

Aggregations run before joins to dimension tables, so only one row per key
crosses the join.  Joins carry no broadcast hints: Catalyst broadcasts a side
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution re-plans at run time, falling back to a sort-merge join
for large sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgraph.functions.scalars import col_of
from tabgraph.session import cut_lineage


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row with one count per named condition, from a single scan."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def share_where(df: DataFrame, key: str, cond: Column, count_name: str = "n_rows", match_name: str = "n_match") -> DataFrame:
    """Per group: row count, rows meeting ``cond`` and their whole-number percentage.

    The percentage is ``floor(matches * 100 / rows)``, so 2 of 3 gives 66.  One
    pass, partial aggregation before the shuffle.
    """
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(cond).alias(match_name),
    )
    return agg.withColumn("pct", F.expr(f"(`{match_name}` * 100) div `{count_name}`"))


def ratio_of_sums(
    df: DataFrame,
    key: str,
    num: str,
    den: str,
    min_num: float = 200,
    min_den: float = 10,
    k: int = 10,
) -> DataFrame:
    """Rows with ``num >= min_num`` and ``den >= min_den``, then ``sum(num) / sum(den)`` per key.

    Returns the top ``k`` keys by ratio descending, key ascending.
    """
    qualified = df.where((F.col(num) >= min_num) & (F.col(den) >= min_den))
    ratios = qualified.groupBy(key).agg(
        F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("ratio")
    )
    return ratios.orderBy(F.col("ratio").desc_nulls_last(), F.col(key).asc()).limit(k)


def extent(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Least and greatest value of each column, optionally per group."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def above_mean(df: DataFrame, col: str, name: str = "above") -> DataFrame:
    """Flag rows whose value is strictly above the mean over all rows."""
    mean = df.agg(F.avg(col)).first()[0]
    if mean is None:
        return df.withColumn(name, F.lit(None).cast("boolean"))
    return df.withColumn(name, F.col(col) > F.lit(float(mean)))


def newest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (nulls lowest).

    ``max_by`` is a partial aggregate, so a key repeated across a third of the
    table is reduced on the map side instead of landing in one task.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(F.max_by(packed, rank).alias("_row")).select("_row.*").select(*cols)


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0) -> DataFrame:
    """Number all rows by a global sort order without a single-partition window.

    Rows are range-partitioned on the sort key and sorted within partitions;
    the result is checkpointed so the partition boundaries stay fixed.  The
    per-partition row counts (one row per partition) give each partition its
    offset, and a row's number is its offset plus its index within the
    partition.  Equal sort keys get distinct numbers in no particular order,
    so pass a total order when that matters.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = staged.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + F.lit(start)).cast("long"),
    )
    return numbered.drop("_pid", "_mid", "_offset")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int | Column,
    name: str = "position",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``name``.

    Spark plans this as a window group limit, which keeps only ``n`` rows per
    group and partition before the shuffle, so a hot group costs ``n`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def pair_distances(df: DataFrame, name: str, coord: str) -> DataFrame:
    """Every pair of rows with ``a.name < b.name`` and their squared coordinate difference.

    The output is quadratic in the input by definition; use it on dimension
    tables, and :func:`pair_count` or :func:`farthest_pairs` when only the size
    or the extremes are needed.
    """
    a = df.select(F.col(name).alias("name_a"), F.col(coord).alias("coord_a")).where(F.col("name_a").isNotNull())
    b = df.select(F.col(name).alias("name_b"), F.col(coord).alias("coord_b")).where(F.col("name_b").isNotNull())
    pairs = a.join(b, F.col("name_a") < F.col("name_b"))
    return pairs.select(
        F.col("name_a"),
        F.col("name_b"),
        F.pow(F.col("coord_a") - F.col("coord_b"), 2).alias("distance"),
    )


def pair_count(df: DataFrame, name: str) -> DataFrame:
    """Number of row pairs with different, non-null names, without forming the pairs.

    ``(n^2 - sum c^2) / 2`` over the row count ``c`` of each name.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("c"))
    wide = F.col("c").cast("decimal(38,0)")
    total = F.sum(wide)
    return counts.agg(
        ((total * total - F.sum(wide * wide)) / 2).cast("long").alias("n_pairs"),
    ).select(F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def farthest_pairs(df: DataFrame, name: str, coord: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs of :func:`pair_distances` with the greatest distance.

    Only extreme rows can take part.  If ``m`` is the largest number of rows
    sharing one name, the lower end of a top-``k`` pair has fewer than
    ``k + m`` rows strictly below it (each of those would pair with the upper
    end at a greater distance, except at most ``m`` sharing its name), and
    symmetrically for the upper end.  So the pairs are formed among the
    ``k + m`` lowest and ``k + m`` highest coordinates only, ties included.
    """
    valid = df.where(F.col(name).isNotNull() & F.col(coord).isNotNull()).select(name, coord)
    m = valid.groupBy(name).count().agg(F.max("count")).first()[0]
    if m is None:
        return pair_distances(valid, name, coord).limit(0)
    depth = k + int(m)
    low = valid.select(coord).orderBy(F.col(coord).asc()).limit(depth).agg(F.max(coord)).first()[0]
    high = valid.select(coord).orderBy(F.col(coord).desc()).limit(depth).agg(F.min(coord)).first()[0]
    extremes = valid.where((F.col(coord) <= F.lit(low)) | (F.col(coord) >= F.lit(high)))
    pairs = pair_distances(extremes, name, coord)
    return pairs.orderBy(F.col("distance").desc(), F.col("name_a").asc(), F.col("name_b").asc()).limit(k)


def nest_join(parent: DataFrame, child: DataFrame, key: str, fields: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Give each parent row the array of its children's ``fields``, sorted by ``order``.

    Parents without children get an empty array.  The children are grouped
    before the join, so one row per key crosses it.
    """
    sort_fields = list(order) + [f for f in fields if f not in order]
    packed = child.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f).alias(f"_s{i}") for i, f in enumerate(sort_fields)]))).alias("_kids")
    )
    # Re-shape the sorted structs to carry only the requested fields, in the requested order.
    idx = {f: i for i, f in enumerate(sort_fields)}
    reshaped = packed.select(
        key,
        F.transform("_kids", lambda s: F.struct(*[s[f"_s{idx[f]}"].alias(f) for f in fields])).alias(name),
    )
    joined = parent.join(reshaped, key, "left")
    empty = F.array().cast(reshaped.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))


def stack_offsets(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Exclusive running sum of ``value`` within ``keys`` in ``order`` (0 for the first row).

    A null value counts as 0.  Rows are numbered once over the whole table, so a
    key with very many rows is summed in blocks by many tasks.
    """
    own = df.withColumn("_own", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    rows = cut_lineage(ordered_positions(own, [F.col(c) for c in (*keys, *order)], name="_at"))
    sums = running_sums(rows, keys, "_at", ["_own"], rows.count())
    return sums.withColumn(name, F.col("_own_cum") - F.col("_own")).select(*df.columns, name)


def first_appearance_codes(
    df: DataFrame,
    value: Column,
    order: str,
    name: str = "code",
    cycle: int | None = None,
) -> DataFrame:
    """Number the distinct values of ``value`` 0, 1, 2 by their earliest row in ``order``.

    Returns ``(value, number)``; with ``cycle`` the number wraps modulo ``cycle``.
    """
    firsts = df.groupBy(value.alias("_value")).agg(F.min(order).alias("_first"))
    numbered = ordered_positions(firsts, [F.col("_first").asc(), F.col("_value").asc()], name=name)
    if cycle:
        numbered = numbered.withColumn(name, F.pmod(F.col(name), F.lit(cycle)))
    return numbered.select(F.col("_value"), F.col(name).cast("int").alias(name))


def evenly_spaced(df: DataFrame, col: str, r0: float = 0.0, r1: float = 1.0, name: str = "position") -> DataFrame:
    """Evenly spaced positions ``r0 + (r1 - r0) * i / (k - 1)`` for the k distinct sorted values.

    A single value sits in the middle of the range.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = ordered_positions(distinct, [F.col(col).asc()], name="_i")
    k = distinct.count()
    if k <= 1:
        return numbered.select(col, F.lit((r0 + r1) / 2.0).alias(name))
    return numbered.select(col, (F.lit(float(r0)) + F.lit(float(r1 - r0)) * F.col("_i") / F.lit(float(k - 1))).alias(name))


def running_sums(
    df: DataFrame, keys: Sequence[str], position: str, values: Sequence[str], size: int, suffix: str = "_cum", block: int = 10_000
) -> DataFrame:
    """Inclusive running sums of ``values`` within ``keys`` in ascending ``position``.

    ``position`` holds whole numbers from 0 to below ``size``, each once per key.
    Positions are cut into blocks, so no window has more than ``block`` rows, even
    where one key has most of them.  The blocks' totals are summed up the same way.
    """
    if size <= block:
        window = Window.partitionBy(*keys).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({f"{v}{suffix}": F.sum(v).over(window) for v in values})
    part = f"{position}_block"
    parts = df.withColumn(part, F.expr(f"`{position}` div {block}"))
    window = Window.partitionBy(*keys, part).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.groupBy(*keys, part).agg(*[F.sum(v).alias(v) for v in values])
    before = running_sums(totals, keys, part, values, -(-size // block), "_to", block)
    before = before.select(*keys, part, *[(F.col(f"{v}_to") - F.col(v)).alias(f"_before_{v}") for v in values])
    sums = parts.withColumns({f"{v}{suffix}": F.sum(v).over(window) for v in values}).join(before, [*keys, part])
    return sums.select(*df.columns, *[(F.col(f"_before_{v}") + F.col(f"{v}{suffix}")).alias(f"{v}{suffix}") for v in values])
