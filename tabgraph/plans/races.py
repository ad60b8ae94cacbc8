"""Race charts: the race -> driver -> team points flow, the points heatmap and axis helpers.

A group is one ``(series_id, season)``; every report handles all groups in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgraph.operators import flow as FL
from tabgraph.operators import relational as R
from tabgraph.operators import shaping as S
from tabgraph.session import read_table

GROUP = ["series_id", "season"]
STAGES = ["race", "driver", "team"]
# Heatmap: nine colour classes over the three-point domain {0, 8, largest cell}.
HEATMAP_BINS = 9
HEATMAP_PIVOT = 8.0
# Driver colours cycle through this many codes.
COLOR_CYCLE = 20
# Axis range of the season positions.
SEASON_AXIS = (0.0, 200.0)


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_results")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results(spark, data_dir).where(F.col("points").isNotNull())


def flow_nodes(results: DataFrame) -> DataFrame:
    """Numbered race, driver and team nodes of each group (rows with null points ignored)."""
    scored = results.where(F.col("points").isNotNull())
    names = scored.select(
        *GROUP,
        F.inline(
            F.array(
                F.struct(F.lit("race").alias("stage"), F.col("race").alias("name")),
                F.struct(F.lit("driver").alias("stage"), F.col("driver").alias("name")),
                F.struct(F.lit("team").alias("stage"), F.col("team").alias("name")),
            )
        ),
    )
    return FL.number_nodes(names, GROUP, STAGES)


def flow_links(results: DataFrame, nodes: DataFrame) -> DataFrame:
    """Race -> driver links per result and driver -> team links per (driver, team)."""
    scored = results.where(F.col("points").isNotNull())

    def ids(stage: str, alias: str) -> DataFrame:
        return nodes.where(F.col("stage") == stage).select(*GROUP, F.col("name").alias(stage), F.col("node_id").alias(alias))

    race_driver = (
        scored.select(*GROUP, "race", "driver", "points")
        .join(ids("race", "source_id"), [*GROUP, "race"])
        .join(ids("driver", "target_id"), [*GROUP, "driver"])
        .select(*GROUP, F.lit("race_driver").alias("stage"), "source_id", "target_id", F.col("points").alias("value"))
    )
    driver_team = (
        scored.groupBy(*GROUP, "driver", "team")
        .agg(F.sum("points").alias("value"))
        .join(ids("driver", "source_id"), [*GROUP, "driver"])
        .join(ids("team", "target_id"), [*GROUP, "team"])
        .select(*GROUP, F.lit("driver_team").alias("stage"), "source_id", "target_id", "value")
    )
    return race_driver.unionByName(driver_team)


_NODES_CTE = """
scored AS (SELECT * FROM race_results WHERE points IS NOT NULL),
names AS (SELECT DISTINCT series_id, season, 'race' AS stage, 1 AS sr, race AS name FROM scored
          UNION SELECT DISTINCT series_id, season, 'driver', 2, driver FROM scored
          UNION SELECT DISTINCT series_id, season, 'team', 3, team FROM scored),
nodes AS (SELECT series_id, season, (row_number() OVER (PARTITION BY series_id, season ORDER BY sr, name) - 1)::INT AS node_id,
                 stage, name FROM names),
links AS (
  SELECT s.series_id, s.season, 'race_driver' AS stage, r.node_id AS source_id, d.node_id AS target_id, s.points AS value
  FROM scored s JOIN nodes r ON r.series_id = s.series_id AND r.season = s.season AND r.stage = 'race' AND r.name = s.race
  JOIN nodes d ON d.series_id = s.series_id AND d.season = s.season AND d.stage = 'driver' AND d.name = s.driver
  UNION ALL
  SELECT t.series_id, t.season, 'driver_team', d.node_id, m.node_id, t.value
  FROM (SELECT series_id, season, driver, team, sum(points) AS value FROM scored GROUP BY ALL) t
  JOIN nodes d ON d.series_id = t.series_id AND d.season = t.season AND d.stage = 'driver' AND d.name = t.driver
  JOIN nodes m ON m.series_id = t.series_id AND m.season = t.season AND m.stage = 'team' AND m.name = t.team),
tp AS (
  SELECT n.series_id, n.season, n.node_id,
         coalesce((SELECT sum(value) FROM links l WHERE l.series_id = n.series_id AND l.season = n.season AND l.target_id = n.node_id), 0.0) AS inflow,
         coalesce((SELECT sum(value) FROM links l WHERE l.series_id = n.series_id AND l.season = n.season AND l.source_id = n.node_id), 0.0) AS outflow
  FROM nodes n)
"""

RACE_FLOW_NODES_SQL = "WITH " + _NODES_CTE + "SELECT series_id, season, node_id, stage, name FROM nodes"


def race_flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered nodes of each series season's points flow."""
    return flow_nodes(_results(spark, data_dir))


RACE_FLOW_LINKS_SQL = "WITH " + _NODES_CTE + "SELECT * FROM links"


def race_flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the points flow with their point values."""
    results = _results(spark, data_dir)
    return flow_links(results, flow_nodes(results))


FLOW_THROUGHPUT_SQL = "WITH " + _NODES_CTE + "SELECT series_id, season, node_id, inflow, outflow, greatest(inflow, outflow) AS value FROM tp"


def flow_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value carried by each flow node: the larger of its inflow and outflow."""
    results = _results(spark, data_dir)
    nodes = flow_nodes(results)
    return FL.throughput(nodes, flow_links(results, nodes), GROUP)


# The race flow has three stages, so races sit on layer 0, drivers on 1 and teams on 2
# unless a node lacks outgoing links and moves to its group's last layer.
_LAYERS_SQL = """
lay AS (
  SELECT n.series_id, n.season, n.node_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM links l WHERE l.series_id = n.series_id AND l.season = n.season AND l.source_id = n.node_id)
              THEN (SELECT max(CASE stage WHEN 'race' THEN 0 WHEN 'driver' THEN 1 ELSE 2 END) FROM nodes m
                    WHERE m.series_id = n.series_id AND m.season = n.season)
              ELSE CASE n.stage WHEN 'race' THEN 0 WHEN 'driver' THEN 1 ELSE 2 END END AS layer
  FROM nodes n)
"""

FLOW_LAYERS_SQL = "WITH " + _NODES_CTE + "," + _LAYERS_SQL + "SELECT series_id, season, node_id, layer::INT AS layer FROM lay"


def flow_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizontal layer of each flow node (longest path from a source, sinks pushed last)."""
    results = _results(spark, data_dir)
    nodes = flow_nodes(results)
    return FL.layers(nodes, flow_links(results, nodes), GROUP)


FLOW_LAYER_TOTALS_SQL = (
    "WITH "
    + _NODES_CTE
    + ","
    + _LAYERS_SQL
    + """
SELECT l.series_id, l.season, l.layer::INT AS layer, count(*)::BIGINT AS n_nodes, sum(greatest(t.inflow, t.outflow)) AS total_value
FROM lay l JOIN tp t USING (series_id, season, node_id) GROUP BY ALL
"""
)


def flow_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count and total carried value per flow layer."""
    results = _results(spark, data_dir)
    nodes = flow_nodes(results)
    links = flow_links(results, nodes)
    return FL.layer_totals(FL.layers(nodes, links, GROUP), FL.throughput(nodes, links, GROUP), GROUP)


FLOW_LINK_OFFSETS_SQL = (
    "WITH "
    + _NODES_CTE
    + """
SELECT series_id, season, stage, source_id, target_id, value,
       coalesce(sum(value) OVER (PARTITION BY series_id, season, source_id ORDER BY target_id, value
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS source_offset,
       coalesce(sum(value) OVER (PARTITION BY series_id, season, target_id ORDER BY source_id, value
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS target_offset
FROM links
"""
)


def flow_link_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of each link inside its source node and end inside its target node, in value units."""
    results = _results(spark, data_dir)
    links = flow_links(results, flow_nodes(results))
    return FL.link_offsets(links, GROUP).select(
        *GROUP, "stage", "source_id", "target_id", "value", "source_offset", "target_offset"
    )


# --- colours, heatmap, axis ---------------------------------------------------------------------

DRIVER_COLOR_CODES_SQL = """
WITH w AS (SELECT split_part(driver, ' ', 1) AS first_word, min(result_id) AS first FROM race_results GROUP BY 1),
     c AS (SELECT first_word, ((row_number() OVER (ORDER BY first, first_word) - 1) % 20)::INT AS code FROM w)
SELECT DISTINCT r.driver, c.first_word, c.code FROM race_results r JOIN c ON c.first_word = split_part(r.driver, ' ', 1)
"""


def driver_color_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour code per driver from the first word of the name, by first appearance, cycling through 20."""
    results = _results(spark, data_dir).withColumn("first_word", F.substring_index("driver", " ", 1))
    codes = R.first_appearance_codes(results, F.col("first_word"), "result_id", "code", cycle=COLOR_CYCLE)
    drivers = results.select("driver", "first_word").distinct()
    return drivers.join(codes.withColumnRenamed("_value", "first_word"), "first_word").select("driver", "first_word", "code")


def heatmap_cells(results: DataFrame) -> DataFrame:
    """Race-by-driver point cells with race positions and nine-class bins, per group."""
    race_rank = results.groupBy(*GROUP, "race").agg(F.min("round").alias("_first_round"))
    race_rank = race_rank.withColumn(
        "race_index",
        F.row_number().over(
            Window.partitionBy(*GROUP).orderBy("_first_round", "race")
        ).cast("int"),
    )
    cells = results.groupBy(*GROUP, "race", "driver").agg(F.sum("points").alias("points"))
    top = cells.groupBy(*GROUP).agg(F.max("points").alias("_m"))
    a, b, c = S.sorted_domain([F.lit(0.0), F.lit(HEATMAP_PIVOT), F.col("_m")])
    binned = cells.join(top, GROUP).join(race_rank.select(*GROUP, "race", "race_index"), [*GROUP, "race"])
    return binned.select(
        *GROUP, "race_index", "race", "driver", "points",
        F.when(F.col("_m").isNull(), F.lit(None).cast("int")).otherwise(S.three_point_bin(F.col("points"), a, b, c, HEATMAP_BINS)).alias("bin"),
    )


def _heatmap_sql() -> str:
    hits = " + ".join(
        (f"(9 * points >= 9 * a + {2 * i} * (b - a))::INT" if 2 * i <= 9 else f"(9 * points >= 9 * b + {2 * i - 9} * (c - b))::INT")
        for i in range(1, 9)
    )
    return f"""
WITH r1 AS (SELECT series_id, season, race, min(round) AS first_round FROM race_results GROUP BY series_id, season, race),
     rr AS (SELECT series_id, season, race,
                   (row_number() OVER (PARTITION BY series_id, season ORDER BY first_round, race))::INT AS race_index FROM r1),
     cells AS (SELECT series_id, season, race, driver, sum(points) AS points FROM race_results GROUP BY series_id, season, race, driver),
     m AS (SELECT series_id, season, max(points) AS m FROM cells GROUP BY series_id, season),
     dom AS (SELECT series_id, season, list_sort([0.0, 8.0, m]) AS d FROM m WHERE m IS NOT NULL),
     abc AS (SELECT series_id, season, d[1] AS a, d[2] AS b, d[3] AS c FROM dom)
SELECT c.series_id, c.season, rr.race_index, c.race, c.driver, c.points,
       CASE WHEN points IS NULL OR abc.a IS NULL THEN NULL ELSE {hits} END AS bin
FROM cells c JOIN rr USING (series_id, season, race) LEFT JOIN abc USING (series_id, season)
"""


POINTS_HEATMAP_SQL = _heatmap_sql()


def points_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race-by-driver points matrix per series season, binned into nine colour classes."""
    return heatmap_cells(_results(spark, data_dir))


HEATMAP_BIN_LEGEND_SQL = """
WITH cells AS (SELECT series_id, season, race, driver, sum(points) AS points FROM race_results GROUP BY ALL),
     dom AS (SELECT series_id, season, list_sort([0.0, 8.0, max(points)]) AS d FROM cells GROUP BY ALL HAVING max(points) IS NOT NULL),
     abc AS (SELECT series_id, season, d[1] AS a, d[2] AS b, d[3] AS c FROM dom),
     cuts AS (SELECT series_id, season, a, c, i,
                     CASE WHEN 2 * i <= 9 THEN a + (b - a) * (2.0 * i) / 9 ELSE b + (c - b) * (2.0 * i - 9) / 9 END AS t
              FROM abc, range(1, 9) r(i))
SELECT series_id, season, b.bin::INT AS bin,
       CASE WHEN b.bin = 0 THEN any_value(a) ELSE max(t) FILTER (WHERE i = b.bin) END AS lower,
       CASE WHEN b.bin = 8 THEN any_value(c) ELSE max(t) FILTER (WHERE i = b.bin + 1) END AS upper
FROM cuts, range(0, 9) b(bin) GROUP BY series_id, season, b.bin
"""


def heatmap_bin_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the nine heatmap bins per series season."""
    cells = _results(spark, data_dir).groupBy(*GROUP, "race", "driver").agg(F.sum("points").alias("points"))
    domain = cells.groupBy(*GROUP).agg(F.max("points").alias("_m")).where(F.col("_m").isNotNull())
    a, b, c = S.sorted_domain([F.lit(0.0), F.lit(HEATMAP_PIVOT), F.col("_m")])
    cuts = [S.three_point_cut(a, b, c, i, HEATMAP_BINS) for i in range(1, HEATMAP_BINS)]
    return S.bin_legend(domain, GROUP, a, c, cuts).select(*GROUP, F.col("bin").cast("int"), "lower", "upper")


SEASON_AXIS_POSITIONS_SQL = """
WITH s AS (SELECT DISTINCT season FROM race_results), k AS (SELECT count(*) AS k FROM s)
SELECT season, CASE WHEN k = 1 THEN 100.0 ELSE 200.0 * (row_number() OVER (ORDER BY season) - 1) / (k - 1) END AS position
FROM s, k
"""


def season_axis_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced positions on [0, 200] for the ordered seasons."""
    return R.evenly_spaced(_results(spark, data_dir), "season", *SEASON_AXIS)


SEASON_STANDINGS_SQL = """
WITH r AS (SELECT DISTINCT series_id, season, round FROM race_results),
     d AS (SELECT series_id, season, driver, min(round) AS first FROM race_results GROUP BY ALL),
     t AS (SELECT series_id, season, r.round, driver,
                  (SELECT coalesce(sum(points), 0.0) FROM race_results p WHERE p.series_id = r.series_id AND p.season = r.season
                   AND p.driver = d.driver AND p.round <= r.round) AS total_points
           FROM r JOIN d USING (series_id, season) WHERE d.first <= r.round)
SELECT *, rank() OVER (PARTITION BY series_id, season, round ORDER BY round(total_points, 6) DESC)::INT AS position FROM t
"""


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Championship table after every round: each driver's points so far and position."""
    results = _results(spark, data_dir)
    scored = results.groupBy(*GROUP, "driver", "round").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    rounds = results.select(*GROUP, "round").distinct()
    first = results.groupBy(*GROUP, "driver").agg(F.min("round").alias("first"))
    listed = rounds.join(first, GROUP).where(F.col("first") <= F.col("round")).drop("first")
    so_far = Window.partitionBy(*GROUP, "driver").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    totals = listed.join(scored, [*GROUP, "driver", "round"], "left").select(
        *GROUP, "round", "driver", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far).alias("total_points")
    )
    table = Window.partitionBy(*GROUP, "round").orderBy(F.round("total_points", 6).desc())
    return totals.withColumn("position", F.rank().over(table))
