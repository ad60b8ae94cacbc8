"""Chart tables for patients, states and counties.

Scatter scales, extents and a long form of the patient measurements; earnings
classes, legends and county nesting for a state map.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabgraph.functions.scalars import scale_linear, threshold_bin
from tabgraph.operators import relational as R
from tabgraph.operators import shaping as S
from tabgraph.session import read_table
from tabgraph.sources.delimited import read_csv
from tabgraph.sources.tables import read_json

# Fixed earnings thresholds of the map's colour classes.
EARNINGS_CUTS = [10000, 15000, 18000, 21000, 24000, 27000, 30000, 33000]
# Patient measurements shown on the charts.
PATIENT_MEASURES = [
    "pregnant_times", "plasma_glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age",
]
YOUNGEST_PER_STATE = 5

STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("median_earnings", T.DoubleType()),
    ]
)
COUNTY_SCHEMA = T.StructType(
    [
        T.StructField("county_id", T.LongType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
    ]
)


def _patients(spark, data_dir):
    return read_table(spark, data_dir, "patients")


# --- patients -----------------------------------------------------------------------------------

PATIENT_SCATTER_SCALES_SQL = """
WITH m AS (SELECT max(plasma_glucose)::DOUBLE AS g, max(insulin)::DOUBLE AS i,
                  max(plasma_glucose::BIGINT * insulin)::DOUBLE AS p FROM patients)
SELECT patient_id,
       CASE WHEN g = 0 THEN 0.0 ELSE plasma_glucose / g END AS x,
       CASE WHEN i = 0 THEN 0.0 ELSE insulin / i END AS y_linear,
       CASE WHEN i = 0 THEN 0.0 ELSE sqrt(insulin) / sqrt(i) END AS y_sqrt,
       CASE WHEN i <= 1 THEN 0.0 ELSE ln(greatest(insulin, 1)) / ln(i) END AS y_log,
       (1 - class) * sqrt(CASE WHEN p = 0 THEN 1.0 ELSE 1 + 99 * (plasma_glucose::BIGINT * insulin) / p END) AS size
FROM patients, m
"""


def patient_scatter_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose against insulin on linear, square-root and log axes, with a product-sized marker.

    The three maxima are one aggregate row read back to the driver.
    """
    p = _patients(spark, data_dir)
    product = F.col("plasma_glucose").cast("long") * F.col("insulin")
    g, i, pmax = p.agg(F.max("plasma_glucose"), F.max("insulin"), F.max(product)).first()
    g, i, pmax = float(g or 0), float(i or 0), float(pmax or 0)
    insulin = F.col("insulin").cast("double")
    y_log = (
        F.lit(0.0)
        if i <= 1
        else F.ln(F.greatest(insulin, F.lit(1.0))) / F.lit(math.log(i))
    )
    size_scaled = scale_linear(product, 0.0, pmax, 1.0, 100.0)
    return p.select(
        "patient_id",
        scale_linear("plasma_glucose", 0.0, g).alias("x"),
        scale_linear(insulin, 0.0, i).alias("y_linear"),
        (F.lit(0.0) if i == 0 else F.sqrt(insulin) / F.lit(i**0.5)).alias("y_sqrt"),
        y_log.alias("y_log"),
        ((F.lit(1) - F.col("class")) * F.sqrt(size_scaled)).alias("size"),
    )


PATIENT_EXTENTS_SQL = """
SELECT class, min(plasma_glucose) AS min_glucose, max(plasma_glucose) AS max_glucose,
       min(insulin) AS min_insulin, max(insulin) AS max_insulin, min(bmi) AS min_bmi, max(bmi) AS max_bmi
FROM patients GROUP BY ROLLUP (class)
"""


def patient_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest glucose, insulin and BMI per class and overall (class null), one pass."""
    return _patients(spark, data_dir).rollup("class").agg(
        F.min("plasma_glucose").alias("min_glucose"),
        F.max("plasma_glucose").alias("max_glucose"),
        F.min("insulin").alias("min_insulin"),
        F.max("insulin").alias("max_insulin"),
        F.min("bmi").alias("min_bmi"),
        F.max("bmi").alias("max_bmi"),
    )


PATIENT_MEASURE_MELT_SQL = """
UNPIVOT (SELECT patient_id, class, pregnant_times::DOUBLE AS pregnant_times, plasma_glucose::DOUBLE AS plasma_glucose,
         blood_pressure::DOUBLE AS blood_pressure, skin_thickness::DOUBLE AS skin_thickness, insulin::DOUBLE AS insulin,
         bmi::DOUBLE AS bmi, pedigree::DOUBLE AS pedigree, age::DOUBLE AS age FROM patients)
ON pregnant_times, plasma_glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age
INTO NAME measure VALUE value
"""


def patient_measure_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measurements of each patient as long ``(patient, measure, value)`` rows."""
    return S.melt(_patients(spark, data_dir), ["patient_id", "class"], PATIENT_MEASURES)


def _pair_separation_sql() -> str:
    zero = PATIENT_MEASURES[1:6]
    pairs = [(a, b) for i, a in enumerate(PATIENT_MEASURES) for b in PATIENT_MEASURES[i + 1 :]]
    rows = " UNION ALL ".join(
        f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, class AS c, {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM patients "
        f"WHERE {' AND '.join(f'{m} <> 0' for m in (a, b) if m in zero) or 'true'}"
        for a, b in pairs
    )
    names = ", ".join(f"('{a}', '{b}')" for a, b in pairs)
    return f"""
WITH r AS ({rows}), m AS (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM r WINDOW w AS (PARTITION BY measure_a, measure_b, c)),
     s AS (SELECT measure_a, measure_b, count(*) AS n, sum(dx * dx) AS xx, sum(dy * dy) AS yy, sum(dx * dy) AS xy,
                  avg(x) FILTER (WHERE c = 1) - avg(x) FILTER (WHERE c = 0) AS gx, avg(y) FILTER (WHERE c = 1) - avg(y) FILTER (WHERE c = 0) AS gy
           FROM m GROUP BY ALL),
     t AS (SELECT *, gx / sqrt(xx / (n - 2)) AS p, gy / sqrt(yy / (n - 2)) AS q, xy / sqrt(xx * yy) AS r FROM s WHERE n > 2 AND xx > 1e-12 AND yy > 1e-12)
SELECT measure_a, measure_b, coalesce(n, 0)::BIGINT AS n_patients,
       CASE WHEN r * r <= 0.999999999 THEN sqrt(greatest((p * p + q * q - 2 * r * p * q) / (1 - r * r), 0)) END AS separation
FROM (VALUES {names}) v(measure_a, measure_b) LEFT JOIN s USING (measure_a, measure_b) LEFT JOIN (SELECT measure_a, measure_b, p, q, r FROM t) USING (measure_a, measure_b)
"""


PATIENT_PAIR_SEPARATION_SQL = _pair_separation_sql()


def patient_pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the two patient classes lie in each pair of measurements, where both were measured."""
    patients = _patients(spark, data_dir)
    measured = [F.nullif(F.col(m), F.lit(0)).alias(m) if m in PATIENT_MEASURES[1:6] else F.col(m) for m in PATIENT_MEASURES]
    return S.pair_separation(patients.select("class", *measured), PATIENT_MEASURES, "class")


GLUCOSE_ABOVE_MEAN_SQL = """
SELECT patient_id, plasma_glucose, plasma_glucose > (SELECT avg(plasma_glucose) FROM patients) AS above FROM patients
"""


def glucose_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients flagged when their glucose is strictly above the overall mean."""
    return R.above_mean(_patients(spark, data_dir), "plasma_glucose").select("patient_id", "plasma_glucose", "above")


# --- states and counties ------------------------------------------------------------------------

_EARNINGS_BIN_SQL = " + ".join(f"(median_earnings >= {c})::INT" for c in EARNINGS_CUTS)

STATE_EARNINGS_BINS_SQL = f"""
SELECT state_id, median_earnings, CASE WHEN median_earnings IS NULL THEN NULL ELSE {_EARNINGS_BIN_SQL} END AS bin
FROM states
"""


def earnings_bins(states: DataFrame) -> DataFrame:
    return states.select("state_id", "median_earnings", threshold_bin("median_earnings", EARNINGS_CUTS).alias("bin"))


def state_earnings_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings colour class (0..8) of each state under the eight fixed thresholds."""
    return earnings_bins(read_table(spark, data_dir, "states"))


EARNINGS_BIN_LEGEND_SQL = "WITH m AS (SELECT max(median_earnings) AS m FROM states)\n" + "\nUNION ALL\n".join(
    f"SELECT {b} AS bin, {1.0 if b == 0 else float(EARNINGS_CUTS[b - 1])} AS lower, "
    f"{'m' if b == 8 else float(EARNINGS_CUTS[b])} AS upper FROM m"
    for b in range(9)
)


def earnings_bin_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of each earnings class; the open ends are closed by 1 and the largest earnings."""
    domain = read_table(spark, data_dir, "states").agg(F.max("median_earnings").alias("m"))
    cuts = [F.lit(float(c)) for c in EARNINGS_CUTS]
    return S.bin_legend(domain, [], F.lit(1.0), F.col("m"), cuts).select(F.col("bin").cast("int"), "lower", "upper")


YOUNGEST_COUNTIES_PER_STATE_SQL = """
SELECT state_id, position::INT AS position, county_id, name, median_age FROM (
  SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY median_age, county_id) AS position
  FROM counties WHERE median_age IS NOT NULL) WHERE position <= 5
"""


def youngest_counties(counties: DataFrame, n: int = YOUNGEST_PER_STATE) -> DataFrame:
    aged = counties.where(F.col("median_age").isNotNull())
    return R.top_n_per_group(aged, ["state_id"], [F.col("median_age").asc(), F.col("county_id").asc()], n).select(
        "state_id", F.col("position").cast("int"), "county_id", "name", "median_age"
    )


def youngest_counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five counties with the lowest median age in each state."""
    return youngest_counties(read_table(spark, data_dir, "counties"))


STATE_COUNTY_NEST_SQL = """
SELECT s.state_id, s.state_name,
       coalesce(list({'county_id': c.county_id, 'name': c.name, 'median_age': c.median_age}
                     ORDER BY c.median_age NULLS LAST, c.county_id) FILTER (WHERE c.county_id IS NOT NULL), []) AS counties
FROM states s LEFT JOIN counties c ON c.state_id = s.state_id
GROUP BY s.state_id, s.state_name
"""


def state_county_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state with the array of its counties, youngest first (null ages last)."""
    states = read_table(spark, data_dir, "states").select("state_id", "state_name")
    counties = read_table(spark, data_dir, "counties").withColumn(
        "_age_missing", F.col("median_age").isNull()
    )
    return R.nest_join(
        states, counties, "state_id", ["county_id", "name", "median_age"], ["_age_missing", "median_age", "county_id"], "counties"
    )


COUNTY_EARNINGS_LOOKUP_SQL = """
SELECT c.county_id, c.state_id, s.state_name, s.median_earnings FROM counties c LEFT JOIN states s ON s.state_id = c.state_id
"""


def county_earnings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county with its state's name and median earnings (null when the state is unknown)."""
    counties = read_table(spark, data_dir, "counties").select("county_id", "state_id")
    states = read_table(spark, data_dir, "states").select("state_id", "state_name", "median_earnings")
    return counties.join(states, "state_id", "left").select("county_id", "state_id", "state_name", "median_earnings")


STATE_CHOROPLETH_SQL = f"""
WITH y AS ({YOUNGEST_COUNTIES_PER_STATE_SQL}),
     n AS (SELECT state_id, count(*) AS n FROM counties GROUP BY state_id)
SELECT s.state_id, s.state_name, s.median_earnings,
       CASE WHEN s.median_earnings IS NULL THEN NULL ELSE {_EARNINGS_BIN_SQL.replace('median_earnings', 's.median_earnings')} END AS bin,
       coalesce(n.n, 0)::BIGINT AS n_counties,
       coalesce((SELECT list(y.name ORDER BY y.position) FROM y WHERE y.state_id = s.state_id), []) AS youngest
FROM states s LEFT JOIN n ON n.state_id = s.state_id
"""


def choropleth(states: DataFrame, counties: DataFrame) -> DataFrame:
    """Per state: earnings class plus county count and up to five youngest county names."""
    bins = earnings_bins(states).join(states.select("state_id", "state_name"), "state_id")
    counts = counties.groupBy("state_id").agg(F.count(F.lit(1)).alias("n_counties"))
    young = youngest_counties(counties).groupBy("state_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_y")
    )
    out = bins.join(counts, "state_id", "left").join(young, "state_id", "left")
    return out.select(
        "state_id",
        "state_name",
        "median_earnings",
        "bin",
        F.coalesce("n_counties", F.lit(0)).cast("long").alias("n_counties"),
        F.coalesce(F.transform("_y", lambda s: s["name"]), F.array().cast("array<string>")).alias("youngest"),
    )


def state_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fill class and tooltip counties per state, from the stored tables."""
    return choropleth(read_table(spark, data_dir, "states"), read_table(spark, data_dir, "counties"))


def state_choropleth_job(spark: SparkSession, earnings_json: str, county_csv: str) -> DataFrame:
    """The same report from its raw inputs: a JSON array of states and a county CSV with header."""
    states = read_json(spark, earnings_json, STATE_SCHEMA, array_file=True)
    counties = read_csv(spark, county_csv, COUNTY_SCHEMA, header=True)
    return choropleth(states, counties)
