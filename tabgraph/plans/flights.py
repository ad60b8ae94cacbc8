"""Flight reports over ``flights`` with the ``airports`` and ``airlines`` dimensions.

``flights`` is a feed: rows may repeat exactly, a flight may come again with a
later ``ingested_at`` and corrected delays, and some codes are unknown to the
dimensions.  Reports that count rows take the table as given; the ingest and
upsert jobs produce the clean and current views of it.

Aggregations run on the fact table before the dimension joins, so one row
per group reaches a join.  The dimensions are small and Catalyst broadcasts
them by measured size; nothing here forces a broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabgraph.operators import relational as R
from tabgraph.session import read_table, scratch_path
from tabgraph.sources.current_table import append_versions, read_current
from tabgraph.sources.tables import write_bucketed

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("airline", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("origin_airport", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("scheduled_departure", T.TimestampNTZType()),
        T.StructField("departure_delay", T.IntegerType()),
        T.StructField("arrival_delay", T.IntegerType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("cancelled", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
# A later ingest wins; should two differing rows share it, the larger delays win.
FLIGHT_VERSION = ["ingested_at", "departure_delay", "arrival_delay"]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


LATE_FLIGHT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE destination_airport = 'Q0H' AND arrival_delay > 20)::BIGINT AS late_arrivals,
       count(*) FILTER (WHERE origin_airport = 'Q0H' AND departure_delay > 20)::BIGINT AS late_departures
FROM flights
"""


def late_flight_counts(spark: SparkSession, data_dir: str, airport: str = "Q0H", threshold: int = 20) -> DataFrame:
    """Late arrivals into and late departures out of one airport, from one scan."""
    f = _flights(spark, data_dir).where(
        (F.col("destination_airport") == airport) | (F.col("origin_airport") == airport)
    )
    return R.count_where(
        f,
        late_arrivals=(F.col("destination_airport") == airport) & (F.col("arrival_delay") > threshold),
        late_departures=(F.col("origin_airport") == airport) & (F.col("departure_delay") > threshold),
    )


TOP_AIRLINES_BY_ARRIVAL_DELAY_SQL = """
SELECT f.airline AS airline_code, a.airline, avg(f.arrival_delay) AS avg_arrival_delay
FROM flights f JOIN airlines a ON a.airline_code = f.airline
GROUP BY f.airline, a.airline
ORDER BY avg_arrival_delay DESC NULLS LAST, airline_code
LIMIT 5
"""


def top_airlines_by_arrival_delay(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The carriers with the highest mean arrival delay, with their names."""
    per_code = _flights(spark, data_dir).groupBy(F.col("airline").alias("airline_code")).agg(
        F.avg("arrival_delay").alias("avg_arrival_delay")
    )
    named = per_code.join(_airlines(spark, data_dir), "airline_code")
    return named.orderBy(F.col("avg_arrival_delay").desc_nulls_last(), F.col("airline_code").asc()).limit(k).select(
        "airline_code", "airline", "avg_arrival_delay"
    )


AIRPORT_AIRLINE_PAIRS_SQL = """
SELECT DISTINCT f.origin_airport, f.airline AS airline_code, p.airport AS airport_name, a.airline AS airline_name
FROM flights f JOIN airports p ON p.airport_code = f.origin_airport JOIN airlines a ON a.airline_code = f.airline
"""


def airport_airline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which carriers fly out of which airports, by airport and carrier name."""
    pairs = _flights(spark, data_dir).select("origin_airport", F.col("airline").alias("airline_code")).distinct()
    ap = _airports(spark, data_dir).select(F.col("airport_code").alias("origin_airport"), F.col("airport").alias("airport_name"))
    al = _airlines(spark, data_dir).select("airline_code", F.col("airline").alias("airline_name"))
    return (
        pairs.join(ap, "origin_airport")
        .join(al, "airline_code")
        .select("origin_airport", "airline_code", "airport_name", "airline_name")
        .orderBy("airport_name", "airline_name", "origin_airport")
    )


ARRIVAL_DELAY_SHARE_SQL = """
SELECT f.destination_airport, p.airport AS airport_name,
       (count(*) FILTER (WHERE f.arrival_delay > 30) * 100 // count(*))::BIGINT AS delayed_pct
FROM flights f JOIN airports p ON p.airport_code = f.destination_airport
GROUP BY f.destination_airport, p.airport
HAVING count(*) FILTER (WHERE f.arrival_delay > 30) > 0
"""


def arrival_delay_share(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    """Whole-number percentage of arrivals delayed more than ``threshold`` minutes per destination."""
    shares = R.share_where(_flights(spark, data_dir), "destination_airport", F.col("arrival_delay") > threshold)
    shares = shares.where(F.col("n_match") > 0)
    ap = _airports(spark, data_dir).select(
        F.col("airport_code").alias("destination_airport"), F.col("airport").alias("airport_name")
    )
    return shares.join(ap, "destination_airport").select(
        "destination_airport", "airport_name", F.col("pct").cast("long").alias("delayed_pct")
    )


FLIGHTS_ENRICHED_SQL = """
SELECT f.flight_id, f.ingested_at, a.airline AS airline_name, o.airport AS origin_name,
       d.airport AS destination_name, f.departure_delay, f.arrival_delay
FROM flights f JOIN airlines a ON a.airline_code = f.airline
JOIN airports o ON o.airport_code = f.origin_airport
JOIN airports d ON d.airport_code = f.destination_airport
"""


def flights_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its carrier and both airport names (star join; unknown codes dropped)."""
    ap = _airports(spark, data_dir)
    al = _airlines(spark, data_dir).select("airline_code", F.col("airline").alias("airline_name"))
    origin = ap.select(F.col("airport_code").alias("origin_airport"), F.col("airport").alias("origin_name"))
    dest = ap.select(F.col("airport_code").alias("destination_airport"), F.col("airport").alias("destination_name"))
    f = _flights(spark, data_dir).withColumnRenamed("airline", "airline_code")
    return (
        f.join(al, "airline_code")
        .join(origin, "origin_airport")
        .join(dest, "destination_airport")
        .select("flight_id", "ingested_at", "airline_name", "origin_name", "destination_name", "departure_delay", "arrival_delay")
    )


AIRPORT_DELAY_EXTENT_SQL = """
SELECT origin_airport, min(departure_delay) AS min_departure_delay, max(departure_delay) AS max_departure_delay,
       min(arrival_delay) AS min_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM flights GROUP BY origin_airport
"""


def airport_delay_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of departure and arrival delays per origin airport, for chart axes."""
    return R.extent(_flights(spark, data_dir), ["departure_delay", "arrival_delay"], by=["origin_airport"])


AIRPORT_AIRLINE_DELAY_MATRIX_SQL = """
SELECT f.origin_airport, f.airline AS airline_code, p.airport AS airport_name, a.airline AS airline_name,
       count(*)::BIGINT AS n_flights, avg(f.arrival_delay) AS avg_arrival_delay
FROM flights f JOIN airports p ON p.airport_code = f.origin_airport JOIN airlines a ON a.airline_code = f.airline
GROUP BY ALL
"""


def airport_airline_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and flight count for every (origin airport, carrier) cell, named."""
    cells = _flights(spark, data_dir).groupBy("origin_airport", F.col("airline").alias("airline_code")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arrival_delay").alias("avg_arrival_delay")
    )
    ap = _airports(spark, data_dir).select(F.col("airport_code").alias("origin_airport"), F.col("airport").alias("airport_name"))
    al = _airlines(spark, data_dir).select("airline_code", F.col("airline").alias("airline_name"))
    return cells.join(ap, "origin_airport").join(al, "airline_code").select(
        "origin_airport", "airline_code", "airport_name", "airline_name", "n_flights", "avg_arrival_delay"
    )


# --- airport pairs ------------------------------------------------------------------------------

AIRPORT_LATITUDE_PAIRS_SQL = """
SELECT a.airport AS airport_a, b.airport AS airport_b, (a.latitude - b.latitude) ** 2 AS distance
FROM airports a JOIN airports b ON a.airport < b.airport
"""


def airport_latitude_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of differently named airports with their squared latitude difference."""
    pairs = R.pair_distances(_airports(spark, data_dir), "airport", "latitude")
    return pairs.select(F.col("name_a").alias("airport_a"), F.col("name_b").alias("airport_b"), "distance")


FARTHEST_AIRPORT_PAIRS_SQL = """
SELECT a.airport AS airport_a, b.airport AS airport_b, (a.latitude - b.latitude) ** 2 AS distance
FROM airports a JOIN airports b ON a.airport < b.airport
WHERE a.latitude IS NOT NULL AND b.latitude IS NOT NULL
ORDER BY distance DESC, airport_a, airport_b
LIMIT 10
"""


def farthest_airport_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airport pairs with the largest squared latitude difference."""
    pairs = R.farthest_pairs(_airports(spark, data_dir), "airport", "latitude", k)
    return pairs.select(F.col("name_a").alias("airport_a"), F.col("name_b").alias("airport_b"), "distance")


AIRPORT_PAIR_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_pairs FROM airports a JOIN airports b ON a.airport < b.airport
"""


def airport_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of airport pairs with different names, computed from per-name counts."""
    return R.pair_count(_airports(spark, data_dir), "airport")


# --- ingest, upsert and layout ------------------------------------------------------------------

FLIGHTS_INGEST_SQL = """
SELECT DISTINCT f.* FROM flights f
WHERE f.origin_airport IN (SELECT airport_code FROM airports)
  AND f.destination_airport IN (SELECT airport_code FROM airports)
  AND f.airline IN (SELECT airline_code FROM airlines)
"""


def validate_codes(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``reason``: the code columns whose value is unknown to the dimensions, or null if none.

    Each check is a left join against the distinct codes of a dimension, so the
    flight rows never group together and a hot airport costs nothing extra.
    """
    codes = airports.select(F.col("airport_code").alias("_code")).distinct()
    carriers = airlines.select(F.col("airline_code").alias("_carrier")).distinct()
    checked = (
        flights.join(codes.select(F.col("_code").alias("_o"), F.lit(True).alias("_origin_ok")), F.col("origin_airport") == F.col("_o"), "left")
        .join(codes.select(F.col("_code").alias("_d"), F.lit(True).alias("_dest_ok")), F.col("destination_airport") == F.col("_d"), "left")
        .join(carriers.select(F.col("_carrier").alias("_c"), F.lit(True).alias("_airline_ok")), F.col("airline") == F.col("_c"), "left")
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_origin_ok").isNull(), F.lit("origin_airport")),
        F.when(F.col("_dest_ok").isNull(), F.lit("destination_airport")),
        F.when(F.col("_airline_ok").isNull(), F.lit("airline")),
    )
    return checked.withColumn("reason", F.when(reason != "", reason)).drop(
        "_o", "_d", "_c", "_origin_ok", "_dest_ok", "_airline_ok"
    )


def ingest_flights(
    spark: SparkSession,
    flight_files: str,
    airports: DataFrame,
    airlines: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load the raw feed, quarantine rows with unknown codes and write the clean table.

    The feed is read with the declared flight schema.  Rows whose airport or
    carrier codes are unknown go to ``quarantine_path`` with a ``reason``
    naming the offending columns; the others are de-duplicated (exact copies
    collapse) and written to ``clean_path`` partitioned by departure date.
    Returns the clean table as stored.
    """
    raw = spark.read.schema(FLIGHT_SCHEMA).parquet(flight_files)
    # Checked once for each output: that costs less than keeping the whole feed on the executors.
    checked = validate_codes(raw, airports, airlines)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    # Range-partitioned on (date, flight): a busy day spreads over several tasks instead of one,
    # each task writes few date folders, and exact copies meet in one task, so the
    # de-duplication needs no second shuffle.
    clean = (
        checked.where(F.col("reason").isNull())
        .select(*FLIGHT_COLUMNS)
        .withColumn("departure_date", F.to_date("scheduled_departure"))
        .repartitionByRange("departure_date", "flight_id")
        .distinct()
    )
    clean.write.mode("errorifexists").partitionBy("departure_date").parquet(clean_path)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(clean_path).select(*FLIGHT_COLUMNS)


def flights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and de-duplicate the flight feed into a fresh clean table."""
    base = scratch_path(spark, "flights-ingest")
    return ingest_flights(
        spark,
        f"{data_dir}/flights.parquet",
        _airports(spark, data_dir),
        _airlines(spark, data_dir),
        f"{base}/clean",
        f"{base}/quarantine",
    )


FLIGHTS_QUARANTINE_SQL = """
SELECT f.*, concat_ws(',',
         CASE WHEN f.origin_airport NOT IN (SELECT airport_code FROM airports) THEN 'origin_airport' END,
         CASE WHEN f.destination_airport NOT IN (SELECT airport_code FROM airports) THEN 'destination_airport' END,
         CASE WHEN f.airline NOT IN (SELECT airline_code FROM airlines) THEN 'airline' END) AS reason
FROM flights f
WHERE f.origin_airport NOT IN (SELECT airport_code FROM airports)
   OR f.destination_airport NOT IN (SELECT airport_code FROM airports)
   OR f.airline NOT IN (SELECT airline_code FROM airlines)
"""


def flights_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the ingest rejects, each with the code columns that are unknown to the dimensions."""
    checked = validate_codes(_flights(spark, data_dir).select(*FLIGHT_COLUMNS), _airports(spark, data_dir), _airlines(spark, data_dir))
    return checked.where(F.col("reason").isNotNull())


FLIGHTS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id
         ORDER BY ingested_at DESC, departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) AS rn
  FROM flights) WHERE rn = 1
"""


def current_flights(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every flight stored at ``path``."""
    return read_current(spark, path, FLIGHT_SCHEMA, "flight_id", FLIGHT_VERSION)


def upsert_flights(feed: DataFrame, path: str) -> DataFrame:
    """Merge ``feed`` into the flight table at ``path``; returns the current flights."""
    append_versions(feed.select(*FLIGHT_COLUMNS), path, "flight_id", FLIGHT_VERSION)
    return current_flights(feed.sparkSession, path)


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a new current-state table and read it back."""
    return upsert_flights(_flights(spark, data_dir), scratch_path(spark, "flights-current"))


FLIGHTS_BUCKETED_LAYOUT_SQL = "SELECT * FROM flights"


def flights_bucketed_layout(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Store flights bucketed and sorted by origin airport, and read the stored table back."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"flights_by_origin_{uuid.uuid4().hex[:10]}"
    stored = write_bucketed(
        _flights(spark, data_dir).select(*FLIGHT_COLUMNS), name, "origin_airport", n, scratch_path(spark, name)
    )
    return stored.select(*FLIGHT_COLUMNS)


FLIGHTS_CURRENT_BY_DAY_SQL = """
SELECT * EXCLUDE (rn), CAST(scheduled_departure AS DATE) AS departure_date FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id
         ORDER BY ingested_at DESC, departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) AS rn
  FROM flights) WHERE rn = 1
"""


def write_current_by_day(feed: DataFrame, out_path: str) -> DataFrame:
    """Store the newest version of every flight, partitioned by scheduled departure date.

    Reports that filter on ``departure_date`` read only the matching folders,
    and a corrected flight is counted once.  The newest version per flight is a
    partial ``max_by`` aggregate; the write is range-partitioned on
    ``(departure_date, flight_id)`` so a busy day spreads over several tasks.
    Returns the table as stored.
    """
    spark = feed.sparkSession
    current = R.newest_per_key(feed.select(*FLIGHT_COLUMNS), "flight_id", FLIGHT_VERSION)
    (
        current.withColumn("departure_date", F.to_date("scheduled_departure"))
        .repartitionByRange("departure_date", "flight_id")
        .write.mode("errorifexists")
        .partitionBy("departure_date")
        .parquet(out_path)
    )
    schema = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField("departure_date", T.DateType())])
    return spark.read.schema(schema).parquet(out_path).select(*FLIGHT_COLUMNS, "departure_date")


def flights_current_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state flight table (newest version per flight), stored by departure date."""
    return write_current_by_day(_flights(spark, data_dir), scratch_path(spark, "flights-current-by-day"))


AIRPORT_DAILY_DELAY_SERIES_SQL = """
SELECT origin_airport, CAST(scheduled_departure AS DATE) AS departure_date, count(*) AS n_flights, avg(arrival_delay) AS avg_arrival_delay
FROM (SELECT *, row_number() OVER (PARTITION BY flight_id
             ORDER BY ingested_at DESC, departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) AS rn FROM flights)
WHERE rn = 1 GROUP BY ALL
"""


def daily_delays(by_day: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Flights and mean arrival delay per origin airport and date, from flights stored by departure date.

    With ``first`` or ``last`` only the folders of those dates are read.
    """
    day = F.col("departure_date")
    if first is not None:
        by_day = by_day.where(day >= F.lit(first).cast("date"))
    if last is not None:
        by_day = by_day.where(day <= F.lit(last).cast("date"))
    return by_day.groupBy("origin_airport", "departure_date").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arrival_delay").alias("avg_arrival_delay")
    )


def airport_daily_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time series behind the delay charts, over the current version of every flight."""
    return daily_delays(flights_current_by_day(spark, data_dir))


AIRLINE_DELAY_LIKE_FOR_LIKE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id
             ORDER BY ingested_at DESC, departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) AS rn FROM flights)
           WHERE rn = 1 AND arrival_delay IS NOT NULL AND airline IN (SELECT airline_code FROM airlines)),
     e AS (SELECT *, avg(arrival_delay) OVER (PARTITION BY origin_airport, destination_airport) AS usual FROM f)
SELECT e.airline AS airline_code, a.airline, count(*) AS n_flights, avg(e.arrival_delay) AS avg_delay, avg(e.usual) AS expected_delay,
       round(avg(e.arrival_delay) - avg(e.usual), 6) AS difference
FROM e JOIN airlines a ON a.airline_code = e.airline GROUP BY ALL
"""


def against_usual(rows: DataFrame, who: str, setting: Sequence[str], value: str) -> DataFrame:
    """Per ``who``: row count, mean ``value`` and the mean expected from the settings of its rows.

    A row's expected value is the mean of all rows of its setting.  Rows are summed
    per ``who`` and setting first, so a busy setting is one row each in what follows.
    """
    cells = rows.groupBy(who, *setting).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    usual = cells.groupBy(*setting).agg((F.sum("total") / F.sum("n")).alias("usual"))
    return cells.join(usual, list(setting)).groupBy(who).agg(
        F.sum("n").alias("n_rows"), (F.sum("total") / F.sum("n")).alias("mean"), (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected")
    )


def airline_delay_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay against what is usual on the routes it flies."""
    current = R.newest_per_key(_flights(spark, data_dir), "flight_id", FLIGHT_VERSION)
    named = _airlines(spark, data_dir).withColumnRenamed("airline", "name")
    counted = current.where("arrival_delay is not null").join(named, F.col("airline") == F.col("airline_code"), "left_semi")
    found = against_usual(counted, "airline", ["origin_airport", "destination_airport"], "arrival_delay")
    return found.join(named, F.col("airline") == F.col("airline_code")).select(
        "airline_code", F.col("name").alias("airline"), F.col("n_rows").alias("n_flights"), F.col("mean").alias("avg_delay"),
        F.col("expected").alias("expected_delay"), F.round(F.col("mean") - F.col("expected"), 6).alias("difference"),
    )
