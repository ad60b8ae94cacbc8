"""Both streaming jobs on small made-up files, stopped and started again between two deliveries."""

from __future__ import annotations

from datetime import datetime

from tabgraph.plans.flights import FLIGHT_SCHEMA, ingest_flights
from tabgraph.streaming.jobs import PARCEL_SCHEMA, clean_parcels_stream, upsert_flights_stream


def flight(number, delay, arrived, origin="AAA", airline="X1"):
    return (number, airline, 7, origin, "BBB", datetime(2016, 1, 5, 8), delay, delay, 100, False, datetime(2016, 1, arrived))


def test_flights_arriving_late_and_twice(spark, scratch):
    feed, table, progress = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/progress"
    first = [flight(1, 5, 9), flight(2, None, 8), flight(2, None, 8)]
    later = [flight(1, 1, 7), flight(2, 30, 10), flight(3, 0, 6), flight(1, 5, 9)]  # the first one is older than what is stored
    spark.createDataFrame(first, FLIGHT_SCHEMA).repartition(2).write.parquet(f"{feed}/day=1")
    upsert_flights_stream(spark, f"{feed}/*", table, progress, files_per_batch=1)
    spark.createDataFrame(later, FLIGHT_SCHEMA).repartition(3).write.parquet(f"{feed}/day=2")
    for _ in range(2):  # a run without new files changes nothing
        current = upsert_flights_stream(spark, f"{feed}/*", table, progress, files_per_batch=1)
        assert sorted((r["flight_id"], r["departure_delay"], r["ingested_at"].day) for r in current.collect()) == [(1, 5, 9), (2, 30, 10), (3, 0, 6)]


def test_parcels_are_cleaned_once(spark, scratch):
    feed, out, progress = f"{scratch}/feed", f"{scratch}/clean", f"{scratch}/progress"

    def parcel(number, zoning, date, rooms):
        return (number, zoning, date, rooms, *[None] * 7)

    spark.createDataFrame([parcel(1, "lar1", "2016-01-05", "4.0"), parcel(2, "R9*", "unknown", "x")], PARCEL_SCHEMA).write.parquet(f"{feed}/day=1")
    clean_parcels_stream(spark, f"{feed}/*", out, progress)
    spark.createDataFrame([parcel(3, None, "01/06/2016", "3")], PARCEL_SCHEMA).write.parquet(f"{feed}/day=2")
    rows = clean_parcels_stream(spark, f"{feed}/*", out, progress).collect()
    assert sorted((r["parcelid"], r["propertyzoningdesc"], r["transactiondate"], r["bedroomflag"]) for r in rows) == [
        (1, "LAR1", "Tuesday, January 05, 2016", True), (2, "R9", "unknown", None), (3, None, "Wednesday, January 06, 2016", False)
    ]


def test_ingest_parts_known_from_unknown_codes(spark, scratch):
    rows = [flight(1, 5, 9), flight(1, 5, 9), flight(1, 6, 10), flight(2, 0, 9, origin="10135"), flight(3, 0, 9, airline="Z0")]
    spark.createDataFrame(rows, FLIGHT_SCHEMA).write.parquet(f"{scratch}/feed")
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "airport_code string")
    clean = ingest_flights(spark, f"{scratch}/feed", airports, spark.createDataFrame([("X1",)], "airline_code string"), f"{scratch}/clean", f"{scratch}/odd")
    assert sorted(map(tuple, clean.collect())) == [rows[0], rows[2]]
    assert sorted((r["flight_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/odd").collect()) == [(2, "origin_airport"), (3, "airline")]
