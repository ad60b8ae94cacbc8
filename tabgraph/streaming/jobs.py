"""Streaming versions of the flight upsert and the property cleaning recipe.

Both read a folder of Parquet files as a stream with a declared schema and
keep their progress in a checkpoint folder, so a stopped job resumes where it
left off.  Both use ``availableNow`` triggers: each run consumes what has
arrived and stops, which is how scheduled incremental jobs run; a
``processingTime`` trigger turns either into a continuously running job.

* The flight job appends every version to the stored flights, of which reading
  keeps the newest.  No watermark is used: a late row is never dropped, and
  arrival order does not matter.
* The cleaning job applies the row-local recipe and appends to a Parquet
  folder.

The commit log of Spark's file sink makes both outputs exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabgraph.plans.flights import FLIGHT_SCHEMA, current_flights
from tabgraph.plans.parcels import clean_parcels

PARCEL_SCHEMA = T.StructType(
    [T.StructField("parcelid", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "propertyzoningdesc", "transactiondate", "bedroomcnt", "fullbathcnt", "poolcnt", "regionidzip",
            "buildingqualitytypeid", "taxvaluedollarcnt", "yearbuilt", "architecturalstyletypeid",
        ]
    ]
)


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _append(rows: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Store the rows that have arrived since the last run, and stop."""
    sink = rows.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
    sink.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def upsert_flights_stream(
    spark: SparkSession,
    feed_folder: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the flight files that have arrived and return the newest version of every flight."""
    _append(_source(spark, feed_folder, FLIGHT_SCHEMA, files_per_batch), table_path, checkpoint_path)
    return current_flights(spark, table_path)


def clean_parcels_stream(
    spark: SparkSession,
    records_folder: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the property files that have arrived, clean them and append the rows to ``output_path``."""
    _append(clean_parcels(_source(spark, records_folder, PARCEL_SCHEMA, files_per_batch)), output_path, checkpoint_path)
    return spark.read.parquet(output_path)


__all__ = ["FLIGHT_SCHEMA", "PARCEL_SCHEMA", "clean_parcels_stream", "upsert_flights_stream"]
