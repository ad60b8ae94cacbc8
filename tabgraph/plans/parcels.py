"""Cleaning jobs for raw property records (``parcels``: parcelid plus raw text attributes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.operators import cleaning as C
from tabgraph.session import read_table, scratch_path

# Recorded zoning edits, applied in this order; each replaces a whole cell.
ZONING_EDITS = [
    ("lar1", "LAR1"),
    ("LA R1", "LAR1"),
    ("LAR1 ", "LAR1"),
    ("LA R2", "lar2"),
    ("lar2", "LAR2"),
]
# The bedroom flag marks counts above this value; it sits after buildingqualitytypeid.
BEDROOM_THRESHOLD = 3
BEDROOM_FLAG_POSITION = 8
COUNT_COLUMNS = ["bedroomcnt", "fullbathcnt", "poolcnt", "buildingqualitytypeid", "yearbuilt"]


def _parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcels")


def recipe() -> list[C.Step]:
    """The recorded cleaning recipe for property records, in order."""
    return [
        C.remap_step("propertyzoningdesc", ZONING_EDITS),
        C.long_date_step("transactiondate", only_where=C.is_blank("propertyzoningdesc")),
        C.long_date_step("transactiondate"),
        C.flag_step("bedroomcnt", "bedroomflag", BEDROOM_THRESHOLD, BEDROOM_FLAG_POSITION),
        C.strip_suffix_step("propertyzoningdesc", "*"),
    ]


def clean_parcels(parcels: DataFrame) -> DataFrame:
    """Apply the recipe; row-local, so it is one projection and accepts a stream."""
    return C.apply_recipe(parcels, recipe())


_LONG_DATE_SQL = """coalesce(strftime(coalesce(
        try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%m/%d/%Y')),
        '%A, %B %d, %Y'), {c})"""
_REMAP_SQL = """CASE propertyzoningdesc WHEN 'lar1' THEN 'LAR1' WHEN 'LA R1' THEN 'LAR1' WHEN 'LAR1 ' THEN 'LAR1'
        WHEN 'LA R2' THEN 'LAR2' WHEN 'lar2' THEN 'LAR2' ELSE propertyzoningdesc END"""
_FLAG_SQL = "TRY_CAST(trim(bedroomcnt) AS DECIMAL(38,10)) > 3"

ZONING_VALUE_REMAP_SQL = f"SELECT parcelid, {_REMAP_SQL} AS propertyzoningdesc FROM parcels"


def zoning_value_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoning cells after the ordered literal edits."""
    p = _parcels(spark, data_dir)
    return C.remap_values(p, "propertyzoningdesc", ZONING_EDITS).select("parcelid", "propertyzoningdesc")


TRANSACTION_DATE_LONG_FORMAT_SQL = f"SELECT parcelid, {_LONG_DATE_SQL.format(c='transactiondate')} AS transactiondate FROM parcels"


def transaction_date_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction dates as long English text; cells that are not dates are kept."""
    return C.format_long_date(_parcels(spark, data_dir), "transactiondate").select("parcelid", "transactiondate")


BLANK_ZONING_DATE_FORMAT_SQL = f"""
SELECT parcelid, propertyzoningdesc,
       CASE WHEN propertyzoningdesc IS NULL OR propertyzoningdesc = ''
            THEN {_LONG_DATE_SQL.format(c='transactiondate')} ELSE transactiondate END AS transactiondate
FROM parcels
"""


def blank_zoning_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long date format applied only where the zoning code is blank."""
    p = _parcels(spark, data_dir)
    out = C.transform_where(p, "transactiondate", C.long_date_expr("transactiondate"), C.is_blank("propertyzoningdesc"))
    return out.select("parcelid", "propertyzoningdesc", "transactiondate")


BEDROOM_FLAG_SQL = f"SELECT parcelid, bedroomcnt, {_FLAG_SQL} AS bedroomflag FROM parcels"


def bedroom_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the bedroom count exceeds three; null when the count is not a number."""
    p = _parcels(spark, data_dir)
    return p.select("parcelid", "bedroomcnt", C.flag_expr("bedroomcnt", BEDROOM_THRESHOLD).alias("bedroomflag"))


ZONING_STRIP_MARKER_SQL = """
SELECT parcelid, CASE WHEN suffix(propertyzoningdesc, '*') THEN left(propertyzoningdesc, length(propertyzoningdesc) - 1)
                      ELSE propertyzoningdesc END AS propertyzoningdesc
FROM parcels
"""


def zoning_strip_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoning codes with one trailing asterisk removed."""
    return C.strip_suffix(_parcels(spark, data_dir), "propertyzoningdesc", "*").select("parcelid", "propertyzoningdesc")


ZONING_VALUE_FACET_SQL = """
SELECT nullif(propertyzoningdesc, '') AS value, count(*)::BIGINT AS n_rows FROM parcels GROUP BY 1
"""


def zoning_value_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw zoning codes with counts; blanks form one null bucket."""
    return C.value_facet(_parcels(spark, data_dir), "propertyzoningdesc")


ZONING_EDIT_SUGGESTIONS_SQL = """
WITH v AS (SELECT propertyzoningdesc AS value, count(*)::BIGINT AS n_rows,
                  replace(rtrim(translate(replace(propertyzoningdesc, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '*-&'), 'O', '0') AS code
           FROM parcels WHERE propertyzoningdesc IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, first_value(value) OVER (PARTITION BY code ORDER BY n_rows DESC, encode(value)) AS kept FROM v WHERE code <> '')
SELECT value AS from_value, kept AS to_value, n_rows FROM r WHERE value <> kept
"""


def zoning_edit_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits for the cleaning recipe, found in the data: each variant spelling of a zoning code with its usual one."""
    return C.spelling_edits(_parcels(spark, data_dir), "propertyzoningdesc")


PARCEL_NUMERIC_CAST_SQL = "SELECT parcelid, " + ", ".join(
    f"CASE WHEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) = floor(TRY_CAST(trim({c}) AS DECIMAL(38,10))) "
    f"THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,10)) AS INT) END AS {c}"
    for c in COUNT_COLUMNS
) + ", TRY_CAST(trim(replace(taxvaluedollarcnt, ',', '')) AS DECIMAL(38,10))::DOUBLE AS taxvaluedollarcnt FROM parcels"


def parcel_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts, year and tax value converted to numbers."""
    p = _parcels(spark, data_dir)
    return p.select(
        "parcelid",
        *[C.whole_number(c).alias(c) for c in COUNT_COLUMNS],
        C.money_number("taxvaluedollarcnt").alias("taxvaluedollarcnt"),
    )


def parcel_drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property table without the columns that hold no data."""
    return C.drop_empty_columns(_parcels(spark, data_dir))


PARCEL_CLEANING_RECIPE_SQL = f"""
WITH s1 AS (SELECT * REPLACE ({_REMAP_SQL} AS propertyzoningdesc) FROM parcels),
     s2 AS (SELECT * REPLACE (CASE WHEN propertyzoningdesc IS NULL OR propertyzoningdesc = ''
                THEN {_LONG_DATE_SQL.format(c='transactiondate')} ELSE transactiondate END AS transactiondate) FROM s1),
     s3 AS (SELECT * REPLACE ({_LONG_DATE_SQL.format(c='transactiondate')} AS transactiondate) FROM s2)
SELECT parcelid,
       CASE WHEN suffix(propertyzoningdesc, '*') THEN left(propertyzoningdesc, length(propertyzoningdesc) - 1)
            ELSE propertyzoningdesc END AS propertyzoningdesc,
       transactiondate, bedroomcnt, fullbathcnt, poolcnt, regionidzip, buildingqualitytypeid,
       {_FLAG_SQL} AS bedroomflag, taxvaluedollarcnt, yearbuilt, architecturalstyletypeid
FROM s3
"""


def parcel_cleaning_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded recipe on the raw table, write the cleaned table and read it back."""
    path = scratch_path(spark, "parcels-clean")
    clean_parcels(_parcels(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PARCEL_COLUMN_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM parcels) ON COLUMNS(*) INTO NAME column_name VALUE value),
     v AS (SELECT column_name, nullif(value, '') AS value, count(*) AS n FROM u GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS n_blank, count(value) AS n_distinct,
       coalesce(sum(n) FILTER (WHERE regexp_full_match(trim(replace(value, ',', '')), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')), 0)::BIGINT AS n_numbers,
       first(value ORDER BY n DESC, value) FILTER (WHERE value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS top_count
FROM v GROUP BY column_name
"""


def parcel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every column of the raw property table holds, to plan its cleaning."""
    return C.column_profile(_parcels(spark, data_dir))
