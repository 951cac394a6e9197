"""The star schema: the immigration fact and its calendar, airport and city
dimensions, built from the raw inputs in one pass each.

Every builder is a single projection or filter over a scan, so Catalyst
collapses it into one whole-stage-code-generated stage and prunes the scan to
the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.functions import (
    MODE_LABELS,
    VISA_LABELS,
    date_parts,
    decode_code,
    floor_to_int,
    numeric_code_to_text,
    sas_days_to_date,
    truncate_to_int,
)
from arrivals_engine.functions.codes import NO_INFO
from arrivals_engine.sinks.files import replace_parquet, replace_partitioned
from arrivals_engine.sources import (
    read_airport_codes,
    read_arrivals,
    read_city_demographics,
    read_parquet,
)
from arrivals_engine.workspace import job_dir


def fact_columns(mode_labels: dict[float, str] = MODE_LABELS, visa_labels: dict[float, str] = VISA_LABELS) -> list[Column]:
    """The columns of a fact row, from those of a raw arrival record."""
    return [
        truncate_to_int("i94yr").alias("year"),
        truncate_to_int("i94mon").alias("month"),
        truncate_to_int("i94bir").alias("age"),
        numeric_code_to_text("i94cit").alias("country_code"),
        F.col("i94port").alias("port_code"),
        decode_code("i94mode", mode_labels).alias("mode"),
        decode_code("i94visa", visa_labels).alias("visa_category"),
        F.coalesce(F.col("visatype"), F.lit(NO_INFO)).alias("visa_type"),
        F.col("gender"),
        truncate_to_int("biryear").alias("birth_year"),
        floor_to_int("arrdate").alias("arrival_date"),
        floor_to_int("depdate").alias("departure_date"),
        F.col("i94addr").alias("address_code"),
    ]


def build_immigration_fact(
    raw: DataFrame,
    mode_labels: dict[float, str] = MODE_LABELS,
    visa_labels: dict[float, str] = VISA_LABELS,
) -> DataFrame:
    """Raw arrival records to fact rows: typed, decoded, one row per record.

    No filter and no deduplication: repeated and corrected records stay.
    """
    return raw.select(*fact_columns(mode_labels, visa_labels))


def union_date_keys(fact: DataFrame) -> DataFrame:
    """Arrival and departure day of every fact row stacked into one column:
    2N rows, repeats and nulls kept.  One scan, via ``explode`` of a pair."""
    pair = F.array(
        F.struct(F.lit("arrival").alias("source"), F.col("arrival_date").alias("day")),
        F.struct(F.lit("departure").alias("source"), F.col("departure_date").alias("day")),
    )
    return fact.select(F.inline(pair))


def calendar_rows(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Date parts for each day number of ``days``."""
    d = sas_days_to_date(F.col(day_col))
    return days.select(F.col(day_col).cast("int").alias("datetime"), *date_parts(d))


def build_calendar_dim(fact: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct non-null arrival or departure day of the fact.

    ``distinct=False`` keeps all 2N stacked days, nulls and repeats included.
    The distinct step is a partial (map-side) aggregation, so a day that holds
    a third of all rows costs no more than any other.
    """
    days = union_date_keys(fact)
    if distinct:
        days = days.where(F.col("day").isNotNull()).select("day").distinct()
    return calendar_rows(days)


def build_airport_dim(airports: DataFrame) -> DataFrame:
    """Airports that carry a local code (any country, any type); all columns."""
    return airports.where(F.col("local_code").isNotNull()).select(*schemas.names(schemas.AIRPORT_DIM_COLUMNS))


def build_city_dim(cities: DataFrame) -> DataFrame:
    """City demographics with SQL-safe names, rows without a state code dropped."""
    renamed = cities.withColumnsRenamed(schemas.CITY_DIM_RENAMES)
    return renamed.where(F.col("state_code").isNotNull()).select(*schemas.names(schemas.CITY_DIM_COLUMNS))


# Readers of the built tables straight from a source folder.

def fact_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_immigration_fact(read_arrivals(spark, source_dir))


def airport_dim_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_airport_dim(read_airport_codes(spark, source_dir))


def city_dim_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_city_dim(read_city_demographics(spark, source_dir))


def calendar_dim_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_calendar_dim(fact_of(spark, source_dir))


# Staging: write the built tables as Parquet and read them back.

def stage_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by year, month and arrival day, replacing
    earlier output, and return it read back with partition columns typed."""
    replace_partitioned(fact, path, schemas.FACT_PARTITION_COLUMNS)
    return read_staged_fact(fact.sparkSession, path)


def read_staged_fact(spark: SparkSession, path: str) -> DataFrame:
    """A staged fact folder, with year, month and arrival_date recovered from
    the folder names as ints."""
    return read_parquet(spark, path, schemas.FACT).select(*schemas.names(schemas.FACT_COLUMNS))


def stage_calendar(calendar: DataFrame, path: str) -> DataFrame:
    replace_partitioned(calendar, path, schemas.CALENDAR_PARTITION_COLUMNS)
    return read_parquet(calendar.sparkSession, path, schemas.CALENDAR).select(*schemas.names(schemas.CALENDAR_COLUMNS))


def stage_table(df: DataFrame, path: str) -> DataFrame:
    replace_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def run_build_immigration_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, "immigration_fact", source_dir)
    return stage_fact(fact_of(spark, source_dir), out)


def run_build_calendar_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, "calendar_dim", source_dir)
    return stage_calendar(calendar_dim_of(spark, source_dir), out)


def run_build_airport_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, "airport_dim", source_dir)
    return stage_table(airport_dim_of(spark, source_dir), out)


def run_build_city_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, "city_dim", source_dir)
    return stage_table(city_dim_of(spark, source_dir), out)


def run_union_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_date_keys(fact_of(spark, source_dir))


# Reference SQL (DuckDB dialect) over the delivered tables, used to test the
# jobs above.  Each is a full statement; shared pieces are composed in.

IMMIGRATION_FACT_SQL = """
SELECT
  TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
  TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
  TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
  CAST(TRY_CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) AS country_code,
  i94port AS port_code,
  CASE WHEN i94mode = 1 THEN 'Air' WHEN i94mode = 2 THEN 'Sea' WHEN i94mode = 3 THEN 'Land' ELSE 'No Info' END AS mode,
  CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure' WHEN i94visa = 3 THEN 'Student'
       ELSE 'No Info' END AS visa_category,
  coalesce(visatype, 'No Info') AS visa_type,
  gender,
  TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
  TRY_CAST(floor(arrdate) AS INTEGER) AS arrival_date,
  TRY_CAST(floor(depdate) AS INTEGER) AS departure_date,
  i94addr AS address_code
FROM arrivals
"""

CALENDAR_DIM_SQL = f"""
WITH fact AS ({IMMIGRATION_FACT_SQL}),
days AS (
  SELECT arrival_date AS d FROM fact WHERE arrival_date IS NOT NULL
  UNION SELECT departure_date FROM fact WHERE departure_date IS NOT NULL
)
SELECT d AS datetime, 0 AS hour,
  CAST(day(DATE '1960-01-01' + d) AS INTEGER) AS dayofmonth,
  CAST(weekofyear(DATE '1960-01-01' + d) AS INTEGER) AS weekofyear,
  CAST(month(DATE '1960-01-01' + d) AS INTEGER) AS month,
  CAST(year(DATE '1960-01-01' + d) AS INTEGER) AS year,
  CAST(dayofweek(DATE '1960-01-01' + d) + 1 AS INTEGER) AS dayofweek
FROM days
"""

AIRPORT_DIM_SQL = """
SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality, gps_code,
       iata_code, local_code, coordinates
FROM airport_codes WHERE local_code IS NOT NULL
"""

CITY_DIM_SQL = """
SELECT city, state, median_age, male_population, female_population, total_population,
       number_of_veterans AS no_of_veterans, foreign_born, average_household_size AS avg_house_hold_size,
       state_code, race, count
FROM city_demographics WHERE state_code IS NOT NULL
"""

UNION_DATE_KEYS_SQL = f"""
WITH fact AS ({IMMIGRATION_FACT_SQL})
SELECT 'arrival' AS source, arrival_date AS day FROM fact
UNION ALL
SELECT 'departure' AS source, departure_date AS day FROM fact
"""
