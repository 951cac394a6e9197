"""Arrival records as delivered: CSV text, JSON staging, current versions
and day-by-day loads of the staged fact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.functions import text_date_to_sas_days
from arrivals_engine.operators.partitions import partitions_to_sort
from arrivals_engine.plans.model import read_staged_fact
from arrivals_engine.plans.warehouse import database_name
from arrivals_engine.sinks.files import replace_days
from arrivals_engine.sources import cast_arrival_text, read_arrival_text, read_arrivals
from arrivals_engine.workspace import job_dir

RECORD_TABLE = "arrival_records"


def current_versions(records: DataFrame) -> DataFrame:
    """One row per record number: the version with the latest added day
    (unreadable days count as earliest); ties go to the row greatest over all
    columns in table order (nulls lowest, NaN highest, text by code point).

    The choice does not depend on input order or batching.  A ``max`` over a
    struct sorts its input.  Few record numbers repeat, so rows are dealt out
    by record number first and sorted once, in partitions that fit in memory.
    """
    cols = records.columns
    key = F.struct(text_date_to_sas_days("dtadfile").alias("_added"), *[F.col(f"`{c}`") for c in cols])
    best = records.repartition(partitions_to_sort(records), "cicid").groupBy("cicid").agg(F.max(key).alias("_v"))
    return best.select(*[F.col("_v").getField(c).alias(c) for c in cols])


def merge_records(spark: SparkSession, incoming: DataFrame, table: str, versions_path: str) -> DataFrame:
    """Merge records into a catalog table keyed by cicid: new record numbers
    are inserted and older versions replaced.  Merging the same input again,
    or in any order or batches, leaves the same table.

    The merged rows go to a new folder below ``versions_path``, and the table is
    pointed at it once they are complete.  A merge that is stopped leaves the
    table as it was.  Earlier versions stay until someone removes them.
    """
    merged = current_versions(spark.table(table).unionByName(incoming.select(*schemas.names(schemas.RAW_ARRIVAL_COLUMNS))))
    version = f"{versions_path}/{uuid.uuid4().hex}"
    merged.write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_record_table(spark: SparkSession, database: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    cols = ", ".join(f"`{n}` {t.upper()}" for n, t in schemas.RAW_ARRIVAL_COLUMNS)
    name = f"{database}.{RECORD_TABLE}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}/{RECORD_TABLE}'")
    return name


def load_daily_increment(increment: DataFrame, target: str) -> None:
    """Add or replace the whole arrival days held by ``increment`` in a staged
    fact folder; every other day is left untouched.

    Late records of a day lie under several file months, so folders of a
    reloaded day that the increment does not fill are emptied.
    """
    spark = increment.sparkSession
    keys = schemas.FACT_PARTITION_COLUMNS
    increment = increment.select(*schemas.names(schemas.FACT_COLUMNS))
    new = increment.select(*keys).distinct().collect()
    replace_days(increment, target, keys)
    filled, days = {tuple(r) for r in new}, {r["arrival_date"] for r in new}
    for folder in read_staged_fact(spark, target).select(*keys).distinct().collect():
        if folder["arrival_date"] in days and tuple(folder) not in filled:
            names = (f"{k}={'__HIVE_DEFAULT_PARTITION__' if folder[k] is None else folder[k]}" for k in keys)
            increment.drop(*keys).limit(0).write.mode("overwrite").parquet("/".join([target, *names]))


def read_daily_target(spark: SparkSession, target: str) -> DataFrame:
    return read_staged_fact(spark, target)


def run_read_arrivals_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records delivered as text, cast by name to the raw schema."""
    return cast_arrival_text(read_arrival_text(spark, source_dir))


def run_upsert_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arrival records into a table holding one current version per record number."""
    work = job_dir(spark, "arrival_records", source_dir)
    table = create_record_table(spark, database_name(work), f"{work}/warehouse")
    return merge_records(spark, read_arrivals(spark, source_dir), table, f"{work}/versions")


# Reference SQL (DuckDB dialect) for the jobs above.

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
READ_ARRIVALS_CSV_SQL = "SELECT " + ",\n  ".join(
    (
        f"CASE WHEN lower(trim({n})) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({n}), '{_DECIMAL}') THEN TRY_CAST(trim({n}) AS DOUBLE) END AS {n}"
    )
    if t == "double"
    else n
    for n, t in schemas.RAW_ARRIVAL_COLUMNS
) + "\nFROM arrival_text"

_ADDED = (
    "CASE WHEN regexp_full_match(split_part(dtadfile, '.', 1), '[0-9]{8}') "
    "THEN CAST(try_strptime(split_part(dtadfile, '.', 1), '%Y%m%d') AS DATE) - DATE '1960-01-01' END"
)
_ALL_DESC = ", ".join(f'"{n}" DESC NULLS LAST' for n, _ in schemas.RAW_ARRIVAL_COLUMNS)
_ALL_ASC = ", ".join(f'"{n}" ASC NULLS FIRST' for n, _ in schemas.RAW_ARRIVAL_COLUMNS)
_RAW_COLS = ", ".join(f'"{n}"' for n, _ in schemas.RAW_ARRIVAL_COLUMNS)

UPSERT_ARRIVAL_RECORDS_SQL = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {_ADDED} DESC NULLS LAST, {_ALL_DESC}) AS rn FROM arrivals
) WHERE rn = 1
"""

FIRST_VERSIONS_SQL = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {_ADDED} ASC NULLS FIRST, {_ALL_ASC}) AS rn FROM arrivals
) WHERE rn = 1
"""

DAILY_PORT_COUNTS_SQL = """
SELECT i94port AS port_code, TRY_CAST(floor(arrdate) AS INTEGER) AS arrival_date, count(*) AS arrivals
FROM arrivals WHERE TRY_CAST(floor(arrdate) AS INTEGER) IS NOT NULL GROUP BY 1, 2
"""

LATE_RECORD_CUTOFF_SQL = f"""
WITH d AS (
  SELECT TRY_CAST(floor(arrdate) AS INTEGER) AS event_day, {_ADDED} AS added_day FROM arrivals
)
SELECT event_day AS arrival_date, count(*) FILTER (WHERE added_day - event_day <= 14) AS on_time,
  count(*) FILTER (WHERE added_day - event_day > 14) AS late
FROM d WHERE event_day IS NOT NULL AND added_day IS NOT NULL GROUP BY 1
"""
