"""Every version of each arrival record, with the days on which it was current.

Figures reported in the past can be reproduced from it.  The history is a
catalog table in ranges of record numbers.  A delivery rewrites only the ranges
that it touches: their new rows go to a new folder, and the table is pointed at
them once they are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.functions import floor_to_int, text_date_to_sas_days
from arrivals_engine.functions.dates import date_to_sas_days, sas_days_to_date
from arrivals_engine.operators.partitions import partitions_to_sort
from arrivals_engine.plans import records
from arrivals_engine.plans.warehouse import database_name
from arrivals_engine.sources import read_arrivals
from arrivals_engine.workspace import job_dir, source_version, table_path

HISTORY_TABLE = "arrival_record_history"
RANGE = "record_range"
RECORDS_PER_RANGE = 10_000_000  # record numbers in one partition of the table

RAW_COLUMNS = schemas.names(schemas.RAW_ARRIVAL_COLUMNS)
VALIDITY_COLUMNS = ["version", "valid_from", "valid_to"]


def record_versions(arrivals: DataFrame) -> DataFrame:
    """One row per record number and added day, numbered from the earliest.

    Of several rows on one day the greatest over all columns counts.  A version
    is current from its added day until the next version's; unreadable days
    come first.  The order and number of deliveries make no difference.

    The rows are dealt out by ranges of record numbers, the only shuffle: it
    serves the choice and the numbering, and keeps each range in few tasks.
    Whole numbers are dealt out, as Spark shuffles again by a double.  Whole rows
    are sorted several times, so their partitions must fit in memory.
    """
    number = F.floor("cicid").alias("_number")
    added = text_date_to_sas_days("dtadfile").alias("valid_from")
    best = arrivals.select("*", number).repartitionByRange(partitions_to_sort(arrivals), "_number").groupBy("_number", "cicid", added).agg(F.max(F.struct(*RAW_COLUMNS)).alias("_row"))
    in_order = Window.partitionBy("_number", "cicid").orderBy(F.asc_nulls_first("valid_from"))
    return best.select(
        *[F.col("_row")[c].alias(c) for c in RAW_COLUMNS],
        F.row_number().over(in_order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def create_history_table(spark: SparkSession, database: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    columns = ", ".join(f"`{n}` {t}" for n, t in schemas.RAW_ARRIVAL_COLUMNS)
    table = f"{database}.{HISTORY_TABLE}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version INT, valid_from INT, valid_to INT, {RANGE} BIGINT) "
        f"USING parquet PARTITIONED BY ({RANGE}) LOCATION '{location}/{HISTORY_TABLE}'"
    )
    return table


def extend_history(spark: SparkSession, delivery: DataFrame, table: str, versions_path: str,
                   records_per_range: int = RECORDS_PER_RANGE) -> list[int]:
    """Merge a delivery of arrival records into the history; returns the ranges rewritten.

    A late version splits the interval of the one before it.  Merging a delivery
    again leaves the same rows.  A merge that stops midway leaves every range
    either old or new, and repeating it completes the rest.  Replaced folders
    stay until someone removes them.
    """
    in_range = F.floor(F.col("cicid") / records_per_range).cast("bigint")
    # One number per range, not per record.
    touched = sorted(r[0] for r in delivery.select(in_range).distinct().collect())
    if not touched:
        return []
    kept = spark.table(table).where(F.col(RANGE).isin(touched)).select(*RAW_COLUMNS)
    merged = record_versions(kept.unionByName(delivery.select(*RAW_COLUMNS))).withColumn(RANGE, in_range)
    folder = f"{versions_path}/{uuid.uuid4().hex}"
    merged.write.partitionBy(RANGE).parquet(folder)
    for r in touched:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({RANGE} = {r})")
        spark.sql(f"ALTER TABLE {table} PARTITION ({RANGE} = {r}) SET LOCATION '{folder}/{RANGE}={r}'")
    spark.catalog.refreshTable(table)
    return touched


def history_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history table, extended first if the delivered records are new to it."""
    work = job_dir(spark, "record_history", source_dir)
    table = create_history_table(spark, database_name(work), f"{work}/warehouse")
    delivery = source_version(spark, [table_path(source_dir, "arrivals")])
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if properties.get("delivery") != delivery:
        extend_history(spark, read_arrivals(spark, source_dir), table, f"{work}/versions")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('delivery' = '{delivery}')")
    return spark.table(table).select(*RAW_COLUMNS, *VALIDITY_COLUMNS)


def _month_end(day: Column) -> Column:
    return date_to_sas_days(F.last_day(sas_days_to_date(day)))


def arrivals_as_reported(history: DataFrame) -> DataFrame:
    """Arrivals per day as known at the end of each month.

    A version adds one to its arrival day at the first month end that it is
    current on, and takes it away at the first one after it was replaced.  Only
    these changes are counted and summed up, so no version is joined with every
    month end in its life.
    """
    # Two numbers; without any readable day both are null and no month is reported.
    first, last = history.agg(_month_end(F.min("valid_from")), _month_end(F.max("valid_from"))).first()
    first, last = F.lit(first).cast("int"), F.lit(last).cast("int")
    dated = history.select(floor_to_int("arrdate").alias("arrival_date"), "valid_from", "valid_to").where("arrival_date is not null")
    began = F.struct(F.coalesce(_month_end(F.col("valid_from")), first).alias("report_day"), F.lit(1).alias("change"))
    ended = F.struct(_month_end(F.col("valid_to")).alias("report_day"), F.lit(-1).alias("change"))
    changes = (
        dated.select("arrival_date", F.inline(F.array(began, ended)))
        .where("report_day is not null")
        .groupBy("arrival_date", "report_day")
        .agg(F.sum("change").alias("change"))
    )
    in_order = Window.partitionBy("arrival_date").orderBy("report_day")
    known = changes.select(
        "arrival_date", "report_day", F.sum("change").over(in_order).alias("arrivals"), F.lead("report_day").over(in_order).alias("_next")
    ).where("arrivals > 0")
    # The figure stays the same up to the month before the next change.
    month_start = lambda day: F.trunc(sas_days_to_date(day), "month")
    until = F.coalesce(F.add_months(month_start(F.col("_next")), -1), month_start(last))
    months = F.explode(F.sequence(month_start(F.col("report_day")), until, F.expr("interval 1 month")))
    return known.select(months.alias("_month"), "arrival_date", "arrivals").select(
        date_to_sas_days(F.last_day("_month")).alias("report_day"), "arrival_date", "arrivals"
    )


def run_arrival_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each arrival record with the days it was current."""
    return history_of(spark, source_dir)


def run_arrivals_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals as they were known at the end of each past month."""
    return arrivals_as_reported(history_of(spark, source_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

RECORD_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, {records._ADDED} AS valid_from,
    row_number() OVER (PARTITION BY cicid, {records._ADDED} ORDER BY {records._ALL_DESC}) AS place
  FROM arrivals
)
SELECT {records._RAW_COLS},
  CAST(row_number() OVER (PARTITION BY cicid ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER (PARTITION BY cicid ORDER BY valid_from NULLS FIRST) AS valid_to
FROM ranked WHERE place = 1
"""

ARRIVALS_AS_REPORTED_SQL = f"""
WITH versions AS ({RECORD_HISTORY_SQL}),
bounds AS (SELECT DATE '1960-01-01' + CAST(min(valid_from) AS INTEGER) AS lo, DATE '1960-01-01' + CAST(max(valid_from) AS INTEGER) AS hi FROM versions),
reports AS (
  SELECT last_day(CAST(m AS DATE)) - DATE '1960-01-01' AS report_day
  FROM (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m FROM bounds)
)
SELECT report_day, TRY_CAST(floor(arrdate) AS INTEGER) AS arrival_date, count(*) AS arrivals
FROM reports, versions
WHERE (valid_from IS NULL OR valid_from <= report_day) AND (valid_to IS NULL OR valid_to > report_day)
  AND TRY_CAST(floor(arrdate) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""
