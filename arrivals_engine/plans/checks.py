"""Quality checks, profiles and counts over the raw inputs and the built or
loaded star schema.  Each job writes its report beside its other output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine import schemas
from arrivals_engine.operators import quality
from arrivals_engine.plans import model
from arrivals_engine.plans.warehouse import built_tables, loaded_tables
from arrivals_engine.sources import (
    read_airport_codes,
    read_arrival_text,
    read_arrivals,
    read_city_demographics,
    read_label_files,
)
from arrivals_engine.workspace import job_dir


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "arrivals": read_arrivals(spark, source_dir),
        "arrival_text": read_arrival_text(spark, source_dir),
        "airport_codes": read_airport_codes(spark, source_dir),
        "city_demographics": read_city_demographics(spark, source_dir),
        "label_files": read_label_files(spark, source_dir),
    }


def _write_report(spark: SparkSession, report: DataFrame, job: str, source_dir: str) -> DataFrame:
    path = f"{job_dir(spark, job, source_dir)}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = built_tables(spark, source_dir)
    return quality.check_duplicates({n: tables[n] for n in ["immigration", "airport", "city"]})


def run_check_duplicates(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Duplicate report for fact, airport and city; on immigration a failure
    is only a warning (two travellers can look alike)."""
    report = _write_report(spark, check_duplicates_report(spark, source_dir), "check_duplicates", source_dir)
    warn_only = ["immigration"] if raise_on_failure else ["immigration", "airport", "city"]
    for warning in quality.enforce(report, "check_duplicates", warn_only=warn_only):
        logging.getLogger(__name__).warning(warning)
    return report


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.check_primary_keys(
        {name: (tables[name], schemas.WAREHOUSE_TABLES[name].key) for name in schemas.STAR_TABLES}
    )


def run_check_primary_keys(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Null and repeated primary-key values in the four loaded tables."""
    report = _write_report(spark, primary_key_report(loaded_tables(spark, source_dir)), "check_primary_keys", source_dir)
    if raise_on_failure:
        quality.enforce(report, "check_primary_keys")
    return report


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.check_foreign_keys(tables["immigration"], tables["airport"], tables["city"], tables["calendar"])


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact values that point to no dimension row, for the port, address and date keys."""
    return _write_report(spark, foreign_key_report(built_tables(spark, source_dir)), "check_foreign_keys", source_dir)


def run_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, row count and null count of every column of the four built tables."""
    return quality.profile_columns(built_tables(spark, source_dir))


def run_count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw input table."""
    return quality.count_rows(raw_tables(spark, source_dir))


def run_count_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct whole rows of each raw input table."""
    return quality.count_distinct_rows(raw_tables(spark, source_dir))


def run_preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 fact rows in a fixed total order."""
    return quality.preview_rows(model.fact_of(spark, source_dir), 20)


# Reference SQL (DuckDB dialect) for the jobs above.

_BUILT = {
    "immigration": model.IMMIGRATION_FACT_SQL,
    "calendar": model.CALENDAR_DIM_SQL,
    "airport": model.AIRPORT_DIM_SQL,
    "city": model.CITY_DIM_SQL,
}
_BUILT_COLUMNS = {
    "immigration": schemas.FACT_COLUMNS,
    "calendar": schemas.CALENDAR_COLUMNS,
    "airport": schemas.AIRPORT_DIM_COLUMNS,
    "city": schemas.CITY_DIM_COLUMNS,
}

CHECK_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_BUILT[name]}))) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_BUILT[name]}))) AS duplicate_rows,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_BUILT[name]}))) AS passed
FROM ({_BUILT[name]})"""
    for name in ["immigration", "airport", "city"]
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{fact_col}' AS fact_column, '{target}' AS target, count(*) AS checked_rows,
  count(*) FILTER (WHERE {fact_col} NOT IN (SELECT {col} FROM ({_BUILT[table]}) WHERE {col} IS NOT NULL)) AS missing_rows,
  count(*) FILTER (WHERE {fact_col} NOT IN (SELECT {col} FROM ({_BUILT[table]}) WHERE {col} IS NOT NULL)) = 0 AS passed
FROM ({model.IMMIGRATION_FACT_SQL}) WHERE {fact_col} IS NOT NULL"""
    for fact_col, target, table, col in [
        ("port_code", "airport.local_code", "airport", "local_code"),
        ("address_code", "city.state_code", "city", "state_code"),
        ("arrival_date", "calendar.datetime", "calendar", "datetime"),
        ("departure_date", "calendar.datetime", "calendar", "datetime"),
    ]
)

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{col}' AS column_name, '{kind}' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE "{col}" IS NULL) AS null_rows FROM ({_BUILT[name]})"""
    for name in schemas.STAR_TABLES
    for col, kind in _BUILT_COLUMNS[name]
)

COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["arrivals", "arrival_text", "airport_codes", "city_demographics", "label_files"]
)

COUNT_DISTINCT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ["arrivals", "arrival_text", "airport_codes", "city_demographics", "label_files"]
)

_FACT_ORDER = ", ".join(f'"{c}" ASC NULLS FIRST' for c in schemas.names(schemas.FACT_COLUMNS))
PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS INTEGER) AS rank, *
FROM ({model.IMMIGRATION_FACT_SQL}) ORDER BY {_FACT_ORDER} LIMIT 20
"""
