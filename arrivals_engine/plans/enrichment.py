"""Fact rows enriched with airport, state, calendar and label attributes;
each keeps the fact's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.operators.enrich import join_airport, join_calendar, join_code_labels, join_state_demographics
from arrivals_engine.plans.codes import labels_of
from arrivals_engine.plans import model
from arrivals_engine.plans.kpis import CHOSEN_AIRPORT_SQL
from arrivals_engine.plans.breakdowns import STATE_DEMOGRAPHICS_SQL
from arrivals_engine.plans.model import airport_dim_of, city_dim_of, fact_of


def run_arrivals_with_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the attributes of the airport chosen for its port code."""
    return join_airport(fact_of(spark, source_dir), airport_dim_of(spark, source_dir))


def run_arrivals_with_state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its address state's demographics, rolled up from cities."""
    return join_state_demographics(fact_of(spark, source_dir), city_dim_of(spark, source_dir))


def run_arrivals_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with calendar parts of its arrival and departure days."""
    return join_calendar(fact_of(spark, source_dir))


def run_arrivals_with_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with country, port and state names from the label file."""
    return join_code_labels(fact_of(spark, source_dir), labels_of(spark, source_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

_FACT = f"fact AS ({model.IMMIGRATION_FACT_SQL})"

ARRIVALS_WITH_AIRPORT_SQL = f"""
WITH {_FACT}, chosen AS ({CHOSEN_AIRPORT_SQL})
SELECT f.*, c.ident AS airport_ident, c.name AS airport_name, c.type AS airport_type, c.iso_region AS airport_region
FROM fact f LEFT JOIN chosen c ON c.local_code = f.port_code
"""

ARRIVALS_WITH_STATE_DEMOGRAPHICS_SQL = f"""
WITH {_FACT}, states AS ({STATE_DEMOGRAPHICS_SQL})
SELECT f.*, s.cities AS state_cities, s.total_population AS state_population, s.foreign_born AS state_foreign_born
FROM fact f LEFT JOIN states s ON s.state_code = f.address_code
"""

ARRIVALS_WITH_CALENDAR_SQL = f"""
WITH {_FACT}, cal AS ({model.CALENDAR_DIM_SQL})
SELECT f.*,
  a.year AS arrival_year, a.month AS arrival_month, a.dayofmonth AS arrival_dayofmonth,
  a.weekofyear AS arrival_weekofyear, a.dayofweek AS arrival_dayofweek,
  d.year AS departure_year, d.month AS departure_month, d.dayofmonth AS departure_dayofmonth,
  d.weekofyear AS departure_weekofyear, d.dayofweek AS departure_dayofweek
FROM fact f LEFT JOIN cal a ON a.datetime = f.arrival_date LEFT JOIN cal d ON d.datetime = f.departure_date
"""
