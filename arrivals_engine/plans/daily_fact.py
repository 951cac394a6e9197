"""The loaded arrival fact kept by arrival day, for questions about one day.

The catalog table has one partition per arrival day, whatever file month its
records came in, so a question about a day reads that day's folder only, and a
reload replaces whole days without touching others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.operators.conform import conform
from arrivals_engine.plans import model
from arrivals_engine.plans.warehouse import database_name
from arrivals_engine.sinks.files import replace_days, replace_partitioned
from arrivals_engine.workspace import job_dir, source_version, table_path

DAY_TABLE = "immigration_by_day"
DAY = "arrival_date"

_FACT_TABLE = schemas.WAREHOUSE_TABLES["immigration"]


def fact_folder(location: str) -> str:
    """Where the day folders of the table lie."""
    return f"{location}/{DAY_TABLE}"


def load_all_days(fact: DataFrame, database: str, location: str) -> DataFrame:
    """Replace the whole table; returns the rows that do not fit the declared types."""
    spark = fact.sparkSession
    good, rejected = conform(fact, _FACT_TABLE)
    replace_partitioned(good, fact_folder(location), [DAY])
    columns = ", ".join(f"`{c.name}` {c.ddl_type}" for c in _FACT_TABLE.columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    # The table names its own folder, so dropping it leaves the rows just written.
    spark.sql(f"DROP TABLE IF EXISTS {database}.{DAY_TABLE}")
    spark.sql(
        f"CREATE TABLE {database}.{DAY_TABLE} ({columns}) USING parquet "
        f"PARTITIONED BY ({DAY}) LOCATION '{fact_folder(location)}'"
    )
    spark.catalog.recoverPartitions(f"{database}.{DAY_TABLE}")
    return rejected


def reload_days(fact: DataFrame, database: str, location: str) -> DataFrame:
    """Replace the days that ``fact`` holds in full; all others stay as they are.

    Returns the rows that do not fit the declared types.
    """
    good, rejected = conform(fact, _FACT_TABLE)
    replace_days(good, fact_folder(location), [DAY])
    fact.sparkSession.catalog.recoverPartitions(f"{database}.{DAY_TABLE}")
    fact.sparkSession.catalog.refreshTable(f"{database}.{DAY_TABLE}")
    return rejected


def loaded_days(spark: SparkSession, database: str) -> DataFrame:
    """Days in the table, read from its partitions alone."""
    parts = spark.sql(f"SHOW PARTITIONS {database}.{DAY_TABLE}")
    return parts.select(F.substring_index("partition", "=", -1).try_cast("int").alias(DAY)).where(F.col(DAY).isNotNull())


def read_day(spark: SparkSession, database: str, day: int) -> DataFrame:
    """All records of one arrival day; only that day's folder is read."""
    table = spark.table(f"{database}.{DAY_TABLE}")
    return table.where(F.col(DAY) == day).select(*schemas.names(schemas.FACT_COLUMNS))


def run_read_loaded_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the latest arrival day, read from the fact loaded by day."""
    work = job_dir(spark, "daily_fact", source_dir)
    database, location = database_name(work), f"{work}/warehouse"
    delivery, loaded = source_version(spark, [table_path(source_dir, "arrivals")]), None
    if spark.catalog.tableExists(f"{database}.{DAY_TABLE}"):
        loaded = spark.sql(f"SHOW TBLPROPERTIES {database}.{DAY_TABLE} ('delivery')").first()["value"]
    if loaded != delivery:
        rejected = load_all_days(model.fact_of(spark, source_dir), database, location)
        rejected.write.mode("overwrite").parquet(f"{work}/rejected")
        spark.sql(f"ALTER TABLE {database}.{DAY_TABLE} SET TBLPROPERTIES ('delivery' = '{delivery}')")
    latest = loaded_days(spark, database).agg(F.max(DAY)).first()[0]
    return read_day(spark, database, -1 if latest is None else latest)


# Reference SQL (DuckDB dialect) for the job above.

LATEST_DAY_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}),
fits AS (
  SELECT * FROM fact WHERE {" AND ".join(
    f"coalesce(length({c.name}), 0) <= {c.length}" for c in _FACT_TABLE.columns if c.kind == "varchar")}
)
SELECT * FROM fits WHERE arrival_date = (SELECT max(arrival_date) FROM fits)
"""
