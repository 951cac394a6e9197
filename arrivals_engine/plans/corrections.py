"""The loaded fact with one row per arrival record, kept current by corrections.

Records are sent again when they are corrected.  Each one keeps its surrogate id
for life, so tables that refer to it stay right.  The catalog table has one
partition per arrival day, and a delivery rewrites only the days that it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.functions import text_date_to_sas_days
from arrivals_engine.operators.keys import assign_positional_ids
from arrivals_engine.plans.model import fact_columns
from arrivals_engine.plans.records import current_versions
from arrivals_engine.workspace import checkpointed

CORRECTED_TABLE = "immigration_current"
DAY = "loaded_day"
NO_DAY = -(2**31)  # partition of records without an arrival day

RAW_COLUMNS = schemas.names(schemas.RAW_ARRIVAL_COLUMNS)
RESULT_COLUMNS = ["id", "cicid", *schemas.names(schemas.FACT_COLUMNS)]


def create_corrected_table(spark: SparkSession, database: str, location: str) -> str:
    """``delivered`` holds the record as it was sent, to tell whether another version is newer."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    columns = ", ".join(f"`{n}` {t}" for n, t in schemas.FACT_COLUMNS)
    delivered = ", ".join(f"`{n}`: {t}" for n, t in schemas.RAW_ARRIVAL_COLUMNS)
    table = f"{database}.{CORRECTED_TABLE}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, cicid DOUBLE, {columns}, delivered STRUCT<added: INT, {delivered}>, {DAY} INT) "
        f"USING parquet PARTITIONED BY ({DAY}) LOCATION '{location}/{CORRECTED_TABLE}'"
    )
    return table


def _switch_days(spark: SparkSession, table: str, version: str) -> None:
    """Point the table at the day folders of ``version``; doing it again does no harm."""
    days = spark.read.parquet(f"{version}/days").collect()
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({DAY} = {r['day']})" for r in days))
    filled = [f"PARTITION ({DAY} = {r['day']}) LOCATION '{version}/rows/{DAY}={r['day']}'" for r in days if r["filled"]]
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(filled))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('pending' = '')")
    spark.catalog.refreshTable(table)


def finish_pending(spark: SparkSession, table: str) -> None:
    """Complete a delivery that was stopped while its days were being switched."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if properties.get("pending"):
        _switch_days(spark, table, properties["pending"])


def apply_corrections(spark: SparkSession, delivery: DataFrame, table: str, versions_path: str) -> list[int]:
    """Carry a delivery of raw arrival records into the table; returns the days rewritten.

    A record replaces its earlier row if its version is newer (see
    ``current_versions``), also when its arrival day changes.  New records get
    the next ids.  Deliveries may overlap, come in any order and be applied
    again.  The changed days are written in full to a new folder before the table
    is pointed at them, so a delivery that is stopped can be repeated.  Replaced
    folders stay until someone removes them.
    """
    finish_pending(spark, table)
    current = spark.table(table)
    # Records are moved once, as delivered; their columns are taken from that again afterwards.
    delivered = F.struct(text_date_to_sas_days("dtadfile").alias("added"), *RAW_COLUMNS).alias("_sent")
    sent = current_versions(delivery.select(*RAW_COLUMNS)).select("cicid", delivered)
    stored = current.select("id", F.col(DAY).alias("_old_day"), F.col("cicid").alias("_cicid"), "delivered")
    newer = F.col("id").isNull() | (F.col("_sent") > F.col("delivered"))
    changed = checkpointed(sent.join(stored, F.col("cicid").eqNullSafe(F.col("_cicid")), "left").where(newer).drop("_cicid", "delivered"))
    last_id = current.agg(F.max("id")).first()[0] or 0
    added = assign_positional_ids(changed.where("id is null").drop("id"), start=last_id + 1)
    rows = (
        changed.where("id is not null")
        .unionByName(added)
        .select("id", "_sent", "_sent.*")
        .select("id", "cicid", *fact_columns(), F.col("_sent").alias("delivered"))
        .withColumn(DAY, F.coalesce("arrival_date", F.lit(NO_DAY)))
    )
    # One number per day, not per record.
    old_days = changed.select(F.col("_old_day").alias(DAY)).where(F.col(DAY).isNotNull())
    touched = sorted(r[0] for r in rows.select(DAY).union(old_days).distinct().collect())
    if not touched:
        return []
    replaced = changed.where("id is not null").select(F.col("id").alias("_id"))
    kept = current.where(F.col(DAY).isin(touched)).join(replaced, F.col("id") == F.col("_id"), "left_anti")
    version = f"{versions_path}/{uuid.uuid4().hex}"
    kept.unionByName(rows).hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{version}/rows")
    filled = {r[0] for r in spark.read.parquet(f"{version}/rows").select(DAY).distinct().collect()}
    spark.createDataFrame([(d, d in filled) for d in touched], "day int, filled boolean").write.parquet(f"{version}/days")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('pending' = '{version}')")
    _switch_days(spark, table, version)
    return touched
