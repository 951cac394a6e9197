"""The five KPIs, brought up to date by recounting only days that changed.

Counts per arrival day, port and age band are kept in one folder per day, each
with the version of the fact's day that it was counted from.  A refresh
compares versions by the names, sizes and times of files, recounts the days
that differ, and adds up the small counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.functions import age_group
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.operators.dimensions import choose_airport_per_code
from arrivals_engine.plans.daily_fact import DAY, DAY_TABLE, fact_folder
from arrivals_engine.plans.kpis import airports_by_city_type
from arrivals_engine.plans.model import build_airport_dim
from arrivals_engine.sinks.files import replace_days, replace_parquet
from arrivals_engine.workspace import checkpointed

COUNT_SCHEMA = "port_code string, air boolean, age_group string, arrivals long, version string, arrival_date int"
KPI_SCHEMA = "kpi string, region string, name string, type string, value long"


def day_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``arrival_date`` and ``version`` of every day folder; files are listed, not opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    day = F.regexp_extract("path", f"/{DAY}=([^/]+)/", 1).try_cast("int").alias(DAY)
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return files.groupBy(day).agg(F.sum(marks).cast("string").alias("version"))


def count_days(fact: DataFrame) -> DataFrame:
    """Arrivals per day, port, age band and whether they came by air."""
    air = F.coalesce(F.col("mode") == "Air", F.lit(False)).alias("air")
    return fact.groupBy(DAY, "port_code", air, age_group("age").alias("age_group")).agg(F.count(F.lit(1)).alias("arrivals"))


def refresh_day_counts(spark: SparkSession, database: str, location: str, folder: str) -> tuple[DataFrame, list[int | None]]:
    """Recount the days whose files changed since the last refresh.

    Returns the counts of all days and the list of days recounted.
    """
    spark.createDataFrame([], COUNT_SCHEMA).write.mode("ignore").partitionBy(DAY).parquet(folder)
    read = lambda: spark.read.schema(COUNT_SCHEMA).parquet(folder)
    current = checkpointed(day_versions(spark, fact_folder(location)))
    known = read().select(DAY, "version").distinct().withColumnsRenamed({DAY: "_day", "version": "_version"})
    same = F.col(DAY).eqNullSafe(F.col("_day")) & (F.col("version") == F.col("_version"))
    changed = [r[0] for r in current.join(known, same, "left_anti").select(DAY).collect()]
    if changed:
        days = F.col(DAY).isin([d for d in changed if d is not None])
        fact = spark.table(f"{database}.{DAY_TABLE}").where(days | F.col(DAY).isNull() if None in changed else days)
        marks = bounded_broadcast(current.withColumnRenamed(DAY, "_day"))
        counts = count_days(fact).join(marks, F.col(DAY).eqNullSafe(F.col("_day"))).drop("_day")
        replace_days(counts.select("port_code", "air", "age_group", "arrivals", "version", DAY), folder, [DAY])
    # Days that the fact no longer holds drop out here.
    marks = current.withColumnsRenamed({DAY: "_day", "version": "_version"})
    return read().join(bounded_broadcast(marks), same, "left_semi"), changed


def kpis_from_counts(counts: DataFrame, airports: DataFrame, peak_days: int = 10) -> DataFrame:
    """All KPIs as one table: ``kpi``, ``region``, ``name``, ``type``, ``value``."""
    airport_dim = build_airport_dim(airports)
    by = lambda column, rows=counts: rows.groupBy(column).agg(F.sum("arrivals").alias("value"))
    by_port = by("port_code", counts.where("air"))
    chosen = bounded_broadcast(choose_airport_per_code(airport_dim).select("local_code", "type"))
    by_type = by_port.join(chosen, by_port["port_code"] == chosen["local_code"], "left")
    by_day = by(DAY, counts.where(F.col(DAY).isNotNull())).orderBy(F.desc("value"), DAY).limit(peak_days)
    parts = {
        "arrivals_by_airport": by_port.withColumnRenamed("port_code", "name"),
        "arrivals_by_airport_type": by_type.groupBy(F.coalesce("type", F.lit("unknown")).alias("type")).agg(F.sum("value").alias("value")),
        "arrivals_by_age_group": by("age_group").withColumnRenamed("age_group", "name"),
        "peak_arrival_days": by_day.select(F.col(DAY).cast("string").alias("name"), "value"),
        "airports_by_city_type": airports_by_city_type(airport_dim).withColumnsRenamed(
            {"iso_region": "region", "municipality": "name", "airports": "value"}
        ),
    }
    named = [df.withColumn("kpi", F.lit(kpi)) for kpi, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select("kpi", "region", "name", "type", "value")


def refresh_daily_kpis(spark: SparkSession, database: str, location: str, airports: DataFrame, work: str) -> DataFrame:
    """Refresh the KPIs below ``work`` from the fact loaded by day; returns them.

    The files stay as they are if no figure changed.
    """
    counts, _ = refresh_day_counts(spark, database, location, f"{work}/day_counts")
    fresh = checkpointed(kpis_from_counts(counts, airports))
    path = f"{work}/kpis"
    spark.createDataFrame([], KPI_SCHEMA).write.mode("ignore").parquet(path)
    stored = spark.read.schema(KPI_SCHEMA).parquet(path)
    if not (fresh.exceptAll(stored).isEmpty() and stored.exceptAll(fresh).isEmpty()):
        replace_parquet(fresh, path)
    return spark.read.schema(KPI_SCHEMA).parquet(path)
