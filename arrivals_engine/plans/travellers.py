"""Distinct travellers of any period, from small summaries per port and day.

A summary is a HyperLogLog sketch of admission numbers.  Sketches of several
days or ports merge into one for all of them, in which a traveller counts once,
so the arrival records are read once per day and never again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.functions import floor_to_int
from arrivals_engine.functions.dates import date_to_sas_days, sas_days_to_date
from arrivals_engine.sinks.files import replace_days
from arrivals_engine.sources import read_arrivals
from arrivals_engine.workspace import job_dir

SKETCH_SIZE = 14  # 2**14 registers: a standard error of 0.8%
SUMMARY_SCHEMA = "port_code string, sketch binary, arrival_date int"


def summarize_days(arrivals: DataFrame) -> DataFrame:
    """One sketch per port and arrival day; rows without an arrival day are left out."""
    return (
        arrivals.select(F.col("i94port").alias("port_code"), floor_to_int("arrdate").alias("arrival_date"), F.col("admnum").cast("string").alias("_id"))
        .where("arrival_date is not null")
        .groupBy("port_code", "arrival_date")
        .agg(F.hll_sketch_agg("_id", SKETCH_SIZE).alias("sketch"))
    )


def store_summaries(arrivals: DataFrame, folder: str) -> None:
    """Store the summaries of all days in ``arrivals``; a day that is there
    already is replaced, all others stay as they are."""
    replace_days(summarize_days(arrivals).select("port_code", "sketch", "arrival_date"), folder, ["arrival_date"])


def _merge(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_travellers(summaries: DataFrame) -> DataFrame:
    """Distinct travellers per month, quarter and year, for every port and for
    all ports together (a null ``port_code``)."""
    start = lambda unit, day: F.trunc(day, unit).alias("start")
    periods = {"month": _merge(summaries, "port_code", start("month", sas_days_to_date("arrival_date")))}
    for unit, smaller in (("quarter", "month"), ("year", "quarter")):
        periods[unit] = _merge(periods[smaller], "port_code", start(unit, F.col("start")))
    parts = []
    for unit, by_port in periods.items():
        everywhere = _merge(by_port, "start").withColumn("port_code", F.lit(None).cast("string"))
        parts.append(by_port.unionByName(everywhere).withColumn("period", F.lit(unit)))
    return reduce(lambda a, b: a.unionByName(b), parts).select(
        "period", date_to_sas_days("start").alias("period_start"), "port_code", F.hll_sketch_estimate("sketch").cast("double").alias("travellers")
    )


def run_distinct_travellers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct travellers per port and month, quarter or year, from stored daily summaries."""
    folder = job_dir(spark, "traveller_summaries", source_dir)
    store_summaries(read_arrivals(spark, source_dir), folder)
    return distinct_travellers(spark.read.schema(SUMMARY_SCHEMA).parquet(folder))
