"""The daily forecast back-tested on held-out weeks: its error must beat a
flat per-port average, and it must cover every port and horizon day."""

from __future__ import annotations

from pyspark.sql import functions as F

from arrivals_engine.plans.model import fact_of
from arrivals_engine.plans.timeline import forecast_daily_arrivals


def test_forecast_beats_flat_average_on_held_out_weeks(spark):
    import os

    from tests.conftest import data_root

    source = os.path.join(data_root(), "sf0.01")
    fact = fact_of(spark, source).where(F.col("arrival_date").isNotNull())
    last = fact.agg(F.max("arrival_date")).collect()[0][0]
    cut = last - 28
    forecast = forecast_daily_arrivals(fact, horizon=28, history_end=cut)
    actual = (
        fact.where((F.col("arrival_date") > cut) & (F.col("arrival_date") <= last))
        .groupBy("port_code", F.col("arrival_date").alias("forecast_date"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    history = fact.where(F.col("arrival_date") <= cut)
    span = 56
    flat = history.where(F.col("arrival_date") > cut - span).groupBy("port_code").agg(
        (F.count(F.lit(1)) / float(span)).alias("flat")
    )
    scored = (
        forecast.join(actual, ["port_code", "forecast_date"], "left")
        .join(flat, "port_code", "left")
        .select(
            F.abs(F.col("forecast_arrivals") - F.coalesce(F.col("actual"), F.lit(0))).alias("err"),
            F.abs(F.coalesce(F.col("flat"), F.lit(0.0)) - F.coalesce(F.col("actual"), F.lit(0))).alias("flat_err"),
        )
        .agg(F.sum("err").alias("err"), F.sum("flat_err").alias("flat_err"), F.count(F.lit(1)).alias("n"))
        .collect()[0]
    )
    ports = history.select("port_code").distinct().count()
    assert scored.n == ports * 28
    assert scored.err < scored.flat_err
