"""Enrichment joins that keep the fact's row count.

Each join target is first reduced to one row per key (see ``dimensions``),
then joined left with a size-checked broadcast, so the fact is never shuffled
and a hot key on the fact side costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.functions.dates import date_parts, sas_days_to_date
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.operators.dimensions import choose_airport_per_code, state_demographics
from arrivals_engine.sources.labels import FORMAT_COUNTRY, FORMAT_PORT, FORMAT_STATE


def join_airport(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Add airport_ident, airport_name, airport_type and airport_region of the
    airport chosen for each port code (null when none matches)."""
    chosen = choose_airport_per_code(airport_dim).select(
        F.col("local_code").alias("_code"),
        F.col("ident").alias("airport_ident"),
        F.col("name").alias("airport_name"),
        F.col("type").alias("airport_type"),
        F.col("iso_region").alias("airport_region"),
    )
    chosen = bounded_broadcast(chosen)
    return fact.join(chosen, fact["port_code"] == chosen["_code"], "left").drop("_code")


def join_state_demographics(fact: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Add state_cities, state_population and state_foreign_born of the
    address state, from cities rolled up to one row per state."""
    states = state_demographics(city_dim).select(
        F.col("state_code").alias("_state"),
        F.col("cities").alias("state_cities"),
        F.col("total_population").alias("state_population"),
        F.col("foreign_born").alias("state_foreign_born"),
    )
    states = bounded_broadcast(states)
    return fact.join(states, fact["address_code"] == states["_state"], "left").drop("_state")


def join_calendar(fact: DataFrame) -> DataFrame:
    """Add five calendar parts for the arrival day and five for the departure
    day; a null day gives nulls.  The parts follow from the day itself, so
    neither a join nor a second scan is needed."""
    days = [date_parts(sas_days_to_date(f"{name}_date"), f"{name}_") for name in ("arrival", "departure")]
    shown = ("year", "month", "dayofmonth", "weekofyear", "dayofweek")
    names = [f"{name}_{part}" for name in ("arrival", "departure") for part in shown]
    return fact.select("*", *days[0], *days[1]).select(*fact.columns, *names)


def label_lookup(labels: DataFrame, format_name: str, key: str, value: str) -> DataFrame:
    """One format's ``code -> label`` pairs, one row per code."""
    return (
        labels.where(F.col("format_name") == format_name)
        .groupBy(F.col("code").alias(key))
        .agg(F.min("label").alias(value))
    )


def join_code_labels(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Add country_name, port_name and state_name from parsed label entries,
    matching codes exactly (case and spaces matter)."""
    out = fact
    for fmt, col, key, name in [
        (FORMAT_COUNTRY, "country_code", "_cc", "country_name"),
        (FORMAT_PORT, "port_code", "_pc", "port_name"),
        (FORMAT_STATE, "address_code", "_sc", "state_name"),
    ]:
        lookup = bounded_broadcast(label_lookup(labels, fmt, key, name))
        out = out.join(lookup, out[col] == lookup[key], "left").drop(key)
    return out
