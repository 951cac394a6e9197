"""Dimension reductions that make join targets unique.

The delivered data guarantees no unique join target: airport local codes
repeat, and the city table repeats each city once per race.  These operators
reduce each target to one row per join key so that enrichment joins keep the
fact's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def choose_airport_per_code(airport_dim: DataFrame) -> DataFrame:
    """One airport per local code: iso_country 'US' first, then smallest ident.

    A ``min`` over a struct ordered by (not US, ident) picks the winner with a
    partial aggregation, so a code shared by many airports costs one row per
    task before the shuffle.
    """
    key = F.struct(
        (F.coalesce(F.col("iso_country"), F.lit("")) != F.lit("US")).alias("not_us"),
        F.col("ident"),
        F.col("name"),
        F.col("type"),
        F.col("iso_region"),
    )
    chosen = airport_dim.where(F.col("local_code").isNotNull()).groupBy("local_code").agg(F.min(key).alias("c"))
    return chosen.select(
        "local_code",
        F.col("c.ident").alias("ident"),
        F.col("c.name").alias("name"),
        F.col("c.type").alias("type"),
        F.col("c.iso_region").alias("iso_region"),
    )


def cities_of(city_dim: DataFrame) -> DataFrame:
    """One row per (state_code, city), exact text; each figure is the largest
    value among the city's race rows, nulls skipped."""
    return city_dim.groupBy("state_code", "city").agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("no_of_veterans").alias("no_of_veterans"),
        F.max("male_population").alias("male_population"),
        F.max("female_population").alias("female_population"),
        F.max("median_age").alias("median_age"),
        F.max("avg_house_hold_size").alias("avg_house_hold_size"),
    )


def state_demographics(city_dim: DataFrame) -> DataFrame:
    """Roll cities up to one row per state, each city counted once."""
    cities = cities_of(city_dim)
    rolled = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum(F.col("total_population").cast("bigint")).alias("total_population"),
        F.sum(F.col("foreign_born").cast("bigint")).alias("foreign_born"),
        F.sum(F.col("no_of_veterans").cast("bigint")).alias("veterans"),
    )
    share = F.when(
        F.col("total_population").isNotNull() & F.col("foreign_born").isNotNull() & (F.col("total_population") != 0),
        F.col("foreign_born") / F.col("total_population"),
    )
    return rolled.select(
        "state_code",
        F.col("cities").cast("bigint").alias("cities"),
        "total_population",
        "foreign_born",
        "veterans",
        share.cast("double").alias("foreign_born_share"),
    )
