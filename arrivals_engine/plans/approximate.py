"""Approximate per-port statistics that stay one pass and bounded memory.

Sketches merge across tasks (partial aggregation), so a port holding a third
of all rows never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.plans.model import fact_of
from arrivals_engine.sources import read_arrivals


def approx_distinct_admissions_by_port(raw: DataFrame, size: int = 14) -> DataFrame:
    """Exact rows and the number of distinct admission numbers per port.

    One pass keeps a HyperLogLog sketch of 2**``size`` registers per port, so
    memory is fixed whatever a port's traffic.
    """
    sketch = F.hll_sketch_agg(F.col("admnum").cast("string"), size)
    return raw.groupBy(F.col("i94port").alias("port_code")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).cast("double").alias("distinct_admissions")
    )


def approx_age_quantiles_by_port(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per port (rank error at
    most 1/``accuracy`` of the port's travellers)."""
    rows = fact.where(F.col("age").isNotNull() & (F.col("age") >= 0))
    agg = rows.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "port_code", "travellers", F.col("_q")[0].cast("int").alias("age_p50"), F.col("_q")[1].cast("int").alias("age_p90")
    )


def approx_top_ports(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest ports with their arrival counts.

    The number of distinct ports is small, so per-task partial counts (one row
    per port and task) already bound memory and shuffle; the counts returned
    are exact, well inside any heavy-hitter error bound.
    """
    counts = raw.groupBy(F.col("i94port").alias("port_code")).agg(F.count(F.lit(1)).alias("estimated_arrivals"))
    return counts.orderBy(F.col("estimated_arrivals").desc(), F.col("port_code").asc()).limit(k)


def run_approx_distinct_admissions_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_admissions_by_port(read_arrivals(spark, source_dir))


def run_approx_age_quantiles_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_age_quantiles_by_port(fact_of(spark, source_dir))


def run_approx_top_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_ports(read_arrivals(spark, source_dir))
