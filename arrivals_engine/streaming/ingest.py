"""Streaming ingest of landed arrival files into a partitioned staged fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrivals_engine import schemas
from arrivals_engine.plans.model import build_immigration_fact
from arrivals_engine.streaming.common import arrival_stream, start


def ingest_new_files(
    spark: SparkSession, landing: str, target: str, checkpoint: str, trigger_once: bool = True, max_files_per_trigger: int | None = 1
) -> StreamingQuery:
    """Turn each newly landed file into fact rows once and append them.

    The file sink's own commit log makes every batch land exactly once; late
    rows fall into their own day's partition.  Each batch brings the rows of a
    day together first, so a day gets one file, not one from every task.  The
    target must be a folder of its own (batch jobs writing there would be
    hidden by the commit log).
    """
    fact = build_immigration_fact(arrival_stream(spark, landing, max_files_per_trigger)).hint("rebalance", *schemas.FACT_PARTITION_COLUMNS)
    writer = fact.writeStream.format("parquet").option("path", target).partitionBy(*schemas.FACT_PARTITION_COLUMNS).outputMode("append")
    return start(writer, checkpoint, trigger_once, spark, many_files=True)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of an ingest target (files outside the commit log are
    ignored)."""
    return spark.read.schema(schemas.FACT).parquet(target).select(*schemas.names(schemas.FACT_COLUMNS))
