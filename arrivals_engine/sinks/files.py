"""Parquet writers.

Partitioned writes first rebalance rows on the partition keys, so each output
folder is written by few tasks (no file per task per day) while AQE still
splits a hot key over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def replace_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``keys``, replacing all earlier output."""
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Add or replace only the partitions present in ``df``.

    Dynamic partition overwrite leaves every other partition untouched, so an
    increment holding some days replaces exactly those days.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
