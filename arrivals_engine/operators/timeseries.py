"""Daily series: counts per day, every day of a range, trailing statistics.

Series are one row per day (or per key and day), so windows over them are
small however many records the fact holds.  Bounds of a range are scalar
subqueries, computed once by Spark and inlined, so no table is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed


def daily_counts(
    df: DataFrame, day_col: str, keys: list[str] | None = None, name: str = "arrivals", materialize: bool = False
) -> DataFrame:
    """Row count per (keys..., day) over rows with a non-null day.

    ``materialize=True`` checkpoints the counts to the session's checkpoint
    folder: the records are then scanned once, and every later branch, window
    or bound of the job reads the small per-day table instead.
    """
    keys = keys or []
    counts = (
        df.where(F.col(day_col).isNotNull())
        .groupBy(*keys, F.col(day_col).alias("day"))
        .agg(F.count(F.lit(1)).alias(name))
    )
    return checkpointed(counts) if materialize else counts


def day_range(bounds_source: DataFrame, day_col: str = "day") -> DataFrame:
    """Every day number from the smallest to the largest ``day_col`` of
    ``bounds_source`` (one row per day; empty when there is no day)."""
    bounds = bounds_source.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def dense_daily(counts: DataFrame, name: str = "arrivals") -> DataFrame:
    """Daily counts with every day between the first and last present; empty
    days count 0."""
    days = day_range(counts)
    return days.join(counts, "day", "left").select("day", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def trailing_zscore(
    counts: DataFrame,
    value: str,
    first_day: Column,
    window_days: int = 28,
    keys: list[str] | None = None,
) -> DataFrame:
    """Baseline and z-score of each day against the ``window_days`` before it.

    Works on sparse rows: days missing from ``counts`` count 0, so the mean is
    the window sum over ``window_days`` and the sample variance comes from the
    sum and the sum of squares.  Baseline is null when the window reaches
    before ``first_day``; the z-score is null when the baseline is null or the
    deviation is 0.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy("day").rangeBetween(-window_days, -1)
    x = F.col(value).cast("decimal(15,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    s = F.coalesce(F.sum(x).over(w), zero)
    q = F.coalesce(F.sum(x * x).over(w), zero).cast("decimal(34,0)")
    n = float(window_days)
    full = (F.col("day") - window_days) >= first_day
    # Whole numbers throughout, so a flat history gives exactly 0 at any volume.
    spread = (q * F.lit(window_days)).cast("decimal(38,0)") - (s.cast("decimal(18,0)") * s.cast("decimal(18,0)"))
    out = counts.withColumn("baseline", F.when(full, s.cast("double") / n)).withColumn(
        "_spread", F.when(full, spread.cast("double"))
    )
    sd = F.sqrt(F.col("_spread") / F.lit(n * (n - 1.0)))
    z = F.when(F.col("baseline").isNotNull() & (F.col("_spread") > 0), (F.col(value).cast("double") - F.col("baseline")) / sd)
    return out.withColumn("zscore", z).drop("_spread")
