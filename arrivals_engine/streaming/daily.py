"""Daily arrival counts that close each day a fixed number of days after it,
with late rows routed to a side output and alerts for anomalous closed days.

Each micro-batch (in ``foreachBatch``) writes, into its own ``batch_id=``
folders so that a retried batch replaces itself:

* ``late_rows``: records added more than ``close_after_days`` after their
  arrival day (the side output);
* ``ledger``: per arrival day, the batch's on-time and late counts;
* ``clock``: the latest added day the batch saw (the stream's clock);
* ``closed``: days that are over by this batch's clock and were not closed
  before, with their counts, 0 for a day without arrivals;
* ``alerts``: newly closed days whose on-time arrivals are anomalous against
  the ``anomaly_days`` days before them.

A record is on time when its added day minus its arrival day is at most
``close_after_days``; the counts therefore depend only on those two dates,
never on batch boundaries or restarts.  The ledger holds one row per day per
batch, so reading it back costs days, not records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrivals_engine.functions import floor_to_int, text_date_to_sas_days
from arrivals_engine.operators.timeseries import trailing_zscore
from arrivals_engine.streaming.common import arrival_stream, start, write_batch
from arrivals_engine.workspace import checkpointed


def _process(batch: DataFrame, batch_id: int, out: str, close_after: int, anomaly_days: int, z: float) -> None:
    spark = batch.sparkSession
    rows = batch.select(
        "*", floor_to_int("arrdate").alias("event_day"), text_date_to_sas_days("dtadfile").alias("added_day")
    ).where(F.col("event_day").isNotNull() & F.col("added_day").isNotNull())
    late = (F.col("added_day") - F.col("event_day")) > close_after
    write_batch(rows.where(late), f"{out}/late_rows", batch_id)
    # Counting reads two columns again, which is cheaper than keeping whole records.
    counted = rows.groupBy(F.col("event_day").alias("arrival_date")).agg(
        F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late"), F.max("added_day").alias("clock")
    ).coalesce(1).persist()
    write_batch(counted.drop("clock"), f"{out}/ledger", batch_id)
    write_batch(counted.agg(F.max("clock").alias("clock")), f"{out}/clock", batch_id)
    counted.unpersist()

    clocks = spark.read.parquet(f"{out}/clock").where(F.col("batch_id") <= batch_id)
    bounds = clocks.agg(
        F.max("clock").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))).alias("before")
    ).first()
    now, before = bounds["now"], bounds["before"]
    days = read_day_ledger(spark, out, upto_batch=batch_id)
    first = days.agg(F.min("arrival_date")).first()[0]
    last = None if now is None else now - close_after - 1
    alerts = spark.createDataFrame([], "arrival_date int, arrivals bigint, baseline double, zscore double")
    if first is None or last is None or last < first:
        write_batch(days.limit(0), f"{out}/closed", batch_id)
    else:
        # Days without arrivals close too: they are the clearest anomalies.
        every = spark.range(first, last + 1).select(F.col("id").cast("int").alias("arrival_date"))
        series = checkpointed(every.join(days, "arrival_date", "left").na.fill(0))
        newly = series
        if before is not None:
            emitted = read_closed_days(spark, out).where(F.col("batch_id") < batch_id).select("arrival_date")
            newly = checkpointed(series.join(emitted, "arrival_date", "left_anti"))
        write_batch(newly, f"{out}/closed", batch_id)
        scored = trailing_zscore(series.withColumnRenamed("arrival_date", "day"), "on_time", F.lit(first), anomaly_days)
        alerts = scored.join(newly.select(F.col("arrival_date").alias("day")), "day").where(F.abs(F.col("zscore")) > z).select(
            F.col("day").alias("arrival_date"), F.col("on_time").alias("arrivals"), "baseline", "zscore"
        )
    write_batch(alerts, f"{out}/alerts", batch_id)


def stream_daily_cutoff(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    close_after_days: int = 14,
    anomaly_days: int = 28,
    z: float = 3.0,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the daily cutoff stream; see the module description."""
    stream = arrival_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _process(df, bid, out, close_after_days, anomaly_days, z)
    )
    return start(writer, checkpoint, trigger_once)


def read_day_ledger(spark: SparkSession, out: str, upto_batch: int | None = None) -> DataFrame:
    """On-time and late rows per arrival day, summed over batches."""
    ledger = spark.read.parquet(f"{out}/ledger")
    if upto_batch is not None:
        ledger = ledger.where(F.col("batch_id") <= upto_batch)
    return ledger.groupBy(F.col("arrival_date").cast("int").alias("arrival_date")).agg(
        F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late")
    )


def read_closed_days(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/closed")


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/late_rows")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "arrival_date int, arrivals bigint, baseline double, zscore double, batch_id bigint"
    ).parquet(f"{out}/alerts").withColumnRenamed("batch_id", "raised_in_batch")
