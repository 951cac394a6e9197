"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arrivals_engine import schemas

# Each batch saves only the keys it changed.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Opening a file costs more than filling it, so small batches are spread over the cores too.
MANY_FILES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def arrival_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw arrival files landing below ``landing`` (any depth) as a stream.

    New files are taken oldest first; the checkpoint records which files each
    batch read, so a restart never reads a committed file again.
    """
    reader = (
        spark.readStream.schema(schemas.RAW_ARRIVALS)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_once: bool,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
    many_files: bool = False,
) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``state_partitions`` sets how many partitions the query's state is split
    into; ``state_on_disk`` keeps it in RocksDB, for state that grows with the
    records, instead of in memory.  Both apply only when the query first starts
    (they are then kept in the checkpoint).  ``many_files`` is for batches that
    write to many folders.  The session's own settings are restored at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_on_disk:
        settings |= ROCKSDB_STATE
    if many_files:
        settings |= MANY_FILES
    if spark is None or not settings:
        return writer.start()
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def await_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id=`` folder.

    Replacing the folder makes a retried batch (after a failure between the
    write and the checkpoint commit) leave exactly one copy.
    """
    batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def latest_by_batch(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value columns per key in a ``batch_id``-partitioned update log.

    Rows are dealt out by key first, so that they are sorted once, not per file too.
    """
    pick = F.max(F.struct(F.col("batch_id"), *[F.col(v) for v in values])).alias("_v")
    return log.repartition(*keys).groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

