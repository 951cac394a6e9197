"""Structured Streaming jobs over landed arrival files.

Every job reads a landing folder as a file stream with the declared raw
schema, keeps its progress (and any state) in a checkpoint on shared storage,
and writes with an idempotent sink, so stopping and restarting at any point
neither loses nor repeats rows.  ``trigger_once=True`` processes what has
landed and stops (the nightly mode); otherwise the job keeps running.
``max_files_per_trigger`` bounds each micro-batch (one file by default, so
files are taken in landing order); raise it for throughput.

State of the aggregations grows with the number of keys (ports and days, or
record numbers).  For large state, start the session with the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on local disk and checkpoints it incrementally.
``state_partitions`` fixes how many partitions hold a new query's state (by
default the session's shuffle partitions); size it to the cores that run the
stream, since every micro-batch touches every state partition.
"""

from arrivals_engine.streaming.common import arrival_stream, await_caught_up, latest_by_batch
from arrivals_engine.streaming.daily import (
    read_alerts,
    read_closed_days,
    read_day_ledger,
    read_late_rows,
    stream_daily_cutoff,
)
from arrivals_engine.streaming.ingest import ingest_new_files, read_ingested

__all__ = [
    "arrival_stream",
    "await_caught_up",
    "ingest_new_files",
    "latest_by_batch",
    "read_alerts",
    "read_closed_days",
    "read_day_ledger",
    "read_ingested",
    "read_late_rows",
    "stream_daily_cutoff",
]
