"""Writers: Parquet replacement, partitioned and day-by-day loads, JDBC."""

from arrivals_engine.sinks.files import (
    replace_days,
    replace_parquet,
    replace_partitioned,
)

__all__ = ["replace_days", "replace_parquet", "replace_partitioned"]
