"""Data-quality reports.

Each check returns a report DataFrame; ``enforce`` raises when a report has
failures.  Counting is done with aggregations that combine on each task
before the shuffle (groupBy over a digest of all columns for duplicates,
per-key counts before anti joins), so a key or a group of copies holding a
third of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.operators.broadcast import bounded_broadcast

from arrivals_engine.workspace import checkpointed


class QualityCheckFailed(Exception):
    """Raised by ``enforce`` with the failing report rows."""

    def __init__(self, check: str, failures: list):
        super().__init__(f"{check}: {len(failures)} failing row(s): {failures}")
        self.check = check
        self.failures = failures


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, rows (repeats included)."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def row_contents(df: DataFrame) -> list[Column]:
    """Columns that are equal for two rows just when all columns of ``df`` are
    (nulls equal, NaN equal): 128 bits of hash in place of the whole row.

    Nested columns are kept as they are.
    """
    nested = [f.name for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    # A null leaves a hash as it was, so it is hashed too whether a value is null.
    parts = [x for c in df.columns if c not in nested for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    hashes = [F.xxhash64(F.lit(0), *parts).alias("_h0"), F.xxhash64(F.lit(1), *reversed(parts)).alias("_h1")]
    return hashes + [F.col(f"`{c}`") for c in nested]


def count_distinct_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, distinct_rows over all columns (nulls equal, NaN equal)."""
    return _union(
        [
            df.select(*row_contents(df)).distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).select(F.lit(name).alias("table_name"), "distinct_rows")
            for name, df in tables.items()
        ]
    )


def check_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows repeating another row in every column, per table."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*row_contents(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    out = _union(parts).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
    return out.withColumn("passed", F.col("duplicate_rows") == 0)


def check_primary_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null and repeated key values per table."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.sum("_n").alias("total_rows"),
                F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
                F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
                F.col("repeated_keys").cast("bigint"),
            )
        )
    return _union(parts).withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def check_foreign_key(fact: DataFrame, fact_col: str, target: DataFrame, target_col: str, target_name: str) -> DataFrame:
    """Non-null fact values with no equal value in the target column."""
    per_value = fact.where(F.col(fact_col).isNotNull()).groupBy(F.col(fact_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = bounded_broadcast(target.select(F.col(target_col).alias("_t")).where(F.col("_t").isNotNull()).distinct())
    joined = per_value.join(keys, per_value["_v"] == keys["_t"], "left")
    return joined.agg(
        F.sum("_n").alias("checked_rows"), F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("missing_rows")
    ).select(
        F.lit(fact_col).alias("fact_column"),
        F.lit(target_name).alias("target"),
        F.coalesce(F.col("checked_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.col("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows"),
        (F.coalesce(F.col("missing_rows"), F.lit(0)) == 0).alias("passed"),
    )


def check_foreign_keys(fact: DataFrame, airport: DataFrame, city: DataFrame, calendar: DataFrame) -> DataFrame:
    """The four declared fact keys against their dimensions.

    One scan of the fact counts rows per (key column, value); each key's
    distinct values are then checked against its target.
    """
    checks = [
        ("port_code", airport, "local_code", "airport.local_code"),
        ("address_code", city, "state_code", "city.state_code"),
        ("arrival_date", calendar, "datetime", "calendar.datetime"),
        ("departure_date", calendar, "datetime", "calendar.datetime"),
    ]
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_v")) for c, _, _, _ in checks])
    values = checkpointed(
        fact.select(F.inline(pairs))
        .where(F.col("_v").isNotNull())
        .groupBy("_col", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parts = []
    for fact_col, target, target_col, target_name in checks:
        mine = values.where(F.col("_col") == fact_col)
        keys = bounded_broadcast(
            target.select(F.col(target_col).cast("string").alias("_t")).where(F.col("_t").isNotNull()).distinct()
        )
        joined = mine.join(keys, mine["_v"] == keys["_t"], "left")
        parts.append(
            joined.agg(
                F.sum("_n").alias("checked_rows"),
                F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("missing_rows"),
            ).select(
                F.lit(fact_col).alias("fact_column"),
                F.lit(target_name).alias("target"),
                F.coalesce(F.col("checked_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce(F.col("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows"),
                (F.coalesce(F.col("missing_rows"), F.lit(0)) == 0).alias("passed"),
            )
        )
    return _union(parts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, data_type, total_rows, null_rows for every
    column; one aggregation pass per table, then unpivoted."""
    parts = []
    for name, df in tables.items():
        nulls = [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)]
        agg = df.agg(F.count(F.lit(1)).alias("_total"), *nulls)
        stack = ", ".join(
            f"'{c}', '{df.schema[c].dataType.simpleString()}', n{i}" for i, c in enumerate(df.columns)
        )
        parts.append(
            agg.selectExpr(
                f"'{name}' as table_name",
                f"stack({len(df.columns)}, {stack}) as (column_name, data_type, null_rows)",
                "_total as total_rows",
            ).select(
                "table_name", "column_name", "data_type", F.col("total_rows").cast("bigint"), F.col("null_rows").cast("bigint")
            )
        )
    return _union(parts)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """First n rows in a total order (all columns ascending, nulls first by
    default), numbered from 1.  Plans as a per-task top-n, not a full sort."""
    cols = list(order_by) if order_by else df.columns
    order = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def enforce(report: DataFrame, check: str, warn_only: Sequence[str] = ()) -> list:
    """Raise ``QualityCheckFailed`` when a report row has ``passed`` false,
    except rows whose table_name is in ``warn_only``; returns those warnings."""
    failing = [r.asDict() for r in report.where(~F.col("passed")).collect()]
    warnings = [r for r in failing if r.get("table_name") in warn_only]
    errors = [r for r in failing if r.get("table_name") not in warn_only]
    if errors:
        raise QualityCheckFailed(check, errors)
    return warnings
