"""Typed catalog tables for the star schema, and the loads that fill them.

Tables are Parquet catalog tables with declared types (varchar lengths,
decimals).  Loads stage each built table as Parquet first (which cuts lineage
and makes the surrogate-id passes read a stable input), conform rows to the
declared types, number them and replace or append table contents.  Rejected
rows go to a quarantine table beside the loaded ones.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.operators.conform import conform, conform_counts
from arrivals_engine.operators.keys import assign_positional_ids, assign_surrogate_ids
from arrivals_engine.plans import model
from arrivals_engine.sources import (
    read_airport_codes,
    read_airports_csv,
    read_cities_csv,
    read_arrivals,
    read_city_demographics,
    read_json_by_name,
    read_parquet,
)
from arrivals_engine.workspace import job_dir, source_version, table_path

QUARANTINE_TABLE = "load_rejects"
QUARANTINE_COLUMNS = "table_name STRING, column_name STRING, reason STRING, value STRING, length INT, row_json STRING"


def database_name(work_dir: str) -> str:
    """A catalog database name tied to a work folder."""
    return "arrivals_" + hashlib.sha1(work_dir.encode()).hexdigest()[:10]


def table_ddl(database: str, table: schemas.WarehouseTable, location: str) -> str:
    cols = (["id BIGINT"] if table.surrogate_id else []) + [f"`{c.name}` {c.ddl_type}" for c in table.columns]
    return f"CREATE TABLE IF NOT EXISTS {database}.{table.name} ({', '.join(cols)}) USING parquet LOCATION '{location}/{table.name}'"


def create_warehouse_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database, the four star-schema tables and the quarantine
    table if absent; returns the table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in schemas.STAR_TABLES:
        spark.sql(table_ddl(database, schemas.WAREHOUSE_TABLES[name], location))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{QUARANTINE_TABLE} ({QUARANTINE_COLUMNS}) "
        f"USING parquet LOCATION '{location}/{QUARANTINE_TABLE}'"
    )
    return schemas.STAR_TABLES + [QUARANTINE_TABLE]


def drop_warehouse_tables(spark: SparkSession, database: str) -> None:
    """Drop the four tables and the quarantine with their rows, for a rebuild.

    The tables name their own folders, which a drop alone would leave full."""
    for name in schemas.STAR_TABLES + [QUARANTINE_TABLE]:
        if spark.catalog.tableExists(f"{database}.{name}"):
            empty_table(spark, f"{database}.{name}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")


def _insert(df: DataFrame, database: str, table: schemas.WarehouseTable, overwrite: bool) -> None:
    ordered = df.select(*table.all_column_names)
    ordered.write.insertInto(f"{database}.{table.name}", overwrite=overwrite)


def load_table(spark: SparkSession, staged: DataFrame, database: str, name: str, overwrite: bool, start: int = 1) -> DataFrame:
    """Conform ``staged`` rows to a table, number good rows from ``start`` and
    insert them; returns the rejected rows (lazy).

    ``staged`` is a staged Parquet table, so numbering by position is stable:
    a retried task reproduces its ids.
    """
    table = schemas.WAREHOUSE_TABLES[name]
    good, rejected = conform(staged, table)
    if table.surrogate_id:
        good = assign_positional_ids(good, start=start)
    _insert(good, database, table, overwrite)
    return rejected


def stage_star_schema(spark: SparkSession, raw_arrivals: DataFrame | None, airports: DataFrame, cities: DataFrame,
                      stage_dir: str, staged_fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build and stage the four tables as Parquet; returns them read back."""
    if staged_fact is None:
        staged_fact = model.stage_fact(model.build_immigration_fact(raw_arrivals), f"{stage_dir}/immigration")
    return {
        "immigration": staged_fact,
        "calendar": model.stage_calendar(model.build_calendar_dim(staged_fact), f"{stage_dir}/calendar"),
        "airport": model.stage_table(model.build_airport_dim(airports), f"{stage_dir}/airport"),
        "city": model.stage_table(model.build_city_dim(cities), f"{stage_dir}/city"),
    }


def load_star_schema(spark: SparkSession, staged: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Load staged tables into the typed catalog tables, replacing their
    contents, and quarantine rejected rows.

    Returns table_name, built_rows, loaded_rows, rejected_rows, read from the
    tables themselves.  Reruns replace everything, so they leave the same
    tables and counts.
    """
    create_warehouse_tables(spark, database, location)
    rejects = [load_table(spark, staged[name], database, name, overwrite=True) for name in schemas.STAR_TABLES]
    quarantine = reduce(lambda a, b: a.unionByName(b), rejects)
    quarantine.write.insertInto(f"{database}.{QUARANTINE_TABLE}", overwrite=True)
    return load_report(spark, database, staged)


def load_report(spark: SparkSession, database: str, staged: dict[str, DataFrame]) -> DataFrame:
    """Staged, loaded and rejected rows per table, each counted where it lies."""
    loaded = reduce(
        lambda a, b: a.unionByName(b),
        [
            spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("loaded_rows")).select(
                F.lit(name).alias("table_name"), "loaded_rows"
            )
            for name in schemas.STAR_TABLES
        ],
    )
    rejected = spark.table(f"{database}.{QUARANTINE_TABLE}").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    out = loaded.join(rejected, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows")
    )
    built = reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.count(F.lit(1)).alias("built_rows")).withColumn("table_name", F.lit(name)) for name, df in staged.items()],
    )
    return out.join(built, "table_name").select(
        "table_name",
        F.col("built_rows").cast("bigint"),
        F.col("loaded_rows").cast("bigint"),
        "rejected_rows",
    )


def append_staged_table(spark: SparkSession, staged: DataFrame, database: str, name: str) -> DataFrame:
    """Append staged rows to a loaded table, ids continuing after the largest
    existing id; rows that do not fit are returned, not loaded."""
    table = f"{database}.{name}"
    current = spark.table(table).agg(F.max("id")).collect()[0][0]
    return load_table(spark, staged, database, name, overwrite=False, start=(current or 0) + 1)


def empty_table(spark: SparkSession, table: str) -> None:
    """Remove all rows of a catalog table (external tables cannot be truncated)."""
    spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)


_STAGED_SCHEMAS = {
    "immigration": schemas.FACT,
    "calendar": schemas.CALENDAR,
    "airport": schemas.AIRPORT_CODES,
    "city": schemas.CITY_DIM,
}


def bulk_load(spark: SparkSession, path: str, database: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Append every staged file under ``path`` (Parquet with partition folders,
    or JSON lines matched by key name) to a loaded table, numbering from the
    largest existing id plus one; returns the rows that did not fit."""
    schema = _STAGED_SCHEMAS[name]
    if fmt == "json":
        staged = read_json_by_name(spark, path, schema)
    elif fmt == "parquet":
        staged = read_parquet(spark, path, schema).select(*schema.fieldNames())
    else:
        raise ValueError(f"unsupported staged format: {fmt}")
    table = schemas.WAREHOUSE_TABLES[name]
    if not table.surrogate_id:
        return load_table(spark, staged, database, name, overwrite=False)
    return append_staged_table(spark, staged, database, name)


def _warehouse_of(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    work = job_dir(spark, job, source_dir)
    return work, database_name(work)


def _delivery(spark: SparkSession, source_dir: str) -> str:
    return source_version(spark, [table_path(source_dir, t) for t in ("arrivals", "airport_codes", "city_demographics")])


def _note_delivery(spark: SparkSession, database: str, delivery: str) -> None:
    spark.sql(f"ALTER TABLE {database}.immigration SET TBLPROPERTIES ('delivery' = '{delivery}')")


def run_load_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from a delivery and load it; rows built, loaded and rejected per table."""
    work, db = _warehouse_of(spark, "star_schema", source_dir)
    delivery = _delivery(spark, source_dir)
    create_warehouse_tables(spark, db, f"{work}/warehouse")
    # Named only once all tables are loaded, so a load that stops midway is repeated.
    _note_delivery(spark, db, "loading")
    staged = stage_star_schema(
        spark, read_arrivals(spark, source_dir), read_airport_codes(spark, source_dir),
        read_city_demographics(spark, source_dir), f"{work}/staged",
    )
    report = load_star_schema(spark, staged, db, f"{work}/warehouse")
    _note_delivery(spark, db, delivery)
    return report


def load_star_schema_from_csv(spark: SparkSession, arrivals: DataFrame, airports_csv: str, cities_csv: str, work: str) -> DataFrame:
    """Build and load the star schema with the airport list (comma-separated)
    and the city list (semicolon-separated) delivered as CSV text."""
    airports, cities = read_airports_csv(spark, airports_csv), read_cities_csv(spark, cities_csv)
    staged = stage_star_schema(spark, arrivals, airports, cities, f"{work}/staged")
    return load_star_schema(spark, staged, database_name(work), f"{work}/warehouse")


def rebuild_warehouse(spark: SparkSession, staged: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Drop the loaded tables, create them empty and load them again.

    Returns table_name, rows_before, rows_created (0 for an empty start),
    rows_after and last_id per table.
    """
    def rows() -> dict[str, int]:
        return {name: spark.table(f"{database}.{name}").count() for name in schemas.STAR_TABLES}

    before = rows()
    drop_warehouse_tables(spark, database)
    create_warehouse_tables(spark, database, location)
    created = rows()
    load_star_schema(spark, staged, database, location)
    after = rows()
    report = []
    for name in schemas.STAR_TABLES:
        numbered = schemas.WAREHOUSE_TABLES[name].surrogate_id
        last = spark.table(f"{database}.{name}").agg(F.max("id")).first()[0] if numbered else None
        report.append((name, before[name], created[name], after[name], last))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_created long, rows_after long, last_id long")


def run_rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, drop it with all its rows, and load it again."""
    work, db = _warehouse_of(spark, "rebuild", source_dir)
    staged = stage_star_schema(
        spark, read_arrivals(spark, source_dir), read_airport_codes(spark, source_dir),
        read_city_demographics(spark, source_dir), f"{work}/staged",
    )
    load_star_schema(spark, staged, db, f"{work}/warehouse")
    return rebuild_warehouse(spark, staged, db, f"{work}/warehouse")


def loaded_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four loaded tables; they are loaded first if the catalog does not
    hold the current delivery."""
    _, db = _warehouse_of(spark, "star_schema", source_dir)
    loaded = None
    if spark.catalog.tableExists(f"{db}.immigration"):
        loaded = spark.sql(f"SHOW TBLPROPERTIES {db}.immigration ('delivery')").first()["value"]
    if loaded != _delivery(spark, source_dir):
        run_load_star_schema(spark, source_dir)
    return {name: spark.table(f"{db}.{name}") for name in schemas.STAR_TABLES}


def run_read_loaded_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded airport table, read from the catalog."""
    return loaded_tables(spark, source_dir)["airport"]


def run_append_staged_table(spark: SparkSession, source_dir: str) -> DataFrame:
    work, db = _warehouse_of(spark, "append_staged", source_dir)
    create_warehouse_tables(spark, db, f"{work}/warehouse")
    empty_table(spark, f"{db}.immigration")
    staged = model.stage_fact(model.fact_of(spark, source_dir), f"{work}/staged/immigration")
    append_staged_table(spark, staged, db, "immigration")
    append_staged_table(spark, model.read_staged_fact(spark, f"{work}/staged/immigration"), db, "immigration")
    return spark.table(f"{db}.immigration")


def built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    fact = model.fact_of(spark, source_dir)
    return {
        "immigration": fact,
        "calendar": model.build_calendar_dim(fact),
        "airport": model.airport_dim_of(spark, source_dir),
        "city": model.city_dim_of(spark, source_dir),
    }


def run_conform_to_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built rows that fit the declared types and those rejected, per table (rejects quarantined)."""
    work = job_dir(spark, "conform", source_dir)
    tables = built_tables(spark, source_dir)
    rejected = [conform(df, schemas.WAREHOUSE_TABLES[name])[1] for name, df in tables.items()]
    reduce(lambda a, b: a.unionByName(b), rejected).write.mode("overwrite").parquet(f"{work}/quarantine")
    return reduce(
        lambda a, b: a.unionByName(b),
        [conform_counts(df, schemas.WAREHOUSE_TABLES[name]) for name, df in tables.items()],
    )


def run_quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built rows that do not fit the declared types, with the first offending column."""
    work, db = _warehouse_of(spark, "quarantine", source_dir)
    create_warehouse_tables(spark, db, f"{work}/warehouse")
    tables = built_tables(spark, source_dir)
    rejected = reduce(
        lambda a, b: a.unionByName(b), [conform(df, schemas.WAREHOUSE_TABLES[name])[1] for name, df in tables.items()]
    )
    rejected.write.insertInto(f"{db}.{QUARANTINE_TABLE}", overwrite=True)
    return spark.table(f"{db}.{QUARANTINE_TABLE}").select("table_name", "column_name", "reason", "value", "length")


def run_assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city dimension with a content-stable surrogate id counted from 1."""
    return assign_surrogate_ids(model.city_dim_of(spark, source_dir), start=1)


# Reference SQL (DuckDB dialect), generated from the declared table types.

_BUILT_SQL = {
    "immigration": (model.IMMIGRATION_FACT_SQL, schemas.FACT_COLUMNS),
    "calendar": (model.CALENDAR_DIM_SQL, schemas.CALENDAR_COLUMNS),
    "airport": (model.AIRPORT_DIM_SQL, schemas.AIRPORT_DIM_COLUMNS),
    "city": (model.CITY_DIM_SQL, schemas.CITY_DIM_COLUMNS),
}


def _misfits(name: str) -> list[tuple[str, str, str, str]]:
    """(condition, column, reason, length expression) per declared column."""
    _, built_cols = _BUILT_SQL[name]
    source = dict(built_cols)
    out = []
    for col in schemas.WAREHOUSE_TABLES[name].columns:
        q = f'"{col.name}"'
        if col.kind == "varchar":
            out.append((f"{q} IS NOT NULL AND length({q}) > {col.length}", col.name, "too_long", f"CAST(length({q}) AS INTEGER)"))
        elif source[col.name] == "double":
            target = "INTEGER" if col.kind == "int" else ("BIGINT" if col.kind == "bigint" else f"DECIMAL(18,{col.scale})")
            out.append((f"{q} IS NOT NULL AND (isnan({q}) OR TRY_CAST({q} AS {target}) IS NULL)", col.name, "out_of_range", "NULL"))
    return out


def _bad(name: str) -> str:
    conds = [f"({c})" for c, _, _, _ in _misfits(name)]
    return " OR ".join(conds) if conds else "false"


CONFORM_TO_SCHEMA_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS input_rows, count(*) FILTER (WHERE NOT ({_bad(name)})) AS good_rows,
  count(*) FILTER (WHERE {_bad(name)}) AS rejected_rows FROM ({_BUILT_SQL[name][0]})"""
    for name in schemas.STAR_TABLES
)

LOAD_STAR_SCHEMA_SQL = f"""
SELECT table_name, input_rows AS built_rows, good_rows AS loaded_rows, rejected_rows FROM ({CONFORM_TO_SCHEMA_SQL})
"""


def _first_misfit(name: str) -> str:
    cases = _misfits(name)
    if not cases:
        return f"SELECT NULL AS table_name, NULL AS column_name, NULL AS reason, NULL AS value, NULL AS length WHERE false"
    col_case = " ".join(f"WHEN {c} THEN '{col}'" for c, col, _, _ in cases)
    reason_case = " ".join(f"WHEN {c} THEN '{r}'" for c, _, r, _ in cases)
    value_case = " ".join(f'WHEN {c} THEN CAST("{col}" AS VARCHAR)' for c, col, _, _ in cases)
    length_case = " ".join(f"WHEN {c} THEN {n}" for c, _, _, n in cases)
    return f"""SELECT '{name}' AS table_name, CASE {col_case} END AS column_name, CASE {reason_case} END AS reason,
  CASE {value_case} END AS value, CAST(CASE {length_case} END AS INTEGER) AS length
FROM ({_BUILT_SQL[name][0]}) WHERE {_bad(name)}"""


QUARANTINE_REJECTED_ROWS_SQL = " UNION ALL ".join(_first_misfit(name) for name in schemas.STAR_TABLES)
