"""Checks that compare loaded data with where it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.functions import truncate_to_int
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.operators.dimensions import choose_airport_per_code
from arrivals_engine.plans import kpis, model
from arrivals_engine.plans.warehouse import QUARANTINE_TABLE, database_name, loaded_tables
from arrivals_engine.sources import read_arrivals, read_parquet
from arrivals_engine.workspace import job_dir, table_path


def load_completeness(arrivals: DataFrame, loaded: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Source, loaded and rejected records per file month.

    Each is counted where the rows lie.  ``missing_rows`` is what is in neither
    place, negative if rows were loaded twice.
    """
    names = ["source_rows", "loaded_rows", "rejected_rows"]
    rejected = quarantine.where("table_name = 'immigration'").select(F.from_json("row_json", "year int, month int").alias("row"))
    places = [
        arrivals.select(truncate_to_int("i94yr").alias("year"), truncate_to_int("i94mon").alias("month")),
        loaded.select("year", "month"),
        rejected.select("row.year", "row.month"),
    ]
    # Counted before they are put together; null months form groups of their own.
    counted = [df.groupBy("year", "month").agg(F.count(F.lit(1)).alias(name)) for name, df in zip(names, places)]
    together = counted[0].unionByName(counted[1], allowMissingColumns=True).unionByName(counted[2], allowMissingColumns=True)
    report = together.groupBy("year", "month").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    missing = F.col("source_rows") - F.col("loaded_rows") - F.col("rejected_rows")
    return report.withColumn("missing_rows", missing).withColumn("passed", missing == 0)


def port_airport_check(fact: DataFrame, airport_dim: DataFrame, port_airports: DataFrame) -> DataFrame:
    """Air arrivals per port code, with the airport that the local-code join
    picks and the one listed for the port."""
    counts = fact.where("mode = 'Air'").groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    joined = choose_airport_per_code(airport_dim).select(F.col("local_code").alias("port_code"), F.col("ident").alias("joined_ident"))
    listed = port_airports.select("port_code", F.col("ident").alias("listed_ident"))
    result = (
        F.when(F.col("listed_ident").isNull(), "unlisted")
        .when(F.col("joined_ident").isNull(), "unmatched")
        .when(F.col("joined_ident") == F.col("listed_ident"), "right")
        .otherwise("wrong")
    )
    both = counts.join(bounded_broadcast(joined), "port_code", "left").join(bounded_broadcast(listed), "port_code", "left")
    return both.select("port_code", "arrivals", "joined_ident", "listed_ident", result.alias("result"))


def _reported(report: DataFrame, path: str) -> DataFrame:
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def run_check_load_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every delivered record was loaded or rejected, per file month."""
    loaded = loaded_tables(spark, source_dir)["immigration"]
    quarantine = spark.table(f"{database_name(job_dir(spark, 'star_schema', source_dir))}.{QUARANTINE_TABLE}")
    report = load_completeness(read_arrivals(spark, source_dir), loaded, quarantine)
    return _reported(report, job_dir(spark, "load_completeness", source_dir))


def run_check_port_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports that the local-code join sends to the wrong airport."""
    listed = read_parquet(spark, table_path(source_dir, "port_airports")).select("port_code", "ident")
    report = port_airport_check(model.fact_of(spark, source_dir), model.airport_dim_of(spark, source_dir), listed)
    return _reported(report, job_dir(spark, "port_airports", source_dir))


# Reference SQL (DuckDB dialect) for the job above.

CHECK_PORT_AIRPORTS_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}), chosen AS ({kpis.CHOSEN_AIRPORT_SQL}),
ports AS (SELECT port_code, count(*) AS arrivals FROM fact WHERE mode = 'Air' GROUP BY 1)
SELECT p.port_code, p.arrivals, c.ident AS joined_ident, l.ident AS listed_ident,
  CASE WHEN l.ident IS NULL THEN 'unlisted' WHEN c.ident IS NULL THEN 'unmatched'
       WHEN c.ident = l.ident THEN 'right' ELSE 'wrong' END AS result
FROM ports p LEFT JOIN chosen c ON c.local_code = p.port_code LEFT JOIN port_airports l ON l.port_code = p.port_code
"""
