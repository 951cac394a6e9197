"""The nightly refresh: ingest new files, reload the star schema, run the
checks and report table sizes and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.operators import quality
from arrivals_engine.plans.checks import foreign_key_report, primary_key_report
from arrivals_engine.plans.warehouse import database_name, load_star_schema, stage_star_schema
from arrivals_engine.streaming import await_caught_up, ingest_new_files, read_ingested


def nightly_refresh(
    spark: SparkSession,
    landing: str,
    airports: DataFrame,
    cities: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest newly landed arrival files, rebuild calendar and dimensions,
    reload the four tables, write the check reports and return
    ``table_name, rows, checks_failed``.

    A run with no new files reloads the same rows, so it gives the same
    output and leaves the tables as they were.  By default everything that
    landed since the last run is ingested in one micro-batch.
    """
    ingested = f"{work}/ingested"
    await_caught_up(
        ingest_new_files(spark, landing, ingested, f"{work}/ingest_checkpoint", max_files_per_trigger=max_files_per_trigger)
    )
    staged = stage_star_schema(spark, None, airports, cities, f"{work}/staged", staged_fact=read_ingested(spark, ingested))
    db = database_name(work)
    report = load_star_schema(spark, staged, db, f"{work}/warehouse")
    loaded = {name: spark.table(f"{db}.{name}") for name in schemas.STAR_TABLES}

    no_id = {n: loaded[n].drop("id") for n in ["immigration", "airport", "city"]}
    duplicates = quality.check_duplicates(no_id)
    keys = primary_key_report(loaded)
    foreign = foreign_key_report(
        {
            "immigration": loaded["immigration"],
            "airport": loaded["airport"],
            "city": loaded["city"],
            "calendar": loaded["calendar"],
        }
    )
    for name, df in [("duplicates", duplicates), ("primary_keys", keys), ("foreign_keys", foreign)]:
        df.write.mode("overwrite").parquet(f"{work}/reports/{name}")
    dup = spark.read.parquet(f"{work}/reports/duplicates")
    pk = spark.read.parquet(f"{work}/reports/primary_keys")
    fk = spark.read.parquet(f"{work}/reports/foreign_keys")
    failures = (
        dup.where(~F.col("passed") & (F.col("table_name") != "immigration")).select("table_name")
        .unionByName(pk.where(~F.col("passed")).select("table_name"))
        .unionByName(fk.where(~F.col("passed")).select(F.lit("immigration").alias("table_name")))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("checks_failed"))
    )
    return report.join(failures, "table_name", "left").select(
        "table_name",
        F.col("loaded_rows").alias("rows"),
        F.coalesce(F.col("checks_failed"), F.lit(0)).cast("int").alias("checks_failed"),
    )
