"""What a second run does: new deliveries, reloaded days, stopped merges,
rebuilt tables, and days that a stream closes.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.operators.enrich import join_airport, join_calendar, join_state_demographics
from arrivals_engine.operators.timeseries import trailing_zscore
from arrivals_engine.plans import kpis, timeline, warehouse
from arrivals_engine.plans.records import create_record_table, load_daily_increment, merge_records, read_daily_target
from arrivals_engine.streaming import (
    await_caught_up,
    read_alerts,
    read_closed_days,
    stream_daily_cutoff,
)

FACT_ROW = {"year": 2016, "month": 1, "mode": "Air", "port_code": "AAA", "arrival_date": 20454}


def fact(spark, *rows):
    full = [tuple((FACT_ROW | row).get(n) for n in schemas.names(schemas.FACT_COLUMNS)) for row in rows]
    return spark.createDataFrame(full, schemas.FACT)


def records(spark, *rows):
    full = [tuple(row.get(n) for n in schemas.names(schemas.RAW_ARRIVAL_COLUMNS)) for row in rows]
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


def airports(spark, *rows):
    names = schemas.names(schemas.AIRPORT_DIM_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.AIRPORT_CODES)


def test_new_delivery_is_seen_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "airports")
    facts = fact(spark, {}, {}, {"port_code": None})

    def names():
        table = spark.read.schema(schemas.AIRPORT_CODES).parquet(path)
        return {(r["airport_name"], r["arrivals"]) for r in kpis.arrivals_by_airport(facts, table).collect()}

    airports(spark, {"ident": "K1", "local_code": "AAA", "name": "Old", "iso_country": "US"}).write.parquet(path)
    assert ("Old", 2) in names()
    airports(spark, {"ident": "K1", "local_code": "AAA", "name": "New", "iso_country": "US"}).write.mode("overwrite").parquet(path)
    assert ("New", 2) in names() and ("Old", 2) not in names()


def test_joins_keep_rows_with_shared_and_null_keys(spark):
    facts = fact(spark, {}, {}, {"port_code": None, "arrival_date": None}, {"port_code": "ZZZ"})
    shared = [
        {"ident": "X9", "local_code": "AAA", "name": "Abroad", "iso_country": "FR"},
        {"ident": "K2", "local_code": "AAA", "name": "Second", "iso_country": "US"},
        {"ident": "K1", "local_code": "AAA", "name": "First", "iso_country": "US"},
    ]
    joined = join_airport(facts, airports(spark, *shared)).collect()
    assert sorted((r["port_code"] or "", r["airport_name"] or "") for r in joined) == [("", ""), ("AAA", "First"), ("AAA", "First"), ("ZZZ", "")]
    dated = join_calendar(facts)
    # Day 20454 is Friday, 1 January 2016, in the last ISO week of 2015.
    parts = {tuple(r[f"arrival_{p}"] for p in ("year", "month", "dayofmonth", "weekofyear", "dayofweek")) for r in dated.collect()}
    assert parts == {(2016, 1, 1, 53, 6), (None,) * 5}
    assert "Join" not in dated._jdf.queryExecution().executedPlan().toString()
    no_cities = spark.createDataFrame([], schemas.CITY_DIM)
    assert join_state_demographics(facts, no_cities).count() == 4


def test_reloaded_day_replaces_all_its_months(spark, tmp_path):
    target = str(tmp_path / "daily")
    load_daily_increment(fact(spark, {}, {"month": 7}, {"month": 7, "arrival_date": 20455}, {"arrival_date": None}), target)
    load_daily_increment(fact(spark, {"port_code": "BBB"}), target)
    got = sorted((r["arrival_date"] or 0, r["month"], r["port_code"]) for r in read_daily_target(spark, target).collect())
    assert got == [(0, 1, "AAA"), (20454, 1, "BBB"), (20455, 7, "AAA")]


def test_stopped_merge_leaves_the_table(spark, tmp_path, monkeypatch):
    table = create_record_table(spark, "merge_stop", str(tmp_path / "db"))
    versions = str(tmp_path / "versions")
    merge_records(spark, records(spark, {"cicid": 1.0, "dtadfile": "20160101"}, {"cicid": 2.0, "dtadfile": "20160101"}), table, versions)
    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            merge_records(spark, records(spark, {"cicid": 3.0}), table, versions)
    assert spark.table(table).count() == 2
    merged = merge_records(spark, records(spark, {"cicid": 3.0}, {"cicid": 2.0, "dtadfile": "20160105"}), table, versions)
    assert sorted((r["cicid"], r["dtadfile"]) for r in merged.collect()) == [(1.0, "20160101"), (2.0, "20160105"), (3.0, None)]


def test_dropped_tables_start_empty(spark, tmp_path):
    place = str(tmp_path / "wh")
    warehouse.create_warehouse_tables(spark, "drop_test", place)
    row = airports(spark, {"ident": "K1", "local_code": "AAA"})
    staged = str(tmp_path / "staged")
    row.write.parquet(staged)
    warehouse.bulk_load(spark, staged, "drop_test", "airport")
    assert spark.table("drop_test.airport").count() == 1
    warehouse.drop_warehouse_tables(spark, "drop_test")
    warehouse.create_warehouse_tables(spark, "drop_test", place)
    assert spark.table("drop_test.airport").count() == 0


def test_loaded_tables_are_reused_until_a_new_delivery(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "delivery")
    records(spark, {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "arrdate": 20454.0}).write.parquet(f"{source}/arrivals.parquet")
    spark.createDataFrame([], schemas.CITY_DEMOGRAPHICS).write.parquet(f"{source}/city_demographics.parquet")
    airports(spark, {"ident": "K1", "local_code": "AAA"}).write.parquet(f"{source}/airport_codes.parquet")
    assert warehouse.loaded_tables(spark, source)["airport"].count() == 1
    with monkeypatch.context() as closed:
        closed.setattr(warehouse, "load_star_schema", lambda *a: pytest.fail("loaded again"))
        assert warehouse.loaded_tables(spark, source)["immigration"].count() == 1
    airports(spark, {"ident": "K2", "local_code": "BBB"}).write.mode("append").parquet(f"{source}/airport_codes.parquet")
    assert warehouse.loaded_tables(spark, source)["airport"].count() == 2


def test_appending_a_table_continues_its_ids(spark, tmp_path):
    warehouse.create_warehouse_tables(spark, "append_test", str(tmp_path / "wh"))
    for ident in ("K1", "K2"):
        staged = str(tmp_path / ident)
        airports(spark, {"ident": ident, "local_code": "AAA"}, {"ident": f"{ident}B", "local_code": "BBB"}).write.parquet(staged)
        warehouse.append_staged_table(spark, spark.read.parquet(staged), "append_test", "airport")
    rows = spark.table("append_test.airport").collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4]
    assert {r["ident"] for r in rows if r["id"] > 2} == {"K2", "K2B"}


def test_stream_alerts_on_empty_days_and_closes_late_ones(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    counts = {day: 20 + day % 3 for day in range(45) if day != 40}
    added = F.date_format(F.date_add(F.lit("2016-01-01").cast("date"), F.col("day") + 1), "yyyyMMdd")
    days = spark.createDataFrame([(d,) for d, n in counts.items() for _ in range(n)] + [(70,)], "day int")
    rows = days.select((F.col("day") + 20454).cast("double").alias("arrdate"), added.alias("dtadfile"))

    def land_and_run(df, name):
        df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in schemas.RAW_ARRIVAL_COLUMNS]).coalesce(1).write.parquet(f"{landing}/{name}")
        await_caught_up(stream_daily_cutoff(spark, landing, out, str(tmp_path / "checkpoint")))

    land_and_run(rows, "first")
    # A day before all others, first seen long after it was over.
    land_and_run(rows.limit(1).withColumn("arrdate", F.lit(20450.0)), "second")
    closed = [r["arrival_date"] for r in read_closed_days(spark, out).collect()]
    assert len(closed) == len(set(closed)) and 20450 in closed and 20494 in closed
    alerts = {r["arrival_date"]: r["arrivals"] for r in read_alerts(spark, out).collect()}
    assert alerts[20494] == 0


def test_flat_history_has_no_score_at_any_volume(spark):
    days = spark.range(60).select(F.col("id").cast("int").alias("day"), F.lit(137_000_001).cast("long").alias("n"))
    days = days.withColumn("n", F.when(F.col("day") == 59, F.col("n") + 1).otherwise(F.col("n")))
    assert {r["zscore"] for r in trailing_zscore(days, "n", F.lit(0)).collect()} == {None}


def test_capacity_alerts(spark):
    flat = [{"arrival_date": 20454 + d, "port_code": p} for d in range(100) for p, n in (("AAA", 2), ("BBB", 1)) for _ in range(n)]
    rows = timeline.daily_port_capacity_alerts(fact(spark, *flat)).collect()
    assert len(rows) == 2 * 91 and min(r["arrival_date"] for r in rows) == 20554
    assert {(r["port_code"], r["forecast_arrivals"], r["recent_peak"], r["exceeds_peak"]) for r in rows} == {("AAA", 2, 2, False), ("BBB", 1, 1, False)}
    assert timeline.daily_port_capacity_alerts(fact(spark)).collect() == []
