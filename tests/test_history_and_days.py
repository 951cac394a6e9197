"""Record history, the fact by day, daily KPIs, load checks and traveller counts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.plans import corrections, daily_fact, daily_kpis, history, kpis, reconcile, records, travellers
from arrivals_engine.plans.model import airport_dim_of, build_immigration_fact, fact_columns
from arrivals_engine.sources import read_airport_codes, read_arrivals
from tests.conftest import normalized


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    return read_arrivals(spark, small_dir)


def test_history_does_not_depend_on_deliveries(spark, arrivals, tmp_path):
    def run(name, parts):
        table = history.create_history_table(spark, f"history_{name}", f"{tmp_path}/{name}")
        for part in parts:
            history.extend_history(spark, part, table, f"{tmp_path}/{name}_versions", records_per_range=50_000)
        return normalized(spark.table(table).select(*history.RAW_COLUMNS, *history.VALIDITY_COLUMNS).collect())

    dealt = F.pmod(F.xxhash64(*arrivals.columns, F.lit(7)), F.lit(3))
    parts = [arrivals.where(dealt == i) for i in range(3)]
    at_once = run("once", [arrivals])
    # In parts, in another order, and with one delivery sent again.
    assert run("parts", [parts[2], parts[0], parts[1], parts[2]]) == at_once
    current = [r[: len(history.RAW_COLUMNS)] for r in at_once if r[-1] is None]
    assert normalized(current) == normalized(records.current_versions(arrivals).collect())


def test_late_version_splits_an_interval_in_its_range_only(spark, arrivals, tmp_path):
    table = history.create_history_table(spark, "history_late", f"{tmp_path}/late")
    template = arrivals.limit(1).drop("cicid", "dtadfile", "arrdate")
    rows = lambda *given: template.join(
        spark.createDataFrame(given, "cicid double, dtadfile string, arrdate double"), how="cross"
    ).select(*arrivals.columns)
    extend = lambda df: history.extend_history(spark, df, table, f"{tmp_path}/late_versions", records_per_range=100)
    assert extend(rows((5.0, "20160101", 20454.0), (5.0, "20160301", 20455.0), (250.0, "20160101", 20454.0))) == [0, 2]
    folder = lambda: {r[0] for r in spark.table(table).where("cicid = 250").select("_metadata.file_path").collect()}
    before = folder()
    assert extend(rows((5.0, "20160201", 20456.0))) == [0]
    assert folder() == before
    days = [tuple(r) for r in spark.table(table).where("cicid = 5").orderBy("version").select("version", "valid_from", "valid_to").collect()]
    assert days == [(1, 20454, 20485), (2, 20485, 20514), (3, 20514, None)]
    reported = {tuple(r) for r in history.arrivals_as_reported(spark.table(table)).collect()}
    assert reported == {
        (20484, 20454, 2), (20513, 20454, 1), (20513, 20456, 1), (20544, 20454, 1), (20544, 20455, 1),
    }


def corrected(spark, table):
    rows = spark.table(table).select(*corrections.RESULT_COLUMNS).collect()
    assert len({r["id"] for r in rows}) == len(rows) and all(r["id"] for r in rows)
    return {r["cicid"]: r["id"] for r in rows}, normalized([r[1:] for r in rows])


def test_corrections_leave_one_current_row_per_record(spark, arrivals, tmp_path):
    table = corrections.create_corrected_table(spark, "corrections_all", f"{tmp_path}/all")
    apply = lambda df: corrections.apply_corrections(spark, df, table, f"{tmp_path}/all_versions")
    dealt = F.pmod(F.xxhash64(*arrivals.columns, F.lit(3)), F.lit(2))
    apply(arrivals.where(dealt == 1))
    early, _ = corrected(spark, table)
    apply(arrivals.where(dealt == 0))
    ids, rows = corrected(spark, table)
    current = records.current_versions(arrivals)
    assert rows == normalized(current.select("cicid", *fact_columns()).collect())
    assert early.items() <= ids.items()
    assert apply(arrivals) == []


def test_correction_moves_a_record_and_survives_a_stop(spark, arrivals, tmp_path, monkeypatch):
    table = corrections.create_corrected_table(spark, "corrections_few", f"{tmp_path}/few")
    apply = lambda df: corrections.apply_corrections(spark, df, table, f"{tmp_path}/few_versions")
    template = arrivals.limit(1).drop("cicid", "dtadfile", "arrdate")
    rows = lambda *given: template.join(
        spark.createDataFrame(given, "cicid double, dtadfile string, arrdate double"), how="cross"
    ).select(*arrivals.columns)
    days = lambda: {r["cicid"]: r["arrival_date"] for r in spark.table(table).collect()}
    assert apply(rows((1.0, "20160101", 20454.0), (2.0, "20160101", 20455.0), (3.0, None, None))) == [corrections.NO_DAY, 20454, 20455]
    ids, _ = corrected(spark, table)
    # Record 1 leaves its day empty; an older version of record 2 changes nothing.
    move = rows((1.0, "20160105", 20456.0), (2.0, "20151231", 20457.0))
    with monkeypatch.context() as stopped:
        stopped.setattr(corrections, "_switch_days", lambda *_: None)
        assert apply(move) == [20454, 20456]
    assert days() == {1.0: 20454, 2.0: 20455, 3.0: None}
    assert apply(move) == []
    assert days() == {1.0: 20456, 2.0: 20455, 3.0: None}
    assert corrected(spark, table)[0] == ids


def test_a_day_is_read_alone(spark, arrivals, tmp_path):
    fact = build_immigration_fact(arrivals)
    daily_fact.load_all_days(fact, "by_day", f"{tmp_path}/by_day")
    day = fact.agg(F.max("arrival_date")).first()[0]
    got = daily_fact.read_day(spark, "by_day", day)
    assert {p.split("arrival_date=")[1].split("/")[0] for p in (r[0] for r in got.select(F.input_file_name()).collect())} == {str(day)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan
    # Records of one day come from several file months.
    late = fact.where("month <> 1 + month").groupBy("arrival_date").agg(F.countDistinct("year", "month").alias("n")).where("n > 1").first()
    several = daily_fact.read_day(spark, "by_day", late["arrival_date"])
    assert several.select("year", "month").distinct().count() == late["n"]
    assert normalized(several.collect()) == normalized(fact.where(F.col("arrival_date") == late["arrival_date"]).collect())


def test_kpis_recount_only_changed_days(spark, arrivals, small_dir, tmp_path):
    fact, airports = build_immigration_fact(arrivals), read_airport_codes(spark, small_dir)
    place = ("daily_kpis_test", f"{tmp_path}/fact")
    last = fact.agg(F.max("arrival_date")).first()[0]
    part = fact.where((F.col("arrival_date") <= last - 3) | F.col("arrival_date").isNull() | (F.col("age") > 40))
    daily_fact.load_all_days(part, *place)
    first = daily_kpis.refresh_daily_kpis(spark, *place, airports, f"{tmp_path}/kpis").collect()
    daily_fact.reload_days(fact.where(F.col("arrival_date") > last - 3), *place)
    _, changed = daily_kpis.refresh_day_counts(spark, *place, f"{tmp_path}/kpis/day_counts")
    assert sorted(changed) == [last - 2, last - 1, last]
    got = daily_kpis.refresh_daily_kpis(spark, *place, airports, f"{tmp_path}/kpis")
    assert normalized(got.collect()) != normalized(first)
    dim = airport_dim_of(spark, small_dir)
    want = (
        [("arrivals_by_airport", None, r["port_code"], None, r["arrivals"]) for r in kpis.arrivals_by_airport(fact, dim).collect()]
        + [("arrivals_by_airport_type", None, None, r["type"], r["arrivals"]) for r in kpis.arrivals_by_airport_type(fact, dim).collect()]
        + [("arrivals_by_age_group", None, r["age_group"], None, r["arrivals"]) for r in kpis.arrivals_by_age_group(fact).collect()]
        + [("peak_arrival_days", None, str(r["arrival_date"]), None, r["arrivals"]) for r in kpis.peak_arrival_days(fact).collect()]
        + [("airports_by_city_type", r[0], r[1], r[2], r[3]) for r in kpis.airports_by_city_type(dim).collect()]
    )
    assert normalized(got.collect()) == normalized(want)
    files = sorted(got.inputFiles())
    _, changed = daily_kpis.refresh_day_counts(spark, *place, f"{tmp_path}/kpis/day_counts")
    again = daily_kpis.refresh_daily_kpis(spark, *place, airports, f"{tmp_path}/kpis")
    assert changed == [] and sorted(again.inputFiles()) == files


def test_completeness_finds_lost_and_doubled_rows(spark, arrivals, small_dir):
    report = reconcile.run_check_load_completeness(spark, small_dir)
    rows = report.collect()
    assert rows and all(r["passed"] for r in rows)
    assert sum(r["source_rows"] for r in rows) == arrivals.count()
    fact = build_immigration_fact(arrivals)
    january = fact.where("year = 2016 and month = 1")
    loaded = fact.where("not (year = 2016 and month = 2)").unionByName(january.limit(1)).unionByName(fact.where("year is null"))
    rejects = spark.createDataFrame([("immigration", '{"year":1999}'), ("city", "{}")], "table_name string, row_json string")
    wrong = {(r["year"], r["month"]): r["missing_rows"] for r in reconcile.load_completeness(arrivals, loaded, rejects).where("not passed").collect()}
    assert wrong == {(2016, 1): -1, (2016, 2): fact.where("year = 2016 and month = 2").count(), (1999, None): -1}


def test_traveller_counts_come_from_summaries(spark, tmp_path):
    rng = random.Random(4)
    columns = "i94port string, arrdate double, admnum double"
    rows = [(rng.choice("ABC"), 20454.0 + rng.randrange(200) + rng.choice([0, 0.5]), float(rng.randrange(30_000))) for _ in range(60_000)]
    rows += [("D", 20454.0, None), ("D", None, 1.0), ("D", float("nan"), 2.0)]
    folder = f"{tmp_path}/summaries"
    everything = spark.createDataFrame(rows, columns)
    # Day 20460 is stored wrongly at first and replaced later.
    travellers.store_summaries(everything.withColumn("admnum", F.when(F.col("arrdate").between(20460, 20460.9), -F.rand()).otherwise(F.col("admnum"))), folder)
    travellers.store_summaries(everything.where("arrdate between 20460 and 20460.9"), folder)
    got = {(r[0], r[1], r[2]): r[3] for r in travellers.distinct_travellers(spark.read.schema(travellers.SUMMARY_SCHEMA).parquet(folder)).collect()}
    exact = defaultdict(set)
    starts = {"month": [20454, 20485, 20514, 20545, 20575, 20606, 20636], "quarter": [20454, 20545, 20636], "year": [20454]}
    for port, day, traveller in rows:
        if day is not None and day == day:
            for period, days in starts.items():
                start = max(d for d in days if d <= day)
                for key in ((period, start, port), (period, start, None)):
                    exact[key] |= set() if traveller is None else {traveller}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_history_shuffles_its_records_once(arrivals):
    plan = history.record_versions(arrivals)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
