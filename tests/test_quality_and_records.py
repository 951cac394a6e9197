"""Quality reports, record merging, day increments and readers on
hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrivals_engine import schemas
from arrivals_engine.operators import quality
from arrivals_engine.plans.records import create_record_table, current_versions, load_daily_increment, merge_records, read_daily_target
from arrivals_engine.sources import read_airports_csv, read_arrivals, read_cities_csv, read_json_by_name


def test_duplicate_and_key_reports(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (3, "c")], "id int, v string")
    dup = quality.check_duplicates({"t": df.drop("id"), "u": df}).collect()
    by_name = {r.table_name: r for r in dup}
    assert (by_name["u"].total_rows, by_name["u"].distinct_rows, by_name["u"].duplicate_rows) == (6, 4, 2)
    assert not by_name["u"].passed
    pk = quality.check_primary_keys({"t": (df, "id")}).collect()[0]
    assert (pk.total_rows, pk.null_keys, pk.repeated_keys, pk.passed) == (6, 1, 2, False)
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(quality.check_primary_keys({"t": (df, "id")}), "keys")
    warnings = quality.enforce(quality.check_duplicates({"immigration": df}), "dups", warn_only=["immigration"])
    assert len(warnings) == 1


def test_foreign_key_report(spark):
    fact = spark.createDataFrame(
        [("AAA", "XX", 1, 2), ("aaa", None, 1, None), ("BBB", "YY", 3, 9)],
        "port_code string, address_code string, arrival_date int, departure_date int",
    )
    airport = spark.createDataFrame([("AAA",), ("AAA",), (None,)], "local_code string")
    city = spark.createDataFrame([("XX",)], "state_code string")
    calendar = spark.createDataFrame([(1,), (2,), (3,)], "datetime int")
    rows = {r.fact_column: (r.checked_rows, r.missing_rows, r.passed) for r in quality.check_foreign_keys(fact, airport, city, calendar).collect()}
    assert rows == {
        "port_code": (3, 2, False),
        "address_code": (2, 1, False),
        "arrival_date": (3, 0, True),
        "departure_date": (2, 1, False),
    }


def test_current_versions_ignore_order_and_batches(spark, small_dir, tmp_path):
    raw = read_arrivals(spark, small_dir)
    expected = sorted(repr(tuple(r)) for r in current_versions(raw).collect())
    db = "merge_test"
    table = create_record_table(spark, db, str(tmp_path / "wh"))
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    merge_records(spark, halves[1], table, str(tmp_path / "stage"))
    merge_records(spark, halves[0], table, str(tmp_path / "stage"))
    merge_records(spark, raw, table, str(tmp_path / "stage"))
    got = sorted(repr(tuple(r)) for r in spark.table(table).collect())
    assert got == expected
    assert spark.table(table).select("cicid").distinct().count() == spark.table(table).count()


def test_day_increments_replace_only_their_days(spark, tmp_path):
    from arrivals_engine.plans.model import read_staged_fact

    cols = schemas.names(schemas.FACT_COLUMNS)

    def rows(day, n, tag):
        return [(2016, 1, 30, "101", tag, "Air", "Business", "B1", "M", 1986, day, None, "XX")] * n

    target = str(tmp_path / "daily")
    first = spark.createDataFrame(rows(20454, 3, "P1") + rows(20455, 2, "P1"), schemas.FACT)
    load_daily_increment(first, target)
    again = spark.createDataFrame(rows(20455, 4, "P2"), schemas.FACT)
    load_daily_increment(again, target)
    got = read_daily_target(spark, target).groupBy("arrival_date", "port_code").count().collect()
    assert sorted(tuple(r) for r in got) == [(20454, "P1", 3), (20455, "P2", 4)]
    assert read_staged_fact(spark, target).columns == cols


def test_json_by_name(spark, tmp_path):
    path = tmp_path / "rows.json"
    # Made-up staged objects: a whole number written as 4.0, a missing key,
    # an extra key and a key in the wrong case.
    path.write_text(
        '{"year": 2016.0, "month": 4, "port_code": "AAA", "note": "x"}\n'
        '{"Year": 2017, "month": 5.0, "age": 30}\n'
    )
    got = read_json_by_name(spark, str(path), schemas.FACT).collect()
    assert got[0].year == 2016 and got[0].month == 4 and got[0].port_code == "AAA" and got[0].age is None
    assert got[1].year is None and got[1].month == 5 and got[1].age == 30
    assert [f.dataType.simpleString() for f in read_json_by_name(spark, str(path), schemas.FACT).schema.fields][:3] == [
        "int",
        "int",
        "int",
    ]


def test_csv_readers(spark, tmp_path):
    airports = tmp_path / "airports.csv"
    # Made-up airport rows: a quoted name holding a comma and a quote, a code
    # with a leading zero.
    airports.write_text(
        "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates\n"
        'A1,small_airport,"Field, ""North""",120,NA,US,US-XX,Town,,,007,"-90.5, 40.25"\n'
    )
    row = read_airports_csv(spark, str(airports)).collect()[0]
    assert row.name == 'Field, "North"' and row.local_code == "007" and row.elevation_ft == 120 and row.continent == "NA"
    cities = tmp_path / "cities.csv"
    cities.write_text(
        "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
        "Foreign-born;Average Household Size;State Code;Race;Count\n"
        "Springfield;State;35.5;10;11;21;2;3;2.5;XX;Race;7\n"
    )
    city = read_cities_csv(spark, str(cities))
    assert city.columns == schemas.names(schemas.CITY_DIM_COLUMNS)
    assert city.collect()[0].no_of_veterans == 2


def test_trailing_zscore_matches_brute_force(spark):
    import statistics

    from arrivals_engine.operators.timeseries import trailing_zscore

    counts = {d: (d * 7) % 11 + (40 if d == 60 else 0) for d in range(100) if d % 9 != 4}
    df = spark.createDataFrame(sorted(counts.items()), "day int, arrivals bigint")
    got = {r.day: (r.baseline, r.zscore) for r in trailing_zscore(df, "arrivals", F.lit(0), 28).collect()}
    for d in counts:
        window = [counts.get(x, 0) for x in range(d - 28, d)]
        if d - 28 < 0:
            assert got[d] == (None, None)
            continue
        mean = sum(window) / 28
        sd = statistics.stdev(window)
        assert got[d][0] == pytest.approx(mean)
        if sd == 0:
            assert got[d][1] is None
        else:
            assert got[d][1] == pytest.approx((counts[d] - mean) / sd)


def test_bulk_load_appends_parquet_and_json(spark, small_dir, tmp_path):
    from arrivals_engine.plans import model, warehouse

    db = "bulk_test"
    warehouse.create_warehouse_tables(spark, db, str(tmp_path / "wh"))
    fact = model.fact_of(spark, small_dir)
    staged = str(tmp_path / "staged")
    model.stage_fact(fact, staged)
    as_json = str(tmp_path / "json")
    fact.write.json(as_json)
    warehouse.bulk_load(spark, staged, db, "immigration")
    warehouse.bulk_load(spark, as_json, db, "immigration", fmt="json")
    loaded = spark.table(f"{db}.immigration")
    n = fact.count()
    assert loaded.count() == 2 * n
    assert sorted(r.id for r in loaded.select("id").collect()) == list(range(1, 2 * n + 1))
    once = sorted(repr(tuple(r)) for r in fact.collect())
    twice = sorted(repr(tuple(r)) for r in loaded.drop("id").collect())
    assert twice == sorted(once + once)


def test_arrival_csv_export(spark, tmp_path):
    from arrivals_engine.sources import read_arrivals_csv_files

    names = schemas.names(schemas.RAW_ARRIVAL_COLUMNS)
    # Made-up export lines as a CSV writer prints them: numbers with '.0',
    # 'nan', empty fields and a value with a leading space.
    first = ["1.0", "2016.0", "4.0", "101.0", "101.0", " AAA", "20545.0", "1.0", "XX", "nan", "30.0", "2.0", "1.0",
             "20160401", "", "", "G", "", "", "M", "1986.0", "10012016", "M", "", "AA", "40000000001.0", "00123", "B2"]
    second = ["2.0", "2016.0", "4.0", "abc", "", "BBB", " 20546.0 ", "", "", "", "", "", "1.0",
              "20160402", "", "", "", "", "", "", "", "D/S", "", "", "", "40000000002.0", "", ""]
    path = tmp_path / "arrivals.csv"
    path.write_text(",".join(names) + "\n" + ",".join(first) + "\n" + ",".join(second) + "\n")
    rows = read_arrivals_csv_files(spark, str(path)).orderBy("cicid").collect()
    assert [f.name for f in read_arrivals_csv_files(spark, str(path)).schema.fields] == names
    a, b = rows
    assert a.i94port == " AAA" and a.arrdate == 20545.0 and a.depdate != a.depdate and a.admnum == 40000000001.0
    assert b.i94cit is None and b.arrdate == 20546.0 and b.i94mode is None and b.dtaddto == "D/S"


def shuffles(df) -> list[str]:
    """What the physical plan does before each shuffle, from the result down."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange ")


def test_distinct_rows_are_counted_by_digest(spark):
    nan = float("nan")
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("a", "a", nan), ("a", "a", nan), ("a", "a", None), (None, None, None)]
    df = spark.createDataFrame(rows, "u string, v string, x double")
    assert quality.count_distinct_rows({"t": df}).first().distinct_rows == df.distinct().count() == 5
    report = quality.check_duplicates({"t": df}).first()
    assert (report.total_rows, report.distinct_rows) == (7, 5)
    # Whole rows stay where they are.
    for result in (quality.count_distinct_rows({"t": df}), quality.check_duplicates({"t": df})):
        assert not any(part.startswith("hashpartitioning(u") for part in shuffles(result))


def test_current_versions_sort_rows_only_after_dealing_them_out(spark, small_dir):
    parts = shuffles(current_versions(read_arrivals(spark, small_dir)))
    assert len(parts) == 2 and "Sort" not in parts[-1]
