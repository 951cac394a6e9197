"""Joins, arrival figures and seasons on a few made-up rows, with the expected
rows written out by hand."""

from __future__ import annotations

from arrivals_engine import schemas
from arrivals_engine.operators.enrich import join_code_labels
from arrivals_engine.plans import kpis, timeline
from arrivals_engine.sources.labels import FORMAT_COUNTRY, FORMAT_PORT, FORMAT_STATE
from tests.test_reruns import airports, fact


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_code_labels_match_exactly(spark):
    labels = spark.createDataFrame(
        [(FORMAT_COUNTRY, "101", "ALBANIA"), (FORMAT_PORT, "AAA", "PORT A"), (FORMAT_PORT, "101", "NOT A COUNTRY"), (FORMAT_STATE, "CA", "CALIFORNIA")],
        "format_name string, code string, label string",
    )
    facts = fact(spark, {"country_code": "101", "address_code": "CA"}, {"port_code": "aaa", "address_code": "CA "}, {"port_code": None})
    named = join_code_labels(facts, labels).select("country_name", "port_name", "state_name")
    assert rows_of(named) == [("ALBANIA", "PORT A", "CALIFORNIA"), (None, None, None), (None, None, None)]


def test_arrivals_by_airport_type(spark):
    facts = fact(spark, {}, {}, {"mode": "Land"}, {"port_code": "ZZZ"}, {"port_code": None})
    table = airports(spark, {"ident": "K1", "local_code": "AAA", "type": "large_airport", "iso_country": "US"}, {"ident": "K2", "type": "heliport"})
    assert rows_of(kpis.arrivals_by_airport_type(facts, table)) == [("large_airport", 2), ("unknown", 2)]


def test_airports_by_city_type(spark):
    helipad = {"iso_region": "US-CA", "type": "heliport"}
    table = airports(spark, helipad, helipad, helipad | {"municipality": "Elm"}, helipad | {"municipality": "Elm", "type": "closed"})
    assert rows_of(kpis.airports_by_city_type(table)) == [
        ("US-CA", "Elm", "closed", 1), ("US-CA", "Elm", "heliport", 1), ("US-CA", None, "heliport", 2)
    ]


def test_arrivals_by_age_group(spark):
    facts = fact(spark, {"age": 30}, {"age": 30}, {"age": -1}, {"age": None})
    assert rows_of(kpis.arrivals_by_age_group(facts)) == [("25-34", 2), ("unknown", 2)]


def test_peak_days_break_ties_by_date(spark):
    days = [20455, 20455, 20454, 20454, 20456, None, None, None]
    # Day 20454 is Friday, 1 January 2016; weekdays count from Sunday as 1.
    assert rows_of(kpis.peak_arrival_days(fact(spark, *({"arrival_date": d} for d in days)), 2)) == [(1, 20454, 6, 2), (2, 20455, 7, 2)]


def test_destination_cities_share_their_states_arrivals(spark):
    facts = fact(spark, *[{"address_code": "CA"}] * 4, {"address_code": None}, {"address_code": "ZZ"})
    names = schemas.names(schemas.CITY_DIM_COLUMNS)
    cities = [("Elm", "CA", 300, "A"), ("Elm", "CA", 300, "B"), ("Oak", "CA", 100, "A"), ("Fir", "CA", None, "A"), ("Ash", "TX", 50, "A")]
    table = spark.createDataFrame(
        [tuple({"city": c, "state_code": s, "foreign_born": n, "race": r}.get(x) for x in names) for c, s, n, r in cities], schemas.CITY_DIM
    )
    assert rows_of(kpis.likely_destination_cities(facts, table)) == [
        ("CA", "Elm", 300, 4, 3.0), ("CA", "Fir", None, 4, None), ("CA", "Oak", 100, 4, 1.0), ("TX", "Ash", 50, 0, 0.0)
    ]


def test_seasonal_trend(spark):
    # 1 and 2 January, 1 June and 1 December 2016; December opens the next winter.
    days = [20454] * 3 + [20455] + [20606] * 5 + [20789] + [None]
    assert rows_of(timeline.seasonal_trend(fact(spark, *({"arrival_date": d} for d in days)))) == [
        (2016, "Summer", 5, 1, 5.0, 3.0), (2016, "Winter", 4, 2, 2.0, None), (2017, "Winter", 1, 1, 1.0, -4.0)
    ]
