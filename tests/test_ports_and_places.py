"""Port series with known parts, nearest airports and name matching."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from arrivals_engine.plans import nearby_airports, port_matching
from arrivals_engine.plans.port_levels import find_shifts, port_level_shifts, port_season_components, split_series
from arrivals_engine.sources import read_airport_codes, read_parquet

DAYS = 2191
FIRST = 18263  # 2010-01-01


def made_up_series(seed: int, shifts: dict[int, float] = {}, odd_days: float = 0.0):
    """A port's daily arrivals with known level, weekly and yearly pattern."""
    rng = np.random.default_rng(seed)
    t = np.arange(DAYS)
    week = rng.uniform(0.6, 1.4, 7)
    week /= week.mean()
    year = 1 + rng.uniform(0.1, 0.5) * np.sin(2 * np.pi * (t / 365.25 + rng.random()))
    level = rng.uniform(150, 2000) * np.exp(rng.uniform(-0.1, 0.1) * t / 365)
    for day, factor in shifts.items():
        level = np.where(t >= day, level * factor, level)
    days = rng.poisson(level * week[t % 7] * year).astype(float)
    odd = rng.random(DAYS) < odd_days
    days[odd] *= rng.choice([0, 8], odd.sum())
    return days, level, week[t % 7], year


def test_planted_shifts_are_found_and_nothing_else():
    rng = random.Random(2)
    planted = found = right = 0
    for seed in range(60):
        places = sorted(rng.sample(range(120, DAYS - 120, 130), rng.randint(0, 3)))
        shifts = {p: rng.choice([2.2, 3, 4, 1 / 2.2, 1 / 3]) for p in places}
        got = find_shifts(made_up_series(seed, shifts, 0.003)[0])
        planted, found = planted + len(shifts), found + len(got)
        right += sum(any(abs(g - p) <= 7 for g in got) for p in places)
        assert len(got) == len({min(places, key=lambda p: abs(p - g), default=None) for g in got})
    assert right >= 0.95 * planted and right >= 0.95 * found


def test_passing_changes_are_no_shifts():
    days = made_up_series(5)[0]
    for length in (1, 10, 45, 70, 80):
        short = days.copy()
        short[900 : 900 + length] *= 5
        assert find_shifts(short) == []
    assert find_shifts(np.zeros(DAYS)) == find_shifts(days[:100]) == []


@pytest.mark.parametrize("odd_days", [0.0, 0.01])
def test_known_patterns_are_recovered(odd_days):
    for seed in range(25):
        days, level, week, year = made_up_series(seed, odd_days=odd_days)
        got = split_series(FIRST, days)
        assert np.abs(got["weekly_factor"] - week).max() < 0.1
        assert np.abs(got["season_factor"] - year).max() < 0.1
        assert np.abs(got["trend"] / level - 1).max() < 0.1
        whole = got["trend"] * got["weekly_factor"] * got["season_factor"] + got["remainder"]
        assert np.allclose(whole, got["arrivals"])


def test_port_series_from_rows(spark):
    days = made_up_series(3, {1000: 3.0})[0]
    rows = [("A", FIRST + i, int(n)) for i, n in enumerate(days) if n > 0]
    rows += [("A", FIRST + 5, 0), rows[7], ("B", FIRST, 4)]  # repeats, and a port with one day
    counts = spark.createDataFrame(rows, "port_code string, day long, arrivals long")
    shift = port_level_shifts(counts).collect()
    assert len(shift) == 1 and abs(shift[0]["shift_date"] - FIRST - 1000) <= 7
    assert 2 < shift[0]["level_after"] / shift[0]["level_before"] < 4
    parts = port_season_components(counts)
    assert {r["port_code"]: r["count"] for r in parts.groupBy("port_code").count().collect()} == {"A": DAYS, "B": 1}
    assert parts.where("port_code = 'A'").agg({"arrivals": "sum"}).first()[0] == int(days.sum())


def distance(a, b) -> float:
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("count", [300, 4])
def test_nearest_airports_equal_brute_force(spark, count):
    rng = random.Random(6)
    places = {}
    for i in range(count):
        # Some at one point, some on both sides of the date line, some at the poles.
        lon, lat = [(round(rng.uniform(-180, 180), 3), round(rng.uniform(-80, 80), 3)), (10.5, 50.25), (rng.choice([-179.9, 180.0, 179.7]), rng.uniform(-5, 5)),
                    (round(rng.uniform(-180, 180), 1), rng.choice([89.9, 90.0, -89.8])), (rng.uniform(9, 12), rng.uniform(49, 52))][i % 5]
        places[f"A{i:03}"] = (lon, lat, "closed" if i % 7 == 3 else "small_airport")
    rows = [(k, t, f"{lon}, {lat}") for k, (lon, lat, t) in places.items()] + [("BAD", "small_airport", "200, 5"), ("NONE", "heliport", None)]
    got = {}
    airports = spark.createDataFrame(rows, "ident string, type string, coordinates string")
    for r in nearby_airports.nearest_open_airports(airports).collect():
        got.setdefault(r["ident"], {})[r["rank"]] = r["near_ident"], r["distance_km"]
    assert set(got) == set(places)
    for ident, (*point, _) in places.items():
        want = sorted((distance(point, p), k) for k, (*p, t) in places.items() if k != ident and t != "closed")[:5]
        assert sorted(got[ident]) == list(range(1, len(want) + 1))
        for rank, (km, near) in enumerate(want, 1):
            assert abs(got[ident][rank][1] - km) < 1e-6
            assert got[ident][rank][0] == near or abs(distance(point, places[got[ident][rank][0]][:2]) - km) < 1e-9


def test_ports_match_airports_by_name(spark):
    airports = spark.createDataFrame(
        [("K1", "Łinden Airport", "US-AA", "US"), ("K2", "Linden Airport", "US-BB", "US"), ("K3", "Linden Field", "US-BB", "US"),
         ("K4", "Linden Heliport", "US-AA", "US"), ("X1", "Oster Airport", "XX-AA", "XX"), ("K5", "Varn Airport, North Annex", "US-AA", "US")],
        "ident string, name string, iso_region string, iso_country string",
    )
    ports = {
        " LINDEN INTL ARPT ": ("AA", "K1"), "LINDN AP": ("BB", "K2"), "LIDNEN FLD": ("BB", "K3"), "LINDEN": (None, "K1"), "LINDEN FERRY": ("AA", None),
        "LINDEN HELIPORT": ("AA", "K4"), "OSTER": ("AA", None), "VARN": ("CC", "K5"), "VARRN ARPT": ("AA", "K5"), "BRIDGE": ("AA", None), "": (None, None),
    }
    rows = [(f"P{i}", place, state) for i, (place, (state, _)) in enumerate(ports.items())]
    got = port_matching.match_ports(spark.createDataFrame(rows, "port_code string, place string, state_code string"), airports)
    assert {r["place"]: r["ident"] for r in got.collect()} == {place: ident for place, (_, ident) in ports.items()}


def test_matching_beats_local_codes(spark, small_dir):
    matches = port_matching.run_match_ports_to_airports(spark, small_dir)
    assert matches.count() == read_parquet(spark, f"{small_dir}/port_places.parquet").count()
    listed, airports = read_parquet(spark, f"{small_dir}/port_airports.parquet"), read_airport_codes(spark, small_dir)
    quality = port_matching.match_quality(matches, listed, airports).first()
    assert quality["right_share"] >= 0.9 and quality["found_share"] >= 0.85
    by_code = listed.select("port_code").join(airports.select("ident", "local_code"), listed["port_code"] == airports["local_code"])
    codes = port_matching.match_quality(by_code.dropDuplicates(["port_code"]), listed, airports).first()
    assert quality["right_share"] > codes["right_share"] and quality["found_share"] > codes["found_share"]
