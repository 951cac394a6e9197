"""Property tests: column expressions against plain-Python references on
random inputs, one Spark job per generated batch."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivals_engine.functions import floor_to_int, text_date_to_sas_days, truncate_to_int

EPOCH = dt.date(1960, 1, 1)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def ref_floor(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = math.floor(x)
    return v if INT_MIN <= v <= INT_MAX else None


def ref_trunc(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = math.trunc(x)
    return v if INT_MIN <= v <= INT_MAX else None


def ref_text_day(text):
    if text is None:
        return None
    head = text.split(".", 1)[0]
    if len(head) != 8 or not head.isdigit():
        return None
    try:
        d = dt.date(int(head[:4]), int(head[4:6]), int(head[6:8]))
    except ValueError:
        return None
    return (d - EPOCH).days


doubles = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-3e9, max_value=3e9),
    st.integers(min_value=-30000, max_value=30000).map(float),
)

texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789./ SD", max_size=12),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}"),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(doubles, min_size=1, max_size=60))
def test_numeric_narrowing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(floor_to_int("x").alias("f"), truncate_to_int("x").alias("t")).collect()
    assert [r.f for r in rows] == [ref_floor(v) for v in values]
    assert [r.t for r in rows] == [ref_trunc(v) for v in values]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_text_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(text_date_to_sas_days("t").alias("d")).collect()
    assert [r.d for r in rows] == [ref_text_day(v) for v in values]
