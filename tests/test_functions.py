"""Column expressions on hand-built rows, odd values included."""

from __future__ import annotations

import math

from arrivals_engine.functions import (
    age_group,
    decode_code,
    floor_to_int,
    MODE_LABELS,
    numeric_code_to_text,
    parse_decimal_text,
    sas_days_to_date,
    text_date_to_sas_days,
    truncate_to_int,
)


def test_numeric_narrowing(spark):
    values = [(20545.0,), (20545.5,), (-0.5,), (float("nan"),), (None,), (1e12,), (-3.7,), (float("inf"),)]
    rows = spark.createDataFrame(values, "x double").select(
        floor_to_int("x").alias("f"), truncate_to_int("x").alias("t"), numeric_code_to_text("x").alias("s")
    ).collect()
    assert [r.f for r in rows] == [20545, 20545, -1, None, None, None, -4, None]
    assert [r.t for r in rows] == [20545, 20545, 0, None, None, None, -3, None]
    assert [r.s for r in rows] == ["20545", "20545", "0", None, None, None, "-3", None]


def test_sas_days(spark):
    rows = spark.createDataFrame([(0.0,), (20454.0,), (-1.0,), (20454.9,)], "d double").select(
        sas_days_to_date("d").cast("string").alias("a"), sas_days_to_date("d", zero_is_null=True).cast("string").alias("b")
    ).collect()
    assert [r.a for r in rows] == ["1960-01-01", "2016-01-01", "1959-12-31", "2016-01-01"]
    assert rows[0].b is None and rows[1].b == "2016-01-01"


def test_text_dates(spark):
    texts = ["20160401", "20160401.0", "20160431", "2016041", "D/S", "", None, " 20160401", "2016-04-01", "00000101", "00010101"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_date_to_sas_days("t").alias("d")).collect()
    assert [r.d for r in rows] == [20545, 20545, None, None, None, None, None, None, None, None, -715509]


def test_decimal_text(spark):
    texts = ["20545.0", " 3 ", "nan", "NaN", " NAN ", "1.0d", "abc", "", None, "-2.5e1", ".5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal_text("t").alias("x")).collect()
    got = [r.x for r in rows]
    assert got[0] == 20545.0 and got[1] == 3.0
    assert all(math.isnan(v) for v in got[2:5])
    assert got[5:9] == [None, None, None, None]
    assert got[9] == -25.0 and got[10] == 0.5


def test_decoders_and_bands(spark):
    modes = [(1.0,), (2.0,), (3.0,), (9.0,), (1.5,), (float("nan"),), (None,)]
    rows = spark.createDataFrame(modes, "m double").select(decode_code("m", MODE_LABELS).alias("x")).collect()
    assert [r.x for r in rows] == ["Air", "Sea", "Land", "No Info", "No Info", "No Info", "No Info"]
    ages = [(0,), (17,), (18,), (24,), (64,), (65,), (120,), (-1,), (None,)]
    rows = spark.createDataFrame(ages, "a int").select(age_group("a").alias("g")).collect()
    assert [r.g for r in rows] == ["0-17", "0-17", "18-24", "18-24", "55-64", "65+", "65+", "unknown", "unknown"]


def plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_is_one_native_projection(spark, small_dir):
    from arrivals_engine.plans.model import fact_of
    from arrivals_engine.sources import read_arrivals

    assert fact_of(spark, small_dir).count() == read_arrivals(spark, small_dir).count()
    plan = plan_text(fact_of(spark, small_dir).select("port_code", "mode"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<i94port:string,i94mode:double>" in plan
