"""Approximate statistics against exact answers computed by DuckDB, within
their stated error bounds."""

from __future__ import annotations

import math

from arrivals_engine.plans import approximate, model
from tests.conftest import duck_for


def test_distinct_admissions_within_five_percent(spark, odd_dir):
    got = {r.port_code: (r.rows, r.distinct_admissions) for r in approximate.run_approx_distinct_admissions_by_port(spark, odd_dir).collect()}
    exact = duck_for(odd_dir).execute(
        "SELECT i94port, count(*), count(DISTINCT admnum) FROM arrivals GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for port, rows, distinct in exact:
        assert got[port][0] == rows
        assert abs(got[port][1] - distinct) <= 0.05 * distinct


def test_age_quantiles_within_rank_bounds(spark, odd_dir):
    got = {r.port_code: r for r in approximate.run_approx_age_quantiles_by_port(spark, odd_dir).collect()}
    ages = duck_for(odd_dir).execute(
        f"SELECT port_code, list(age ORDER BY age) FROM ({model.IMMIGRATION_FACT_SQL}) "
        "WHERE age IS NOT NULL AND age >= 0 GROUP BY 1"
    ).fetchall()
    assert len(got) == len(ages)
    for port, sorted_ages in ages:
        n = len(sorted_ages)
        row = got[port]
        assert row.travellers == n
        for q, value in [(0.5, row.age_p50), (0.9, row.age_p90)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert sorted_ages[lo - 1] <= value <= sorted_ages[hi - 1]


def test_top_ports_within_bounds(spark, small_dir):
    got = {r.port_code: r.estimated_arrivals for r in approximate.run_approx_top_ports(spark, small_dir).collect()}
    exact = duck_for(small_dir).execute("SELECT i94port, count(*) FROM arrivals GROUP BY 1 ORDER BY 2 DESC").fetchall()
    total = sum(n for _, n in exact)
    tenth = exact[9][1]
    counts = dict(exact)
    assert len(got) <= 10
    for port, estimate in got.items():
        assert abs(estimate - counts[port]) <= 0.001 * total
        assert counts[port] >= tenth - 0.002 * total
    for port, n in exact:
        if n > tenth + 0.002 * total:
            assert port in got
