"""Physical plans of the jobs: no cartesian or nested-loop joins, no Python
evaluation, pruned scans and broadcast dimensions."""

from __future__ import annotations

import pytest

from arrivals_engine.operators.dimensions import choose_airport_per_code
from arrivals_engine.plans import enrichment, kpis, model
from tests.test_against_sql import CASES
from tests.test_functions import plan_text

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_cross_joins_or_python(spark, small_dir, name):
    run, _ = CASES[name]
    plan = plan_text(run(spark, small_dir))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


def test_kpi_scan_reads_only_used_columns(spark, small_dir):
    plan = plan_text(kpis.run_arrivals_by_airport(spark, small_dir))
    assert "ReadSchema: struct<i94port:string,i94mode:double>" in plan
    # The airport side is computed before the join is planned.
    chosen = plan_text(choose_airport_per_code(model.airport_dim_of(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(local_code)]" in chosen


def test_dimensions_are_broadcast_and_fact_is_not_shuffled(spark, small_dir):
    plan = plan_text(enrichment.run_arrivals_with_airport(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin LeftOuter" in tree
    # The fact flows straight from its scan into the broadcast join.
    assert not [line for line in tree.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
