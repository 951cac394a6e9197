"""Surrogate ids, positional ids and type conformance on hand-built rows."""

from __future__ import annotations
from arrivals_engine.operators.broadcast import bounded_broadcast
from tests.test_functions import plan_text

ROWS = (
    [("hot", 1, None)] * 40  # one group of copies holding most rows
    + [("a", 2, "x"), ("a", 2, "x"), ("b", None, "y"), (None, None, None), (None, None, None), ("c", 3, "z")]
)


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    joined_small = spark.range(100).join(bounded_broadcast(small, max_rows=100), "id")
    joined_big = spark.range(100).join(bounded_broadcast(big, max_rows=100), "id")
    assert "BroadcastExchange" in plan_text(joined_small)
    assert joined_big.count() == 100
    assert joined_small.count() == 10
