"""What keeps jobs over large arrival tables in memory and short."""

from __future__ import annotations

import tempfile

from arrivals_engine import schemas
from arrivals_engine.plans.records import current_versions
from arrivals_engine.streaming import daily


def _records(spark, rows):
    """Made-up records: (record number, arrival day, day added)."""
    values = [tuple({"cicid": c, "arrdate": a, "dtadfile": d}.get(n) for n in schemas.names(schemas.RAW_ARRIVAL_COLUMNS)) for c, a, d in rows]
    return spark.createDataFrame(values, schemas.RAW_ARRIVALS)


def test_daily_cutoff_keeps_no_whole_records_in_memory(spark, monkeypatch):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    out = tempfile.mkdtemp(prefix="cutoff-test-")
    batch = _records(spark, [(1.0, 20454.0, "20160101"), (2.0, 20454.0, "20160301"), (3.0, 20500.0, "20160229")])
    daily._process(batch, 0, out, 14, 28, 3.0)
    assert not [c for c in kept if "cicid" in c]
    assert sorted(tuple(r) for r in daily.read_day_ledger(spark, out).collect()) == [(20454, 1, 1), (20500, 1, 0)]
    assert [r["cicid"] for r in daily.read_late_rows(spark, out).collect()] == [2.0]
