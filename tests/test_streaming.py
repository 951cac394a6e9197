"""Streaming jobs: files land in two waves with a stop between them; the
final results must equal batch SQL over all rows (nothing lost, nothing
counted twice)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arrivals_engine.plans import model, records
from arrivals_engine.sources import read_arrivals
from arrivals_engine.streaming import (
    await_caught_up,
    ingest_new_files,
    read_day_ledger,
    read_ingested,
    read_late_rows,
    stream_daily_cutoff,
)
from tests.conftest import assert_same_rows, duck_for


def _land(spark, source_dir, landing, months):
    raw = read_arrivals(spark, source_dir)
    month = F.substring("dtadfile", 1, 6)
    for m in months:
        raw.where(month == m).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{m}")


@pytest.fixture(scope="module")
def split_months(spark, small_dir):
    raw = read_arrivals(spark, small_dir)
    months = sorted(r[0] for r in raw.select(F.substring("dtadfile", 1, 6)).distinct().collect())
    assert raw.where(~F.col("dtadfile").rlike("^[0-9]{8}")).count() == 0
    half = len(months) // 2
    return months[:half], months[half:]


def _land_in_two_waves(spark, small_dir, split_months, start_job):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    first, second = split_months
    _land(spark, small_dir, landing, first)
    await_caught_up(start_job(landing, work))
    _land(spark, small_dir, landing, second)
    await_caught_up(start_job(landing, work))
    # A third run with nothing new changes nothing.
    await_caught_up(start_job(landing, work))
    return work


def test_ingest_survives_restart(spark, small_dir, split_months):
    work = _land_in_two_waves(
        spark, small_dir, split_months, lambda landing, w: ingest_new_files(spark, landing, f"{w}/t", f"{w}/c")
    )
    want = duck_for(small_dir).execute(model.IMMIGRATION_FACT_SQL).fetchall()
    assert_same_rows(read_ingested(spark, f"{work}/t"), want)


def test_ingest_writes_each_day_of_a_batch_once(spark, small_dir, tmp_path):
    read_arrivals(spark, small_dir).repartition(8).write.parquet(f"{tmp_path}/landing")
    await_caught_up(ingest_new_files(spark, f"{tmp_path}/landing", f"{tmp_path}/t", f"{tmp_path}/c", max_files_per_trigger=None))
    files = [f.parent for f in (tmp_path / "t").rglob("part-*.parquet")]
    assert len(files) == len(set(files))


def test_daily_cutoff_counts_and_side_output(spark, small_dir, split_months):
    work = _land_in_two_waves(
        spark, small_dir, split_months, lambda landing, w: stream_daily_cutoff(spark, landing, f"{w}/o", f"{w}/c")
    )
    want = duck_for(small_dir).execute(records.LATE_RECORD_CUTOFF_SQL).fetchall()
    assert_same_rows(read_day_ledger(spark, f"{work}/o"), want)
    late_total = sum(r[2] for r in want)
    assert read_late_rows(spark, f"{work}/o").count() == late_total


def test_nightly_refresh_takes_new_files_only(spark, small_dir, split_months):
    from arrivals_engine.plans.nightly import nightly_refresh
    from arrivals_engine.sources import read_airport_codes, read_city_demographics

    work = tempfile.mkdtemp(prefix="nightly-test-")
    landing = f"{work}/landing"
    first, second = split_months
    airports, cities = read_airport_codes(spark, small_dir), read_city_demographics(spark, small_dir)

    def run():
        return {r.table_name: (r.rows, r.checks_failed) for r in nightly_refresh(spark, landing, airports, cities, f"{work}/n").collect()}

    _land(spark, small_dir, landing, first)
    early = run()
    _land(spark, small_dir, landing, second)
    full = run()
    again = run()
    raw = read_arrivals(spark, small_dir)
    landed_first = raw.where(F.substring("dtadfile", 1, 6).isin(first)).count()
    assert early["immigration"][0] == landed_first
    assert full["immigration"][0] == raw.count()
    assert again == full
    assert set(full) == {"immigration", "calendar", "airport", "city"}
