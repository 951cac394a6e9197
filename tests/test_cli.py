"""The command-line runner finds every job and runs one end to end."""

from __future__ import annotations

from arrivals_engine.__main__ import available_jobs, main, summary


def test_every_job_is_listed_with_a_summary():
    jobs = available_jobs()
    assert "arrivals_by_airport" in jobs and "load_star_schema" in jobs
    assert all(summary(fn) for fn in jobs.values())


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["run", "arrivals_by_age_group", "--source", small_dir, "--output", out])
    rows = spark.read.parquet(out)
    assert rows.columns == ["age_group", "arrivals"]
    assert rows.agg({"arrivals": "sum"}).collect()[0][0] == spark.read.parquet(f"{small_dir}/arrivals.parquet").count()
