"""Command-line runner: ``python -m arrivals_engine`` or ``spark-submit``.

    python -m arrivals_engine list
    zip -r arrivals_engine.zip arrivals_engine
    spark-submit --py-files arrivals_engine.zip arrivals_engine/__main__.py \\
        run arrivals_by_airport \\
        --source s3a://bucket/deliveries/2017-12 --output s3a://bucket/reports/by_airport

Every job is a ``run_<name>(spark, source_dir)`` function of a module in
``arrivals_engine.plans``; the runner finds them by that name, runs one over a
folder of delivered tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from arrivals_engine import plans


def available_jobs() -> dict[str, Callable]:
    """Job name to ``run_`` function, over all modules of the plans package."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module.__name__:
                jobs[attr[len("run_"):]] = fn
    return dict(sorted(jobs.items()))


def summary(fn: Callable) -> str:
    """First line of the job's docstring, or of the function it wraps."""
    doc = inspect.getdoc(fn)
    if not doc:
        module = importlib.import_module(fn.__module__)
        inner = getattr(module, fn.__name__[len("run_"):], None)
        doc = inspect.getdoc(inner) if callable(inner) else None
    return (doc or "").split("\n")[0]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arrivals_engine", description="Run border-arrival jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}\t{summary(fn)}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"arrivals_engine {args.job}").getOrCreate()
    jobs[args.job](spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
