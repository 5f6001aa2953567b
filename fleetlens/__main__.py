"""Command line: ``python -m fleetlens <job> <table_folder> [--rows N] [--output PATH]``.

Runs one job from ``fleetlens.jobs`` on a table folder and shows its rows, or writes them as
Parquet to ``--output``. ``python -m fleetlens --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each fleet table")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name from --list and a table folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
