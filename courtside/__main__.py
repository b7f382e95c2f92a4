"""Run one job from the command line and store its result.

    python -m courtside JOB LANDING_FOLDER OUTPUT [--format parquet|csv|json]

The session comes from the environment (``spark-submit`` settings or the defaults); the
result is written to OUTPUT, which must not exist.  ``python -m courtside --list`` prints
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from courtside import jobs


def available_jobs() -> dict:
    """Every job of ``courtside.jobs``: public functions taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the landing tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder or not args.output:
        parser.error("give a job from --list, the landing folder and an output path")
    spark = SparkSession.builder.appName(f"courtside {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    writer = result.write.mode("error")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
