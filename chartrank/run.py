"""Run one job from the command line and store its result as Parquet.

    python -m chartrank.run JOB TABLES_DIR OUT_PATH

JOB is a job name such as ``rank_prediction`` or ``stream_ingest``; TABLES_DIR
holds the stored tables; OUT_PATH receives the result.  ``--list`` prints the
available jobs.  The session comes from ``SparkSession.builder`` (spark-submit
settings apply), so the same command runs locally and on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from chartrank.session import ensure_utc

PLAN_MODULES = ["models", "charts", "topic", "legacy", "responses", "exports", "published", "streams"]


def jobs() -> dict:
    """Every ``*_job(spark, tables_dir)`` in the plans, by job name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"chartrank.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartrank.run", description="Run a chartrank job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir or not args.out_path:
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"chartrank-{args.job}").getOrCreate()
    ensure_utc(spark)
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main()
