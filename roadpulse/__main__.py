"""Run one job from the command line and write its result.

    python -m roadpulse daily_report_legacy_spans /data/traffic /out/report --format csv
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt roadpulse/__main__.py tier_profile /data/traffic /out/tp
    python -m roadpulse --list

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, adaptive execution) are taken
from the submit command or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadpulse import jobs


def available_jobs() -> dict:
    """Public job functions of ``roadpulse.jobs``: name -> function of (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and fn.__doc__:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="roadpulse", description="Run a roadpulse job over a folder of tables.")
    parser.add_argument("job", nargs="?", choices=sorted(found))
    parser.add_argument("data_dir", nargs="?", help="folder holding speed_feed, legacy_feed and segment_map")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(found):
            print(f"{name}: {found[name].__doc__.strip().splitlines()[0]}")
        return 0
    if not (args.data_dir and args.output):
        parser.error("job, data_dir and output are required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadpulse-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
