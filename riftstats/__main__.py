"""Run one job from the command line.

    python -m riftstats plans.staging.player_stats_refresh /data/landing --out /data/reports/players
    spark-submit --py-files riftstats.zip riftstats/__main__.py plans.reports.champion_presence /data/landing

The job is named by its module path under ``riftstats`` and function name;
it receives the session and the folder of landed tables.  Without ``--out``
the first rows are shown; with it the full result is written as Parquet to
that path, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riftstats", description="Run one riftstats job.")
    parser.add_argument("job", help="module path and function, e.g. plans.reports.champion_presence")
    parser.add_argument("folder", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"riftstats.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"riftstats {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
