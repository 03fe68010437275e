"""Command line: run the cleaning jobs or any report and write the result as parquet.

    python -m trialworks list
    python -m trialworks report top_non_pharma_sponsors --tables /landing --out /reports
    spark-submit <path of this file> clean --tables /landing --out /clean

The Spark session comes from the submitting environment (master, memory and the shared
``spark.checkpoint.dir`` are the cluster's settings).
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from trialworks.plans import (
    approximate,
    archives,
    file_audit,
    jobs,
    names,
    penalties,
    penalty_reports,
    quality_reports,
    registry_history,
    trial_reports,
    trials,
)
from trialworks.sources import archives as archive_sources
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table

_REPORT_MODULES = [
    trials,
    penalties,
    trial_reports,
    penalty_reports,
    quality_reports,
    file_audit,
    registry_history,
    approximate,
    names,
    archives,
    archive_sources,
]


def _report_functions() -> dict[str, object]:
    found = {}
    for module in _REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trialworks")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="write the clean tables and quarantines")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--out", required=True)
    report = sub.add_parser("report", help="run one report and write it as parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    reports = _report_functions()
    if args.command == "list":
        for name in sorted(reports):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"trialworks-{args.command}").getOrCreate()
    if args.command == "clean":
        jobs.run_trial_cleaning(spark, read_table(spark, args.tables, TRIAL_LINES), args.out)
        jobs.run_penalty_cleaning(spark, read_table(spark, args.tables, PENALTY_LINES), args.out)
        return 0
    if args.name not in reports:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    reports[args.name](spark, args.tables).write.mode("overwrite").parquet(os.path.join(args.out, args.name))
    return 0


if __name__ == "__main__":
    sys.exit(main())
