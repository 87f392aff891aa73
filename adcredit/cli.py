"""Command-line runner: compute one report over a folder of tables and save it.

    python -m adcredit campaign_performance --tables /data/marketing --out /out/campaigns
    spark-submit --py-files adcredit.zip adcredit/__main__.py linear_campaign_credit \\
        --tables hdfs:///marketing/2023-06 --out hdfs:///reports/linear --input-bytes 100000000000000

Every report job of `adcredit.plans.reports` can be named. The output path
must not exist yet: the runner never replaces or removes data it did not
write. `--show N` prints the first N rows instead of saving.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adcredit.plans import reports
from adcredit.session import build_session, sizing_conf


def report_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public (spark, tables_dir) jobs of the reports module, by name."""
    jobs = {}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            jobs[name] = fn
    return jobs


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="adcredit", description="Compute one marketing report and save it.")
    p.add_argument("job", nargs="?", help="report name; --list shows them")
    p.add_argument("--list", action="store_true", help="list the report names and exit")
    p.add_argument("--tables", help="folder holding sessions, leads, lead_updates, ya_ads and vk_ads Parquet tables")
    p.add_argument("--out", help="output path (must not exist)")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    p.add_argument("--show", type=int, default=0, help="print this many rows instead of saving")
    p.add_argument("--master", default=None, help="Spark master; spark-submit sets it otherwise")
    p.add_argument(
        "--input-bytes", type=int, default=0, help="approximate input size, to size scan and shuffle partitions"
    )
    return p.parse_args(argv)


def run(spark: SparkSession, job: str, tables: str, out: str | None, fmt: str = "parquet", show: int = 0) -> DataFrame:
    """Build the named report; save it to `out` (error if it exists) unless `show` is set."""
    jobs = report_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown report {job!r}; known: {', '.join(sorted(jobs))}")
    df = jobs[job](spark, tables)
    if show:
        df.show(show, truncate=False)
    elif out:
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(out)
    else:
        raise SystemExit("give --out or --show")
    return df


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        print("\n".join(sorted(report_jobs())))
        return 0
    if not args.job or not args.tables:
        raise SystemExit("give a report name and --tables")
    conf = sizing_conf(args.input_bytes) if args.input_bytes else {}
    spark = build_session(args.master, f"adcredit-{args.job}", conf)
    run(spark, args.job, args.tables, args.out, args.format, args.show)
    return 0
