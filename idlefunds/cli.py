"""Command line for the scheduled jobs.

    python -m idlefunds.cli report  --tables DIR | --table NAME [--day 2022-05-29] [--total-type bigint] [--on-zero null]
    python -m idlefunds.cli publish --source SNAPSHOT --target REPORT_TABLE [--dates D1,D2]
    python -m idlefunds.cli load    --source FILES --target TABLE --quarantine QUARANTINE
    python -m idlefunds.cli ingest  --source LEDGER_FEED --target LEDGER_TABLE --quarantine QUARANTINE

Run it with ``spark-submit`` on a cluster (the session comes from the
submitting environment) or with plain ``python`` for a local session.
``--input-gib N`` (before the command) sizes scan splits and shuffle
partitions for about N GiB of input; ``--task-slots`` overrides the core
count taken from the session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from idlefunds.plans.ledger_jobs import ingest_ledger
from idlefunds.plans.publish import load_snapshot_files, publish_report
from idlefunds.plans.report import inactivity_report
from idlefunds.session import apply_partition_sizing
from idlefunds.sources import schemas
from idlefunds.sources.tables import conform, read_parquet, read_snapshot


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="idlefunds")
    parser.add_argument("--input-gib", type=float, default=None, help="approximate input size, to size partitions")
    parser.add_argument("--task-slots", type=int, default=None, help="cores to plan for (default: the session's)")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="print the inactivity report for one day")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of wallet tables")
    source.add_argument("--table", help="name of a snapshot table in the session's catalog")
    report.add_argument("--day", default="2022-05-29")
    report.add_argument("--total-type", default="int", choices=("int", "bigint"))
    report.add_argument("--on-zero", default="error", choices=("error", "null"))
    publish = sub.add_parser("publish", help="write the per-date report table")
    publish.add_argument("--source", required=True)
    publish.add_argument("--target", required=True)
    publish.add_argument("--dates", default=None, help="comma-separated ISO dates; default every date")
    load = sub.add_parser("load", help="load delivered snapshot files into the date-partitioned table")
    load.add_argument("--source", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--quarantine", required=True)
    ingest = sub.add_parser("ingest", help="reduce the raw ledger feed to its current version table")
    ingest.add_argument("--source", required=True)
    ingest.add_argument("--target", required=True)
    ingest.add_argument("--quarantine", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"idlefunds-{args.command}").getOrCreate()
    if args.input_gib is not None:
        apply_partition_sizing(spark, int(args.input_gib * 1024**3), args.task_slots)
    if args.command == "report":
        snapshot = conform(spark.table(args.table), schemas.SNAPSHOT, args.table) if args.table else read_snapshot(spark, args.tables)
        inactivity_report(snapshot, args.day, total_type=args.total_type, on_zero=args.on_zero).show(truncate=False)
    elif args.command == "publish":
        dates = args.dates.split(",") if args.dates else None
        publish_report(spark, args.source, args.target, dates=dates)
    elif args.command == "load":
        load_snapshot_files(spark, args.source, args.target, args.quarantine)
    elif args.command == "ingest":
        ingest_ledger(read_parquet(spark, args.source, schemas.LEDGER), args.target, args.quarantine)


if __name__ == "__main__":
    main()
