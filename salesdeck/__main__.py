"""Command line: run the scheduled refresh or one report.

    python -m salesdeck refresh --source /data/operational
    python -m salesdeck refresh --jdbc-url jdbc:... --jdbc-properties login.json --format delta
    python -m salesdeck report kpi_trend_monthly --source /data/operational --out /reports/trend
    python -m salesdeck list

Any orchestrator can call these (or submit them with ``spark-submit``). The
session takes its settings from the environment; ``spark.checkpoint.dir``
must name a folder shared by the cluster, where published tables and staged
copies are kept. ``--conf key=value`` adds session settings.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from pathlib import Path

from salesdeck import jobs
from salesdeck.session import build_session
from salesdeck.sources.jdbc import jdbc_sources
from salesdeck.sources.snapshots import publish


def available_reports() -> dict:
    """Every job of ``salesdeck.jobs`` taking ``(spark, source_dir)``."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesdeck", description=__doc__.splitlines()[0])
    parser.add_argument("--conf", action="append", default=[], help="session setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="stage the sources and publish the five datasets")
    origin = refresh.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="folder with one <table>.parquet per source table")
    origin.add_argument("--jdbc-url", help="operational database to read the source tables from")
    refresh.add_argument("--jdbc-properties", help="JSON file with connection properties: user, password, driver")
    refresh.add_argument("--format", default="parquet", help="format of the published datasets")
    refresh.add_argument("--option", action="append", default=[], help="write option key=value")
    report = sub.add_parser("report", help="run one report and publish it as a snapshot")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True, help="folder of the published snapshot")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    reports = available_reports()
    if args.command == "list":
        print("\n".join(sorted(reports)))
        return 0
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(conf=conf)
    if args.command == "refresh":
        source = args.source
        if args.jdbc_url:
            properties = json.loads(Path(args.jdbc_properties).read_text()) if args.jdbc_properties else None
            source = jdbc_sources(spark, args.jdbc_url, properties)
        options = dict(item.split("=", 1) for item in args.option)
        for row in jobs.refresh_all(spark, source, args.format, options).collect():
            print(f"{row.tabla}\t{row.filas}\t{row.terminado}")
        return 0
    if args.name not in reports:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    done = publish(reports[args.name](spark, args.source), args.out, name=args.name)
    print(f"{done.tabla}\t{done.filas}\t{done.terminado}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
