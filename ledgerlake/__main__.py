"""Command line: run a refresh, a drop merge or any report over a feed folder.

    python -m ledgerlake refresh /data/feeds
    python -m ledgerlake refresh --quarantine /data/feeds
    python -m ledgerlake run salesperson_yoy /data/feeds --out /data/reports/salesperson_yoy
    python -m ledgerlake run top_products /data/feeds --set k=25
    python -m ledgerlake run load_csv_exports /data/exports
    python -m ledgerlake list

Under spark-submit the cluster's master and settings apply; ``--master``
is for runs on one machine.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from ledgerlake.plans import jobs
from ledgerlake.session import build_session

_HELPERS = {"gold_from_feeds", "report_gold", "read_drop_lines"}


def job_names() -> list[str]:
    """Every job of (spark, feed_dir) in :mod:`ledgerlake.plans.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:1] == ["spark"] and params[1] in ("feed_dir", "export_dir"):
            names.append(name)
    return sorted(names)


def job_arguments(job, settings: list[str]) -> dict[str, object]:
    """Values for a job's own parameters from texts such as ``k=25``, typed like their defaults."""
    known = {p.name: p.default for p in inspect.signature(job).parameters.values() if p.default is not p.empty}
    found = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name}; it has: {', '.join(known) or 'none'}")
        default = known[name]
        if isinstance(default, dt.date):
            found[name] = dt.date.fromisoformat(text)
        elif isinstance(default, tuple):
            found[name] = tuple(int(x) for x in text.split(","))
        else:
            found[name] = type(default)(text)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master for a run on one machine, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land, check and publish the warehouse")
    refresh.add_argument("feed_dir")
    refresh.add_argument("--quarantine", action="store_true",
                         help="publish accepted rows and set rejected rows aside")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("feed_dir", help="folder of feeds, or of CSV exports for load_csv_exports")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job, such as as_of=2025-06-30 or years=2023,2024")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    if args.command == "run":
        job = getattr(jobs, args.job)
        arguments = job_arguments(job, args.set)
    spark = build_session("ledgerlake", master=args.master)
    if args.command == "refresh":
        job = jobs.warehouse_refresh_quarantine if args.quarantine else jobs.warehouse_refresh
        result = job(spark, args.feed_dir)
        result.show(100, truncate=False)
        return 0
    result = job(spark, args.feed_dir, **arguments)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
