"""Command line: run one job over a warehouse root and show or save its result.

    python -m storylens daily_stats_all_dates /data/warehouse --show 20
    python -m storylens top_domains /data/warehouse --output /data/reports/top_domains
    python -m storylens daily_run /data/warehouse --keep /data/live --run-date 2025-02-01
    python -m storylens purge_deleted_items /data/warehouse --keep /data/live
    python -m storylens gate_summary /data/warehouse --enforce
    python -m storylens --list

With ``--keep`` the daily run works on the tables in that folder and leaves its result there.  It prints
the checks of each stage and the rows loaded, and ends with status 1 when it was stopped.  The purge likewise
removes deleted items from the tables in that folder.  With ``--enforce`` the summary of the checks and the
history of runs end with an error that names the failed checks.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from storylens import jobs, session
from storylens.operators import quality
from storylens.plans import daily, purge
from storylens.plans.warehouse import Warehouse
from storylens.tables import read_table


def available() -> dict:
    """Every ``(spark, root)`` job of :mod:`storylens.jobs`."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def run_day(spark, root: str, base: str, run_date: dt.date | None, as_of: dt.datetime | None) -> int:
    """Run one date on the tables under ``base`` and report it; 1 when a gate or step stopped it."""
    result = daily.run_in_place(spark, root, base, run_date, as_of)
    if result.reports:
        daily.run_summary(spark, result).show(truncate=False)
    if result.load:
        print(f"stories: {result.load.rows_before} before, {result.load.inserted} inserted, "
              f"{result.load.skipped} skipped, {result.load.rows_after} after")
    if result.completed:
        return 0
    failed = ", ".join(quality.failed_checks(result.reports)) or "no failed check"
    print(f"run of {result.run_date} stopped at {result.stopped_at}: {failed}", file=sys.stderr)
    return 1


def purge_kept(spark, root: str, base: str) -> int:
    """Remove items that the source marks as deleted from the tables under ``base``."""
    items = read_table(session.configure(spark), root, "item_store")
    rewritten = purge.purge_deleted(spark, Warehouse.under(base, mirror=True), items, f"{base}/purge",
                                    f"{base}/set_aside")
    for name, dates in rewritten.items():
        print(f"{name}: {dates} dates rewritten")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="warehouse root holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead")
    parser.add_argument("--master", help="Spark master, e.g. local[*] (default: spark-submit's)")
    parser.add_argument("--keep", help="daily_run, purge_deleted_items: folder of the tables to update")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="with --keep: the date to run")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat,
                        help="with --keep: the time that ages are measured from")
    parser.add_argument("--enforce", action="store_true", help="gate_summary, daily_run_history: fail when a check failed")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    if args.keep and args.job not in ("daily_run", "purge_deleted_items"):
        parser.error("--keep goes with daily_run and purge_deleted_items only")
    if args.enforce and args.job not in ("gate_summary", "daily_run_history"):
        parser.error("--enforce goes with gate_summary and daily_run_history only")
    spark = session.build_session(master=args.master)
    if args.keep and args.job == "purge_deleted_items":
        return purge_kept(spark, args.root, args.keep)
    if args.keep:
        return run_day(spark, args.root, args.keep, args.run_date, args.as_of)
    options = {"enforce": True} if args.enforce else {}
    result = registry[args.job](spark, args.root, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
