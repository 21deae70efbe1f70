r"""Run a named job from the command line.

    python -m eventweave --list
    python -m eventweave events_by_country s3a://bucket/tables --out s3a://bucket/reports/ebc

    python -m eventweave refresh_market_report s3a://bucket/tables \
        --tables s3a://bucket/maintained --since 2026-03-16

    python -m eventweave audit_tables s3a://bucket/tables --out s3a://bucket/audit --gate

With ``--gate`` the command ends with an error if the report holds a check that did
not pass, after writing it.  Without ``--out`` the first rows are printed.  The job runs in the session
that ``spark-submit`` or the environment configures; jobs that write or
checkpoint need ``spark.checkpoint.dir`` set to shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from eventweave.plans import audit, cleaning, counts, enrichment, layout, maintenance, revenue, timelines, usage

MODULES = (audit, cleaning, counts, enrichment, layout, maintenance, revenue, timelines, usage)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--tables", help="location of the maintained tables")
    parser.add_argument("--users", help="Parquet table whose user_id column names the users to erase")
    parser.add_argument("--since", type=dt.datetime.fromisoformat, help="take rows new since this time")
    parser.add_argument("--until", type=dt.datetime.fromisoformat, help="take rows before this time")
    parser.add_argument("--option", action="append", metavar="NAME=VALUE", help="store setting")
    parser.add_argument("--gate", action="store_true", help="fail if a check of audit_tables did not pass")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    given = {
        "tables": args.tables,
        "since": args.since,
        "until": args.until,
        "user_ids": args.users,
        "options": dict(o.split("=", 1) for o in args.option or []),
    }
    given = {name: value for name, value in given.items() if value}
    if args.gate and args.job != "audit_tables":
        parser.error("only audit_tables takes --gate")
    unknown = set(given) - set(inspect.signature(registry[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.job == "erase_users" and not args.users:
        parser.error("erase_users needs --users")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventweave-{args.job}").getOrCreate()
    if args.users:
        given["user_ids"] = spark.read.parquet(args.users)
    result = registry[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.gate:
        audit.require_passed(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
