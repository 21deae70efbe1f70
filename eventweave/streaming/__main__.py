"""Run a stream job from the command line.

    python -m eventweave.streaming type_counts s3a://bucket/landing s3a://bucket/type_counts

Results go to ``<out>/rows`` (cleaning: ``<out>/valid`` and ``<out>/quarantine``)
and progress to ``<out>/progress``, so a stopped job resumes when run again.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventweave.sources.tables import read_table
from eventweave.streaming import alerts, jobs

WITH_USERS = {
    "country_type_counts": jobs.start_country_type_counts,
    "enrich_events": jobs.start_enrich_events,
}
PLAIN = {
    "type_counts": jobs.start_type_counts,
    "dedupe_events": jobs.start_dedupe_events,
    "payment_alerts": alerts.start_payment_alerts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventweave.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*WITH_USERS, *PLAIN, "clean_events"]))
    parser.add_argument("landing", help="folder where files land")
    parser.add_argument("out", help="folder for results and progress")
    parser.add_argument("--tables", help="folder holding users.parquet, for jobs that join users")
    parser.add_argument("--once", action="store_true", help="take what has landed, then stop")
    args = parser.parse_args(argv)
    if args.job in WITH_USERS and not args.tables:
        parser.error(f"{args.job} needs --tables")

    spark = SparkSession.builder.appName(f"eventweave-{args.job}").getOrCreate()
    rows, progress = f"{args.out}/rows", f"{args.out}/progress"
    if args.job == "clean_events":
        valid, quarantine = f"{args.out}/valid", f"{args.out}/quarantine"
        started = jobs.start_clean_events(
            spark, args.landing, valid, quarantine, progress, available_now=args.once
        )
    elif args.job in WITH_USERS:
        users = read_table(spark, args.tables, "users")
        start = WITH_USERS[args.job]
        started = [start(spark, args.landing, users, rows, progress, available_now=args.once)]
    else:
        start = PLAIN[args.job]
        started = [start(spark, args.landing, rows, progress, available_now=args.once)]
    for query in started:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
