"""Streaming jobs over landing folders: incremental, resumable, exactly-once."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql.types import StructType

from eventweave.operators import cleaning as C
from eventweave.sources.tables import SCHEMAS
from eventweave.streaming import alerts, jobs

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def raw_rows(i, n):
    # Made-up landing lines: repeats, late copies and invalid lines mixed in.
    at = T0 + dt.timedelta(hours=i)
    rows = []
    for k in range(n):
        rows.append((f" {k % 5} ", "CLICK" if k % 2 else "view", "2026-03-01 09:00:00", str(k % 3), at, f"f{i}"))
    rows.append(("1", "click", "bad_ts", "1", at, f"f{i}"))
    return rows


def land(spark, rows, table, uri):
    spark.createDataFrame(rows, StructType.fromDDL(SCHEMAS[table])).coalesce(1).write.mode(
        "append"
    ).parquet(uri)


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_clean_stream_dedupes_across_batches_and_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", scratch
    all_rows = []
    for i in range(3):
        rows = raw_rows(i, 12)
        all_rows += rows
        land(spark, rows, "raw_events", landing)
        run(jobs.start_clean_events(spark, landing, f"{out}/valid", f"{out}/q",
                                    f"{out}/_progress", available_now=True))
    # A restart with nothing new changes nothing.
    run(jobs.start_clean_events(spark, landing, f"{out}/valid", f"{out}/q",
                                f"{out}/_progress", available_now=True))
    raw = spark.createDataFrame(all_rows, StructType.fromDDL(SCHEMAS["raw_events"]))
    expected = C.clean_events(raw)
    assert sorted(spark.read.parquet(f"{out}/valid").collect()) == sorted(expected.valid.collect())
    assert spark.read.parquet(f"{out}/q").count() == expected.quarantine.count() == 3


def event_rows(i):
    at = T0 + dt.timedelta(hours=i)
    rows = [(100 + k, k % 3 or None, "click" if k % 2 else None, T0, 5, at, None) for k in range(6)]
    # Redelivery of an event first seen in the first batch, and a repeat within the batch.
    rows.append((100, None, None, T0, 5, at + dt.timedelta(minutes=1), None))
    rows.append((200 + i, 1, "view", T0, 1, at, "{}"))
    rows.append((200 + i, 1, "view", T0, 1, at + dt.timedelta(seconds=30), "{}"))
    return rows


def test_dedupe_stream_keeps_first_copy(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [event_rows(i) for i in range(3)]
    for rows in batches:
        land(spark, rows, "app_events", landing)
        run(jobs.start_dedupe_events(spark, landing, f"{scratch}/out", f"{scratch}/_p",
                                     available_now=True))
    got = jobs.read_deduped(spark, f"{scratch}/out")
    assert got.count() == got.select("event_id").distinct().count() == 9
    first = {r.event_id: r.received_at for r in got.collect()}
    assert first[100] == T0 and first[201] == T0 + dt.timedelta(hours=1)


def test_count_and_enrich_streams(spark, scratch):
    landing = f"{scratch}/landing"
    users = spark.createDataFrame(
        [(1, "DE", 3, T0, T0), (1, "FR", 4, T0, T0), (2, "PL", 7, T0, T0)],
        StructType.fromDDL(SCHEMAS["users"]),
    )
    all_rows = []
    for i in range(2):
        rows = event_rows(i)
        all_rows += rows
        land(spark, rows, "app_events", landing)
        run(jobs.start_type_counts(spark, landing, f"{scratch}/types", f"{scratch}/_t",
                                   available_now=True))
        run(jobs.start_country_type_counts(spark, landing, users, f"{scratch}/ct",
                                           f"{scratch}/_c", available_now=True))
        run(jobs.start_enrich_events(spark, landing, users, f"{scratch}/enriched",
                                     f"{scratch}/_e", available_now=True))
    events = spark.createDataFrame(all_rows, StructType.fromDDL(SCHEMAS["app_events"]))
    types = {r.event_type: r.cnt for r in jobs.read_type_counts(spark, f"{scratch}/types").collect()}
    assert types == {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    joined = events.join(users, "user_id", "inner")
    expected = {(r.country_id, r.event_type): r["count"]
                for r in joined.groupBy("country_id", "event_type").count().collect()}
    got = {(r.country_id, r.event_type): r.cnt for r in jobs.read_country_type_counts(spark, f"{scratch}/ct").collect()}
    assert got == expected
    assert spark.read.parquet(f"{scratch}/enriched").count() == events.join(users, "user_id", "left").count()


def test_users_can_be_replaced_while_streams_run(spark, scratch):
    landing, export = f"{scratch}/landing", f"{scratch}/users"
    schema = StructType.fromDDL(SCHEMAS["users"])
    spark.createDataFrame([(1, "DE", 3, T0, T0), (2, "PL", 7, T0, T0)], schema).write.parquet(export)
    land(spark, event_rows(0), "app_events", landing)
    users = spark.read.schema(schema).parquet(export)
    queries = [
        start(spark, landing, users, f"{scratch}/{name}", f"{scratch}/_{name}", interval="1 second")
        for name, start in (("enriched", jobs.start_enrich_events), ("counts", jobs.start_country_type_counts))
    ]
    for q in queries:
        q.processAllAvailable()
    # A made-up later export, with other markets, in place of the first one.
    spark.createDataFrame([(1, "FR", 4, T0, T0)], schema).write.mode("overwrite").parquet(export)
    land(spark, event_rows(1), "app_events", landing)
    for q in queries:
        q.processAllAvailable()
        q.stop()
    assert {r.country_id for r in spark.read.parquet(f"{scratch}/enriched").collect()} == {3, 7, None}
    assert {r.country_id for r in jobs.read_country_type_counts(spark, f"{scratch}/counts").collect()} == {3, 7}


def test_clean_stream_stopped_midway_resumes_exactly_once(spark, scratch):
    import time

    landing = f"{scratch}/landing"
    all_rows = []
    for i in range(4):
        rows = raw_rows(i, 10)
        all_rows += rows
        land(spark, rows, "raw_events", landing)
    out = f"{scratch}/out"
    queries = jobs.start_clean_events(
        spark, landing, f"{out}/valid", f"{out}/q", f"{out}/_progress",
        interval="1 second", max_files_per_trigger=1,
    )
    # Stop as soon as every query has committed its first micro-batch.
    deadline = time.time() + 120
    while time.time() < deadline and any(
        q.lastProgress is None or q.lastProgress["numInputRows"] == 0 for q in queries
    ):
        time.sleep(0.2)
    for q in queries:
        q.stop()
    partial = spark.read.parquet(f"{out}/valid").count()
    run(jobs.start_clean_events(spark, landing, f"{out}/valid", f"{out}/q",
                                f"{out}/_progress", available_now=True))
    raw = spark.createDataFrame(all_rows, StructType.fromDDL(SCHEMAS["raw_events"]))
    expected = C.clean_events(raw)
    assert sorted(spark.read.parquet(f"{out}/valid").collect()) == sorted(expected.valid.collect())
    assert spark.read.parquet(f"{out}/q").count() == expected.quarantine.count() == 4
    assert partial <= expected.valid.count()


def test_dedupe_replayed_batch_replaces_its_partial_output(spark, scratch):
    landing, out, progress = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/_p"
    land(spark, event_rows(0), "app_events", landing)
    run(jobs.start_dedupe_events(spark, landing, out, progress, available_now=True))
    # A made-up partial output for the next micro-batch, as a crash in the
    # middle of its write would leave behind.
    bogus = spark.createDataFrame(event_rows(5)[:2], StructType.fromDDL(SCHEMAS["app_events"]))
    bogus.write.parquet(f"{out}/batch=1")
    land(spark, event_rows(1), "app_events", landing)
    run(jobs.start_dedupe_events(spark, landing, out, progress, available_now=True))
    got = jobs.read_deduped(spark, out)
    assert got.count() == got.select("event_id").distinct().count() == 8
    first = {r.event_id: r.received_at for r in got.collect()}
    assert first[100] == T0 and first[101] == T0  # not the bogus later copies


def test_payment_alerts_do_not_depend_on_the_cut(spark, scratch):
    # Made-up payments: user 1 pays often, times tie, some are exactly one hour apart.
    draw = random.Random(3)
    payments = [
        (i, draw.choice([1, 1, 1, 2, 3, None]), T0 + dt.timedelta(minutes=20 * draw.randrange(30)), draw.choice([5, -5, None]))
        for i in range(60)
    ]
    payments.sort(key=lambda p: (p[2], p[0]))
    hour, expected = dt.timedelta(hours=1), []
    for at, (number, user, ts, _) in enumerate(payments):
        recent = [p for p in payments[: at + 1] if p[1] == user and ts - p[2] < hour]
        if user is not None and len(recent) >= 3:
            expected.append((number, user, ts, len(recent), sum(p[3] or 0 for p in recent)))
    assert expected
    rows = [*payments[:20], payments[19], *payments[19:41], *payments[39:], (99, 1, None, 5)]
    for cuts in ([], [20, 21, 42]):
        out = f"{scratch}/{len(cuts)}"
        for begin, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            land(spark, rows[begin:end], "payments", f"{out}/landing")
            run(alerts.start_payment_alerts(
                spark, f"{out}/landing", f"{out}/rows", f"{out}/progress", available_now=True))
        assert sorted(tuple(r) for r in alerts.read_payment_alerts(spark, f"{out}/rows").collect()) == sorted(expected)
