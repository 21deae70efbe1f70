"""Cleaning: typing, validity, split, deduplication and publishing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventweave.operators import cleaning as C
from eventweave.sources.sinks import read_parquet

RAW_SCHEMA = "user_id_raw string, event_type_raw string, event_time_raw string, amount_raw string"

# Made up for the test: one line per validity rule, and a sale delivered twice with other spacing and case.
DIRTY = [
    ("0042", "REFUND", "2026-03-09 04:00:00", "-19.99"),
    ("42  ", " refund", "2026-03-09 04:00:00", "-19"),
    ("forty", "purchase", "2026-03-09 05:00:00", "250"),
    ("77", "Purchase", "2026-03-09T06:00:00", None),
    ("78", None, "2026-03-09 07:00:00", "3"),
]


def ts(h):
    return dt.datetime(2026, 3, 9, h, 0, 0)


def test_type_and_flag_dirty_rows(spark):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA)
    flagged = C.type_and_flag(raw)
    assert flagged.schema.simpleString() == (
        "struct<user_id:int,event_type:string,event_ts:timestamp_ntz,amount:int,is_valid:boolean>"
    )
    assert [tuple(r) for r in flagged.collect()] == [
        (42, "refund", ts(4), -19, True),
        (42, "refund", ts(4), -19, True),
        (None, "purchase", ts(5), 250, False),
        (77, "purchase", None, 0, False),
        (78, None, ts(7), 3, False),
    ]


def test_clean_events_split_and_dedupe(spark):
    result = C.clean_events(spark.createDataFrame(DIRTY, RAW_SCHEMA))
    assert [tuple(r) for r in result.valid.collect()] == [(42, "refund", ts(4), -19)]
    assert result.valid.columns == list(C.TYPED_FIELDS)
    assert result.quarantine.count() == 3
    assert result.quarantine.columns == [*C.TYPED_FIELDS, "is_valid"]


def test_edge_rules(spark):
    # Made-up lines for the test.
    rows = [
        ("5", "", "2026-03-09 10:00:00", "x"),  # blank type is present, so valid
        ("5", "   ", "2026-03-09 10:00:00", None),  # becomes empty too, same row
        ("6", "click", "bad", "1"),
        ("6", "click", "bad", "1"),  # quarantine keeps repeats
    ]
    result = C.clean_events(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [tuple(r) for r in result.valid.collect()] == [(5, "", ts(10), 0)]
    assert result.quarantine.count() == 2


def test_all_invalid_and_empty(spark):
    bad = spark.createDataFrame([(None, None, None, None)] * 3, RAW_SCHEMA)
    result = C.clean_events(bad)
    assert result.valid.count() == 0 and result.quarantine.count() == 3
    empty = spark.createDataFrame([], RAW_SCHEMA)
    result = C.clean_events(empty)
    assert result.valid.count() == 0 and result.quarantine.count() == 0


def test_split_partitions_input(spark, sf001):
    from eventweave.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_events")
    valid, quarantine = C.split_valid(C.type_and_flag(raw))
    assert valid.count() + quarantine.count() == raw.count()


def test_cleaning_clean_data_changes_nothing(spark):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA)
    once = C.clean_events(raw).valid
    as_text = once.select(
        F.col("user_id").cast("string").alias("user_id_raw"),
        F.col("event_type").alias("event_type_raw"),
        F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss").alias("event_time_raw"),
        F.col("amount").cast("string").alias("amount_raw"),
    )
    twice = C.clean_events(as_text).valid
    assert sorted(once.collect()) == sorted(twice.collect())


def test_publish_writes_and_replaces(spark, scratch):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA)
    for _ in range(2):
        result = C.publish(raw, f"{scratch}/valid", f"{scratch}/quarantine")
    assert result.valid.count() == 1
    assert read_parquet(spark, f"{scratch}/quarantine").count() == 3
    assert not result.flagged.is_cached


def test_publish_rejects_output_that_is_input(spark, scratch):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA)
    raw.write.parquet(f"{scratch}/raw")
    landed = spark.read.parquet(f"{scratch}/raw")
    for valid, quarantine in ((f"{scratch}/raw", f"{scratch}/q"), (f"{scratch}/v", scratch)):
        try:
            C.publish(landed, valid, quarantine)
        except ValueError:
            continue
        raise AssertionError("expected the overwrite of an input to be refused")
    assert spark.read.parquet(f"{scratch}/raw").count() == len(DIRTY)
    C.publish(landed, f"{scratch}/raw2", f"{scratch}/q2")


def test_publish_rejects_an_output_that_is_the_single_input_file(spark, scratch):
    spark.createDataFrame(DIRTY, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/raw feed")
    file = next(Path(f"{scratch}/raw feed").glob("*.parquet"))
    before = file.read_bytes()
    for spelling in (str(file), f"file:{file}", f"file://{file}".replace(" ", "%20")):
        with pytest.raises(ValueError, match="overlaps an input"):
            C.publish(spark.read.parquet(str(file)), spelling, f"{scratch}/q")
    assert file.read_bytes() == before


def test_reason_counts(spark):
    result = C.clean_events(spark.createDataFrame(DIRTY, RAW_SCHEMA))
    got = {r.reason: r.cnt for r in C.quarantine_reason_counts(result.quarantine).collect()}
    assert got == {"missing_user_id": 1, "missing_event_type": 1, "bad_event_ts": 1}


def test_parse_failure_report(spark):
    report = C.parse_failure_report(spark.createDataFrame(DIRTY, RAW_SCHEMA))
    got = {r.field: (r.missing, r.unparsed, r.total) for r in report.collect()}
    assert got == {
        "user_id": (0, 1, 5),
        "event_type": (1, 0, 5),
        "event_ts": (0, 1, 5),
        "amount": (1, 0, 5),
    }
