"""Per-user ordered jobs: sequences, running totals, ranks, firsts, timelines.

Orders are made total with tie-breakers (time, then id, then arrival), so
row numbers and running totals are reproducible; only exact repeat rows
can swap, and they are indistinguishable.  Running values and full dense
ranks go through :mod:`eventweave.operators.prefix`, which splits a very
active user over several tasks; top-ranked filters rely on Spark's
per-task group limit before the shuffle; firsts are aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.operators.aggregates import top_per_group
from eventweave.operators.dimensions import earliest_per_key
from eventweave.operators.prefix import dense_rank_desc, ordered_running
from eventweave.sources.tables import read_table

PAYMENT_COLUMNS = ["payment_id", "user_id", "ts", "amount"]


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def _payments(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def payment_metrics(payments: DataFrame) -> DataFrame:
    """Running amount and row number by (ts, payment_id); dense rank by amount."""
    running = ordered_running(
        payments, ["user_id"], ["ts", "payment_id"], "amount", "running_amount"
    )
    return dense_rank_desc(running, ["user_id"], "amount", "dense_rank_by_amount").select(
        *PAYMENT_COLUMNS, "running_amount", "row_number", "dense_rank_by_amount"
    )


def payment_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its user's running total, sequence and amount rank."""
    return payment_metrics(_payments(spark, data_dir))


_PAYMENT_METRICS_SELECT = """SELECT payment_id, user_id, ts, amount,
  CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount,
  CAST(row_number() OVER w AS INTEGER) AS row_number,
  CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST) AS INTEGER) AS dense_rank_by_amount
FROM {source} WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, payment_id ASC)"""

PAYMENT_WINDOW_METRICS_SQL = _PAYMENT_METRICS_SELECT.format(source="payments")


def top_payment_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's largest payment or payments; all-NULL groups keep every row."""
    return top_per_group(
        _payments(spark, data_dir),
        by=["user_id"],
        order_by=[F.col("amount").desc_nulls_last()],
        n=1,
        rank_name="dense_rank_by_amount",
    )


TOP_PAYMENT_PER_USER_SQL = """SELECT payment_id, user_id, ts, amount, 1 AS dense_rank_by_amount
FROM payments p WHERE amount = (SELECT max(amount) FROM payments m WHERE m.user_id IS NOT DISTINCT FROM p.user_id)
   OR (SELECT max(amount) FROM payments m WHERE m.user_id IS NOT DISTINCT FROM p.user_id) IS NULL"""


def payment_windows_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment metrics after exact repeat rows are removed."""
    return payment_metrics(_payments(spark, data_dir).dropDuplicates())


PAYMENT_WINDOWS_DEDUPED_SQL = _PAYMENT_METRICS_SELECT.format(
    source="(SELECT DISTINCT * FROM payments)"
)


EVENT_ORDER = ["event_ts", "event_id", "received_at"]


def user_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events numbered in time order."""
    events = _events(spark, data_dir).select(
        "event_id", "user_id", "event_type", "event_ts", "received_at"
    )
    return ordered_running(
        events, by=["user_id"], order_by=EVENT_ORDER, value=None, number_name="seq"
    )


USER_EVENT_SEQUENCE_SQL = """SELECT event_id, user_id, event_type, event_ts, received_at,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_ts ASC NULLS FIRST, event_id, received_at) AS INTEGER) AS seq
FROM app_events"""


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known user's earliest event (time, then id, then arrival)."""
    events = (
        _events(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", "event_id", "event_type", "event_ts", "received_at")
    )
    first = earliest_per_key(events, ["user_id"], EVENT_ORDER)
    return first.select("user_id", "event_id", "event_type", "event_ts")


FIRST_EVENT_PER_USER_SQL = """SELECT user_id, event_id, event_type, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, received_at) AS rn
  FROM app_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL) WHERE rn = 1"""


def user_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each user's purchase amounts in time order."""
    purchases = (
        _events(spark, data_dir)
        .filter((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
        .select("event_id", "user_id", "event_ts", "amount", "received_at")
    )
    out = ordered_running(
        purchases,
        by=["user_id"],
        order_by=EVENT_ORDER,
        value="amount",
        running_name="running_amount",
        number_name=None,
    )
    return out.select("event_id", "user_id", "event_ts", "amount", "running_amount")


USER_RUNNING_SPEND_SQL = """SELECT event_id, user_id, event_ts, amount,
  CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY event_ts ASC NULLS FIRST, event_id, received_at
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM app_events WHERE event_type = 'purchase' AND user_id IS NOT NULL"""


def top_three_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events within the top three distinct amounts, ties kept."""
    events = (
        _events(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
        .select("event_id", "user_id", "event_type", "amount")
    )
    return top_per_group(
        events, by=["user_id"], order_by=[F.col("amount").desc()], n=3, rank_name="amount_rank"
    )


TOP_THREE_EVENTS_PER_USER_SQL = """SELECT * FROM (
  SELECT event_id, user_id, event_type, amount,
    CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY amount DESC) AS INTEGER) AS amount_rank
  FROM app_events WHERE user_id IS NOT NULL AND amount IS NOT NULL) WHERE amount_rank <= 3"""


def user_timeline_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events sorted by user, time, id and arrival, NULL first.

    A global sort range-partitions on the whole key, so a very active
    user's events are spread over several ranges rather than one task.
    """
    return (
        _events(spark, data_dir)
        .select("user_id", "event_ts", "event_id", "event_type", "received_at")
        .orderBy("user_id", "event_ts", "event_id", "received_at")
    )


USER_TIMELINE_SORTED_SQL = """SELECT user_id, event_ts, event_id, event_type, received_at FROM app_events
ORDER BY user_id NULLS FIRST, event_ts NULLS FIRST, event_id NULLS FIRST, received_at NULLS FIRST"""
