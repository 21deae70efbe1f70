"""Alerts on users who pay unusually often within a short time.

Payments arrive in order of time.  Each micro-batch is judged together with the
payments shortly before it, which are read from the job's own log of payments, so the
alerts don't depend on how the stream is cut.  Under ``output_uri``:

* ``payments/day=<day>/batch=<id>`` holds every payment taken in, once.  A micro-batch
  reads the days that its windows reach back to; older ones can be removed at any time.
* ``alerts/batch=<id>`` holds the alerts that a micro-batch raised.

A micro-batch that is tried again replaces its own rows and reads none of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave.operators.layout import reused
from eventweave.sources.tables import SCHEMAS
from eventweave.streaming.jobs import BATCH_COLUMN, read_landing, start_writer, write_batch

PAYMENT = SCHEMAS["payments"]
ALERT = "payment_id bigint, user_id bigint, ts timestamp_ntz, payments_in_window bigint, amount_in_window bigint"


def _read(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Rows written by micro-batches so far; none before the first one."""
    try:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(uri)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")


def with_recent(payments: DataFrame, seconds: int) -> DataFrame:
    """Each payment with number and sum of its user's payments less than ``seconds`` before, itself included.

    Payments at the same time count in order of their ids.  A payment's window lies in
    its own time slot of that length and the one before, so rows are grouped by user and
    slot, each also joining the next slot; a very active user spreads over many groups.
    """
    length = seconds * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = payments.withColumn("_at", F.timestamp_diff("MICROSECOND", epoch, "ts"))
    own = F.floor(F.col("_at") / length)
    slotted = timed.withColumn("_own", own).withColumn("_slot", F.explode(F.array("_own", F.col("_own") + 1)))
    recent = Window.partitionBy("user_id", "_slot").orderBy("_at").rangeBetween(1 - length, 0)
    # That range also holds later ids of the same time.
    later = (
        Window.partitionBy("user_id", "_slot", "_at")
        .orderBy("payment_id")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    amount, none = F.coalesce("amount", F.lit(0)), F.lit(0)
    count = F.count(F.lit(1)).over(recent) - F.count(F.lit(1)).over(later)
    total = F.sum(amount).over(recent) - F.coalesce(F.sum(amount).over(later), none)
    return (
        slotted.withColumn("payments_in_window", count)
        .withColumn("amount_in_window", total)
        .filter(F.col("_slot") == F.col("_own"))
        .drop("_at", "_own", "_slot")
    )


def start_payment_alerts(
    spark: SparkSession,
    landing_uri: str,
    output_uri: str,
    checkpoint_uri: str,
    least: int = 3,
    seconds: int = 3600,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert on each payment that is its user's ``least``-th or later within ``seconds``.

    Repeated payments count once, also when a copy arrives in a later micro-batch.
    Refunds count as payments; payments without a user or time are left out.
    :func:`read_payment_alerts` reads the alerts.
    """
    log = f"{output_uri}/payments"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with reused(batch.dropna(subset=["user_id", "ts"]).dropDuplicates(["payment_id"])) as arrived:
            first = arrived.agg(F.min("ts")).first()[0]
            if first is None:
                return
            since = first - dt.timedelta(seconds=seconds)
            earlier = _read(session, log, f"{PAYMENT}, day date").filter(
                (F.col("day") >= F.lit(since.date()))
                & (F.col("ts") > F.lit(since).cast("timestamp_ntz"))
                & (F.col(BATCH_COLUMN) < batch_id)
            )
            new = arrived.join(earlier.select("payment_id"), "payment_id", "left_anti").select(*arrived.columns)
            before = earlier.join(arrived.select("user_id"), "user_id", "left_semi").select(*arrived.columns)
            both = new.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
            judged = with_recent(both, seconds).filter(F.col("_new") & (F.col("payments_in_window") >= least))
            write_batch(judged.drop("_new", "amount"), f"{output_uri}/alerts", batch_id)
            write_batch(new.withColumn("day", F.to_date("ts")), log, batch_id, ["day"])

    payments = read_landing(spark, landing_uri, "payments", max_files_per_trigger)
    writer = payments.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(write)
    return start_writer(writer, available_now, interval)


def read_payment_alerts(spark: SparkSession, output_uri: str) -> DataFrame:
    """All alerts raised so far, one per payment."""
    return _read(spark, f"{output_uri}/alerts", ALERT).drop(BATCH_COLUMN)


PAYMENT_ALERTS_SQL = """WITH p AS (
  SELECT DISTINCT * FROM payments WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT a.payment_id, a.user_id, a.ts, count(*) AS payments_in_window,
  CAST(coalesce(sum(b.amount), 0) AS BIGINT) AS amount_in_window
FROM p a JOIN p b ON a.user_id = b.user_id AND b.ts > a.ts - INTERVAL 1 HOUR
  AND (b.ts < a.ts OR b.ts = a.ts AND b.payment_id <= a.payment_id)
GROUP BY ALL HAVING count(*) >= 3"""
