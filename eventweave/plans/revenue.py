"""Payments by market, by campaign and by customer segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions import json_text
from eventweave.operators.dimensions import earliest_per_key, latest_profiles
from eventweave.operators.prefix import last_known, ordered_running
from eventweave.plans.enrichment import DEDUPE_APP_EVENTS_SQL
from eventweave.plans.sql_fragments import LATEST_PROFILE_CTE
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import stored


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment once."""
    return read_table(spark, data_dir, "payments").dropDuplicates(["payment_id"])


def payment_refund_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds against all payments per market and day, by count and by amount."""
    amount = F.col("amount")
    sums = ("payments", "refunds", "paid_amount", "refunded_amount")
    per_user = (
        _payments(spark, data_dir)
        .groupBy("user_id", F.to_date("ts").alias("payment_day"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(amount < 0).alias("refunds"),
            F.sum(F.when(amount > 0, amount).otherwise(0)).alias("paid_amount"),
            F.sum(F.when(amount < 0, -amount).otherwise(0)).alias("refunded_amount"),
        )
    )
    markets = latest_profiles(read_table(spark, data_dir, "users")).select("user_id", "country_id")
    return (
        per_user.join(markets, "user_id", "left")
        .groupBy("country_id", "payment_day")
        .agg(*[F.sum(c).alias(c) for c in sums])
        .withColumn("refund_rate", F.col("refunds") / F.col("payments"))
        .withColumn("refund_amount_rate", F.try_divide("refunded_amount", "paid_amount"))
    )


PAYMENT_REFUND_RATE_BY_COUNTRY_SQL = f"""WITH {LATEST_PROFILE_CTE}
SELECT country_id, CAST(ts AS DATE) AS payment_day, count(*) AS payments,
  count(*) FILTER (WHERE amount < 0) AS refunds,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS paid_amount,
  CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS refunded_amount,
  count(*) FILTER (WHERE amount < 0) / count(*) AS refund_rate,
  coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) / sum(amount) FILTER (WHERE amount > 0) AS refund_amount_rate
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN latest ON p.user_id = latest.user_id
GROUP BY ALL"""


def campaign_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each payment to the campaign its payer last came through before paying.

    Touches and payments form one history per user; each payment takes the
    latest campaign before it.  A touch at the time of a payment comes first.
    """
    events = read_table(spark, data_dir, "app_events").select(
        "event_id", "received_at", "user_id", "event_ts", "props"
    )
    touches = earliest_per_key(events, ["event_id"], ["received_at"]).select(
        "user_id", F.col("event_ts").alias("ts"), F.lit(0).alias("kind"), F.col("event_id").alias("id"),
        json_text("props", "ref").alias("touch"), F.lit(None).cast("bigint").alias("amount"),
    )
    touches = touches.filter(
        F.col("touch").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    payments = _payments(spark, data_dir).select(
        "user_id", "ts", F.lit(1).alias("kind"), F.col("payment_id").alias("id"),
        F.lit(None).cast("string").alias("touch"), "amount",
    )
    history = last_known(
        touches.unionByName(payments), ["user_id"], ["ts", "kind", "id"], "touch", "campaign"
    )
    return (
        history.filter(F.col("kind") == 1)
        .groupBy("campaign", "user_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
        .groupBy("campaign")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("user_id").alias("payers"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        )
    )


CAMPAIGN_PAYMENT_ATTRIBUTION_SQL = f"""WITH touches AS (
  SELECT user_id, event_ts, event_id, props->>'$.ref' AS campaign
  FROM (SELECT * FROM ({DEDUPE_APP_EVENTS_SQL}) WHERE json_valid(props))
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND json_type(props) = 'OBJECT'
    AND json_type(props, '$.ref') = 'VARCHAR' AND props->>'$.ref' <> ''
), latest_touch AS (
  SELECT user_id, event_ts, max_by(campaign, event_id) AS campaign FROM touches GROUP BY ALL
)
SELECT t.campaign, count(*) AS payments, count(DISTINCT p.user_id) AS payers,
  CAST(coalesce(sum(p.amount), 0) AS BIGINT) AS amount
FROM (SELECT DISTINCT * FROM payments) p
ASOF LEFT JOIN latest_touch t ON p.user_id = t.user_id AND p.ts >= t.event_ts GROUP BY t.campaign"""


def fifth(rows: DataFrame, value: str) -> Column:
    """1 to 5 by the share of ``rows`` with a smaller ``value``.

    Rows are counted per value and summed over the values in order.  Only the
    four smallest values that reach 2, 3, 4 and 5 go back to the rows.
    """
    per_value = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    summed = ordered_running(per_value, [], [value], "_rows", "_up_to", None)
    smaller = F.col("_up_to") - F.col("_rows")
    total = rows.agg(F.count(F.lit(1))).scalar()
    steps = [F.min(F.when(smaller * 5 >= total * k, F.col(value))) for k in range(1, 5)]
    reached = summed.agg(F.array(*steps)).scalar()
    score = F.lit(1)
    for step in range(4):
        score = score + F.when(F.col(value) >= reached[step], 1).otherwise(0)
    return score


def payer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying user from 1 to 5 on how recently, how often and how much they paid."""
    paid = F.col("amount") > 0
    payers = (
        _payments(spark, data_dir)
        .dropna(subset=["user_id", "ts", "amount"])
        .groupBy("user_id")
        .agg(
            F.max(F.when(paid, F.col("ts"))).alias("last_paid_at"),
            F.count_if(paid).alias("payments"),
            F.sum("amount").alias("net_amount"),
        )
        .filter(F.col("payments") > 0)
    )
    payers = stored(payers, "payers")
    return payers.select(
        "*",
        fifth(payers, "last_paid_at").alias("recency_score"),
        fifth(payers, "payments").alias("frequency_score"),
        fifth(payers, "net_amount").alias("amount_score"),
    )


def _fifth_sql(value: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"


PAYER_RFM_SCORES_SQL = f"""WITH payers AS (
  SELECT user_id, max(ts) FILTER (WHERE amount > 0) AS last_paid_at,
    count(*) FILTER (WHERE amount > 0) AS payments, CAST(sum(amount) AS BIGINT) AS net_amount
  FROM (SELECT DISTINCT * FROM payments)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
  GROUP BY user_id HAVING count(*) FILTER (WHERE amount > 0) > 0
)
SELECT *, {_fifth_sql("last_paid_at")} AS recency_score, {_fifth_sql("payments")} AS frequency_score,
  {_fifth_sql("net_amount")} AS amount_score FROM payers"""
