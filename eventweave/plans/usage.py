"""How users move through the application: visits, purchase funnel, carts, retention, returns."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.functions import json_text
from eventweave.operators.dimensions import earliest_per_key, latest_profiles
from eventweave.operators.returning import learn_return_model, predict_returns
from eventweave.plans.enrichment import DEDUPE_APP_EVENTS_SQL
from eventweave.plans.sql_fragments import LATEST_PROFILE_CTE
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import new_run_dir, stored


def _timed_events(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """First copy of each event with a user and a time; types in lower case."""
    events = read_table(spark, data_dir, "app_events").select(
        "event_id", "received_at", "user_id", "event_ts", F.lower("event_type").alias("event_type"), *more
    )
    return earliest_per_key(events, ["event_id"], ["received_at"]).filter(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    )


def _slot(pause_seconds: int) -> Column:
    """Number of the time slot, as long as the pause, that an event falls in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, "event_ts") / (pause_seconds * 1_000_000))


def _numbered(slots: DataFrame, pause_seconds: int) -> DataFrame:
    """Slots with the ``session_no`` of the visit that they belong to.

    ``slots`` has ``user_id, _slot`` and the times ``_start`` and ``_end`` of a slot's
    first and last event.
    """
    w = Window.partitionBy("user_id").orderBy("_slot")
    idle = F.timestamp_diff("MICROSECOND", F.lag("_end").over(w), F.col("_start"))
    starts = F.when(idle <= pause_seconds * 1_000_000, 0).otherwise(1)
    return slots.withColumn("_starts", starts).withColumn("session_no", F.sum("_starts").over(w).cast("int"))


def user_sessions(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Split each user's events into visits wherever a pause exceeds ``pause_seconds``.

    Events are first counted per user and time slot as long as the pause: none
    within a slot can be further apart, so a slot never splits.  The window
    over a user's slots is then bounded by the time span, not by the events.
    """
    slots = (
        _timed_events(spark, data_dir)
        .groupBy("user_id", _slot(pause_seconds).alias("_slot"))
        .agg(
            F.min("event_ts").alias("_start"),
            F.max("event_ts").alias("_end"),
            F.count(F.lit(1)).alias("_events"),
            F.count_if(F.col("event_type") == "purchase").alias("_purchases"),
        )
    )
    return (
        _numbered(slots, pause_seconds)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_events").alias("events"),
            F.sum("_purchases").alias("purchases"),
        )
    )


NUMBERED_EVENTS_CTE = f"""e AS (
  SELECT * FROM ({DEDUPE_APP_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
    ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM marked
)"""
USER_SESSIONS_SQL = f"""WITH {NUMBERED_EVENTS_CTE}
SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
  count(*) AS events, count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases
FROM numbered GROUP BY ALL"""


def visit_next_steps(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Which step users take after which within a visit, and where visits begin and end.

    ``from_type`` is NULL for the start of a visit and ``to_type`` for its end.  Events
    without a type keep a visit going but are no step.  Moves are counted within time slots
    (as in :func:`user_sessions`) and then between them, by each slot's first and last step,
    so a very active user's events spread over tasks.
    """
    events = _timed_events(spark, data_dir).select("user_id", "event_ts", "event_id", "event_type")
    events = stored(events.withColumn("_slot", _slot(pause_seconds)), "steps")
    is_step = F.col("event_type").isNotNull()
    in_slot = Window.partitionBy("user_id", "_slot").orderBy("event_ts", "event_id")
    within = (
        events.filter(is_step)
        .select(F.lag("event_type").over(in_slot).alias("from_type"), F.col("event_type").alias("to_type"))
        .filter(F.col("from_type").isNotNull())
    )

    step = F.when(is_step, F.struct("event_ts", "event_id", "event_type"))
    slots = events.groupBy("user_id", "_slot").agg(
        F.min("event_ts").alias("_start"),
        F.max("event_ts").alias("_end"),
        F.min(step)["event_type"].alias("_first"),
        F.max(step)["event_type"].alias("_last"),
    )
    visit = Window.partitionBy("user_id", "session_no").orderBy("_slot")
    edges = _numbered(slots, pause_seconds).filter(F.col("_first").isNotNull()).select(
        F.lag("_last").over(visit).alias("_before"), "_first", "_last", F.lead("_first").over(visit).alias("_after")
    )
    into = F.struct(F.col("_before").alias("from_type"), F.col("_first").alias("to_type"))
    out = F.struct(F.col("_last").alias("from_type"), F.lit(None).cast("string").alias("to_type"))
    # A move between two slots is counted at the later one.
    between = edges.select(F.inline(F.when(F.col("_after").isNull(), F.array(into, out)).otherwise(F.array(into))))

    moves = within.unionByName(between).groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("moves"))
    leaving = F.sum("moves").over(Window.partitionBy("from_type"))
    return moves.withColumn("share", F.col("moves") / leaving)


VISIT_NEXT_STEPS_SQL = f"""WITH {NUMBERED_EVENTS_CTE}, steps AS (
  SELECT lower(event_type) AS step, lag(lower(event_type)) OVER w AS before, lead(event_type) OVER w AS after
  FROM numbered WHERE event_type IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id)
), moves AS (
  SELECT before AS from_type, step AS to_type FROM steps
  UNION ALL SELECT step, NULL FROM steps WHERE after IS NULL
)
SELECT from_type, to_type, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM moves GROUP BY from_type, to_type"""


def abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    at: dt.datetime = dt.datetime(2026, 3, 31),
    wait_hours: int = 24,
) -> DataFrame:
    """Users who left products in the cart and did not buy, with what the cart holds.

    A cart holds what was added after the user's latest purchase.  It counts as left once
    nothing was added for ``wait_hours`` before ``at``; later events are not looked at.
    """
    now = F.lit(at).cast("timestamp_ntz")
    events = _timed_events(spark, data_dir, "amount", "props").filter(
        (F.col("event_ts") < now) & F.col("event_type").isin("add_to_cart", "purchase")
    )
    sku = json_text("props", "sku").alias("sku")
    events = stored(events.select("user_id", "event_type", "event_ts", "amount", sku), "cart-events")
    bought = events.filter(F.col("event_type") == "purchase").groupBy("user_id").agg(F.max("event_ts").alias("_bought"))
    added = events.filter(F.col("event_type") == "add_to_cart").join(bought, "user_id", "left")
    in_cart = added.filter(F.col("_bought").isNull() | (F.col("event_ts") > F.col("_bought")))
    # Stored, so that the join may split a very active user before the rows are grouped.
    return (
        stored(in_cart.select("user_id", "event_ts", "amount", "sku"), "carts")
        .groupBy("user_id")
        .agg(
            F.max("event_ts").alias("last_added_at"),
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
            F.array_sort(F.collect_set("sku")).alias("products"),
        )
        .filter(F.col("last_added_at") <= F.lit(at - dt.timedelta(hours=wait_hours)).cast("timestamp_ntz"))
    )


ABANDONED_CARTS_SQL = f"""WITH e AS (
  SELECT *, lower(event_type) AS kind, CASE WHEN json_valid(props) AND json_type(props, '$.sku') = 'VARCHAR'
    THEN nullif(props->>'$.sku', '') END AS sku
  FROM ({DEDUPE_APP_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_ts < TIMESTAMP '2026-03-31'
), bought AS (
  SELECT user_id, max(event_ts) AS t FROM e WHERE kind = 'purchase' GROUP BY user_id
)
SELECT e.user_id, max(event_ts) AS last_added_at, count(*) AS items,
  CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
  coalesce(list_sort(list(DISTINCT sku) FILTER (WHERE sku IS NOT NULL)), []) AS products
FROM e LEFT JOIN bought ON e.user_id = bought.user_id
WHERE kind = 'add_to_cart' AND (bought.t IS NULL OR event_ts > bought.t)
GROUP BY e.user_id HAVING max(event_ts) <= TIMESTAMP '2026-03-30'"""


def purchase_funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, users who viewed, then added to the cart, then purchased.

    A user has bought after such an add to the cart exactly if the last
    purchase is no earlier than the first add that follows a view.
    """
    events = _timed_events(spark, data_dir).select("user_id", "event_type", "event_ts")
    events = stored(events.filter(F.col("event_type").isin("view", "add_to_cart", "purchase")), "funnel")
    views = events.filter(F.col("event_type") == "view").groupBy("user_id").agg(F.min("event_ts").alias("_viewed"))
    views = stored(views, "first-views")
    after = events.filter(F.col("event_type") != "view").join(views, "user_id")
    steps = after.filter(F.col("event_ts") >= F.col("_viewed")).groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "add_to_cart", F.col("event_ts"))).alias("_carted"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_ts"))).alias("_bought"),
    )
    markets = latest_profiles(read_table(spark, data_dir, "users")).select("user_id", "country_id")
    return (
        views.join(steps, "user_id", "left")
        .join(markets, "user_id", "left")
        .groupBy("country_id")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count("_carted").alias("carters"),
            F.count_if(F.col("_bought") >= F.col("_carted")).alias("buyers"),
        )
        .withColumn("cart_rate", F.col("carters") / F.col("viewers"))
        .withColumn("buy_rate", F.col("buyers") / F.col("viewers"))
    )


PURCHASE_FUNNEL_BY_COUNTRY_SQL = f"""WITH {LATEST_PROFILE_CTE}, e AS (
  SELECT user_id, event_ts, lower(event_type) AS event_type FROM ({DEDUPE_APP_EVENTS_SQL})
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), v AS (
  SELECT user_id, min(event_ts) AS t FROM e WHERE event_type = 'view' GROUP BY user_id
), c AS (
  SELECT user_id, min(event_ts) AS t FROM e JOIN v USING (user_id)
  WHERE event_type = 'add_to_cart' AND event_ts >= v.t GROUP BY user_id
), b AS (
  SELECT DISTINCT user_id FROM e JOIN c USING (user_id) WHERE event_type = 'purchase' AND event_ts >= c.t
)
SELECT country_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers,
  count(c.user_id) / count(*) AS cart_rate, count(b.user_id) / count(*) AS buy_rate
FROM v LEFT JOIN c ON v.user_id = c.user_id LEFT JOIN b ON v.user_id = b.user_id
LEFT JOIN latest ON v.user_id = latest.user_id GROUP BY country_id"""


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many have an event in each later week."""
    weeks = (
        read_table(spark, data_dir, "app_events")
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", F.trunc(F.to_date("event_ts"), "week").alias("_week"))
        .distinct()
    )
    first = F.min("_week").over(Window.partitionBy("user_id"))
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone in a cohort has an event in its first week.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", cohort).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


WEEKLY_USER_RETENTION_SQL = """WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM app_events
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(*) AS active_users,
  max(cohort_users) AS cohort_users, count(*) / max(cohort_users) AS retention
FROM w JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2"""


def predict_returning_users(
    spark: SparkSession,
    data_dir: str,
    at: dt.datetime = dt.datetime(2026, 3, 25),
    model_uri: str | None = None,
) -> DataFrame:
    """How likely each user seen before ``at`` is to come back within a week, and whether they did.

    Uses the model stored in ``model_uri``.  Without it, learns one from the events before
    ``at`` and stores that in the shared folder.
    """
    events = stored(_timed_events(spark, data_dir).select("user_id", "event_ts"), "event-times")
    if model_uri:
        model = PipelineModel.load(model_uri)
    else:
        model = learn_return_model(events, at, new_run_dir(spark, "return-model"))
    return predict_returns(events, at, model)
