"""Jobs joining events and payments to the user and market dimensions.

Counts over joined rows count the facts per user first and join the
counts (:func:`eventweave.operators.aggregates.count_through_join`), so the
join carries one row per user and type rather than one per event.

``users`` grows with the data, so its joins are left to the planner's
size-based choice (broadcast while small, shuffle beyond, with adaptive
skew splitting for the very active account).  ``countries`` is a fixed
50-row table and is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.operators.aggregates import (
    count_by,
    count_through_join,
    top_k,
    top_per_group,
)
from eventweave.operators.dimensions import PROFILE_ORDER, earliest_per_key, latest_per_key, latest_profiles
from eventweave.operators.joins import enrich, keys_without_facts, orphans
from eventweave.operators.prefix import last_known
from eventweave.plans.counts import grouped_total_and_top
from eventweave.plans.sql_fragments import LATEST_PROFILE_CTE
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import stored

EVENT_COLUMNS = "event_id, user_id, event_type, event_ts, amount, received_at, props"


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def _users(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "users")


def enrich_events_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user's attributes; unmatched events kept once."""
    return enrich(_events(spark, data_dir), _users(spark, data_dir), "user_id", "left")


ENRICH_EVENTS_USERS_SQL = """SELECT e.user_id, e.event_id, e.event_type, e.event_ts, e.amount,
  e.received_at, e.props, u.country, u.country_id, u.signup_ts, u.updated_at
FROM app_events e LEFT JOIN users u ON e.user_id = u.user_id"""


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose user is missing from the dimension (NULL users included)."""
    return orphans(_events(spark, data_dir), _users(spark, data_dir), "user_id")


ORPHAN_EVENTS_SQL = f"""SELECT {EVENT_COLUMNS} FROM app_events e
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)"""


def country_events_filter(
    spark: SparkSession, data_dir: str, code: str | None = None
) -> DataFrame:
    """Enriched events of users whose market code equals ``code`` exactly.

    Without ``code``, the market with id 0 is used, looked up in
    ``countries`` by a scalar subquery.
    """
    if code is None:
        wanted = (
            read_table(spark, data_dir, "countries")
            .filter(F.col("country_id") == 0)
            .select("country_code")
            .scalar()
        )
    else:
        wanted = F.lit(code)
    return enrich_events_users(spark, data_dir).filter(F.col("country") == wanted)


COUNTRY_EVENTS_FILTER_SQL = f"""SELECT * FROM ({ENRICH_EVENTS_USERS_SQL})
WHERE country = (SELECT country_code FROM countries WHERE country_id = 0)"""


def _country_type_counts(spark, data_dir) -> DataFrame:
    users = _users(spark, data_dir).select("user_id", "country_id")
    return count_through_join(
        _events(spark, data_dir),
        ["event_type"],
        [(users, "user_id", "inner", False)],
        ["country_id", "event_type"],
    )


def country_type_order() -> list:
    """Largest count first, then market id and type ascending, NULL first."""
    return [
        F.col("cnt").desc(),
        F.col("country_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
    ]


def country_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined events per (market id, type); computed once for total and top five."""
    _, _, grouped = grouped_total_and_top(
        _country_type_counts(spark, data_dir), country_type_order(), 5, keep_grouped=True
    )
    return grouped


COUNTRY_TYPE_COUNTS_SQL = """SELECT u.country_id, e.event_type, count(*) AS cnt
FROM app_events e JOIN users u ON e.user_id = u.user_id GROUP BY ALL"""


def country_type_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest (market id, type) groups of joined events."""
    return top_k(_country_type_counts(spark, data_dir), country_type_order(), 5)


COUNTRY_TYPE_TOP5_SQL = f"""{COUNTRY_TYPE_COUNTS_SQL}
ORDER BY cnt DESC, country_id ASC NULLS FIRST, event_type ASC NULLS FIRST LIMIT 5"""


def top_type_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market id, the event type or types with the most joined events."""
    return top_per_group(
        _country_type_counts(spark, data_dir),
        by=["country_id"],
        order_by=[F.col("cnt").desc()],
        n=1,
    )


TOP_TYPE_PER_COUNTRY_SQL = f"""WITH c AS ({COUNTRY_TYPE_COUNTS_SQL})
SELECT * FROM c WHERE cnt = (SELECT max(cnt) FROM c m WHERE m.country_id IS NOT DISTINCT FROM c.country_id)"""


def events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events counted per market name and type through users and markets."""
    users = _users(spark, data_dir).select("user_id", "country_id")
    countries = read_table(spark, data_dir, "countries").select("country_id", "country_name")
    return count_through_join(
        _events(spark, data_dir),
        ["event_type"],
        [(users, "user_id", "inner", False), (countries, "country_id", "inner", True)],
        ["country_name", "event_type"],
    )


EVENTS_BY_COUNTRY_SQL = """SELECT c.country_name, e.event_type, count(*) AS cnt
FROM app_events e JOIN users u ON e.user_id = u.user_id
JOIN countries c ON u.country_id = c.country_id GROUP BY ALL"""


def users_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the dimension with no event at all."""
    return keys_without_facts(_users(spark, data_dir), _events(spark, data_dir), "user_id")


USERS_WITHOUT_EVENTS_SQL = """SELECT DISTINCT user_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM app_events e WHERE e.user_id = u.user_id)"""


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per user."""
    return latest_profiles(_users(spark, data_dir))


LATEST_USER_PROFILE_SQL = f"WITH {LATEST_PROFILE_CTE} SELECT * FROM latest"


def enrich_events_latest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, with market fields from its user's current profile."""
    profiles = latest_profiles(_users(spark, data_dir)).select(
        "user_id", "country", "country_id"
    )
    profiles = stored(profiles, "latest-profiles")
    events = _events(spark, data_dir).select(
        "event_id", "user_id", "event_type", "event_ts", "amount"
    )
    return enrich(events, profiles, "user_id", "left").select(
        "event_id", "user_id", "event_type", "event_ts", "amount", "country", "country_id"
    )


ENRICH_EVENTS_LATEST_USER_SQL = f"""WITH {LATEST_PROFILE_CTE}
SELECT e.event_id, e.user_id, e.event_type, e.event_ts, e.amount, l.country, l.country_id
FROM app_events e LEFT JOIN latest l ON e.user_id = l.user_id"""


def orphan_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user id that the dimension lacks."""
    known = _events(spark, data_dir).filter(F.col("user_id").isNotNull())
    return orphans(count_by(known, ["user_id"]), _users(spark, data_dir), "user_id")


ORPHAN_USER_COUNTS_SQL = f"""SELECT user_id, count(*) AS cnt FROM ({ORPHAN_EVENTS_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id"""


def payment_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per market id of the payer's current profile."""
    profiles = latest_profiles(_users(spark, data_dir)).select("user_id", "country_id")
    payments = read_table(spark, data_dir, "payments")
    return count_through_join(
        payments, [], [(profiles, "user_id", "left", False)], ["country_id"]
    )


PAYMENT_COUNTS_BY_COUNTRY_SQL = f"""WITH {LATEST_PROFILE_CTE}
SELECT l.country_id, count(*) AS cnt FROM payments p
LEFT JOIN latest l ON p.user_id = l.user_id GROUP BY ALL"""


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per market id of their current profile."""
    return count_by(latest_profiles(_users(spark, data_dir)), ["country_id"], name="users")


USERS_PER_COUNTRY_SQL = f"""WITH {LATEST_PROFILE_CTE}
SELECT country_id, count(*) AS users FROM latest GROUP BY ALL"""


def dedupe_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id: the copy received first."""
    events = _events(spark, data_dir)
    return earliest_per_key(events, ["event_id"], ["received_at"])


DEDUPE_APP_EVENTS_SQL = f"""SELECT {EVENT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events
) WHERE rn = 1"""


def daily_active_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event day and market id of their current profile.

    Events with a user and a time count.  Each (day, user) pair is found
    first (a partially aggregated distinct, so a very active user is one row
    per day), then joined to the current profiles and counted per day and
    market; users absent from the dimension form the NULL market.
    """
    active = (
        _events(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select(F.to_date("event_ts").alias("event_day"), "user_id")
        .distinct()
    )
    profiles = latest_profiles(_users(spark, data_dir)).select("user_id", "country_id")
    return count_by(
        enrich(active, profiles, "user_id", "left"), ["event_day", "country_id"], name="users"
    )


DAILY_ACTIVE_USERS_BY_COUNTRY_SQL = f"""WITH {LATEST_PROFILE_CTE}
SELECT CAST(e.event_ts AS DATE) AS event_day, l.country_id, count(DISTINCT e.user_id) AS users
FROM app_events e LEFT JOIN latest l ON e.user_id = l.user_id
WHERE e.user_id IS NOT NULL AND e.event_ts IS NOT NULL GROUP BY ALL"""


def user_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's periods in a market, with the events and purchases of that time.

    A later profile with the same market continues a period.  Events before a user's first
    profile count for the first period.  Periods and events form one history per user, in
    which every event takes the latest period before it; it is cut by position, so a very
    active user doesn't fill one task.
    """
    versions = latest_per_key(
        read_table(spark, data_dir, "users"), ["user_id", "updated_at"], PROFILE_ORDER[1:]
    )
    w = Window.partitionBy("user_id").orderBy("updated_at")
    moved = (F.row_number().over(w) == 1) | ~F.col("country_id").eqNullSafe(F.lag("country_id").over(w))
    periods = versions.withColumn("_moved", moved).filter("_moved").select(
        "user_id",
        # The first period also takes what was before it.
        F.when(F.row_number().over(w) > 1, F.col("updated_at")).alias("ts"),
        F.lit(0).alias("kind"),
        F.col("updated_at").alias("started"),
        F.lead("updated_at").over(w).alias("valid_to"),
        "country_id",
        F.lit(None).cast("bigint").alias("purchase_amount"),
    )
    events = read_table(spark, data_dir, "app_events").select(
        "event_id", "received_at", "user_id", "event_ts", "event_type", "amount"
    )
    events = earliest_per_key(events, ["event_id"], ["received_at"]).dropna(subset=["user_id", "event_ts"])
    events = events.select(
        "user_id",
        F.col("event_ts").alias("ts"),
        F.lit(1).alias("kind"),
        F.when(F.lower("event_type") == "purchase", F.col("amount")).alias("purchase_amount"),
    )
    history = periods.unionByName(events, allowMissingColumns=True)
    return (
        last_known(history, ["user_id"], ["ts", "kind"], "started", "valid_from")
        .filter(F.col("valid_from").isNotNull())
        .groupBy("user_id", "valid_from")
        .agg(
            F.max("country_id").alias("country_id"),
            F.max("valid_to").alias("valid_to"),
            F.count_if(F.col("kind") == 1).alias("events"),
            F.coalesce(F.sum("purchase_amount"), F.lit(0)).alias("purchase_amount"),
        )
        .select("user_id", "country_id", "valid_from", "valid_to", "events", "purchase_amount")
    )


USER_MARKET_HISTORY_SQL = f"""WITH versions AS (
  SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY
    country_id DESC NULLS LAST, country DESC NULLS LAST, signup_ts DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(country_id) OVER w IS DISTINCT FROM country_id AS moved
  FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
), periods AS (
  SELECT user_id, country_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
    row_number() OVER w = 1 AS is_first
  FROM marked WHERE moved WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
)
SELECT p.user_id, p.country_id, valid_from, valid_to, count(e.event_id) AS events,
  CAST(coalesce(sum(e.amount) FILTER (WHERE lower(e.event_type) = 'purchase'), 0) AS BIGINT) AS purchase_amount
FROM periods p LEFT JOIN ({DEDUPE_APP_EVENTS_SQL}) e ON e.user_id = p.user_id
  AND (e.event_ts >= valid_from OR is_first AND e.event_ts IS NOT NULL) AND (valid_to IS NULL OR e.event_ts < valid_to)
GROUP BY ALL"""
