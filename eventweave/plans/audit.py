"""Checks of the stored tables against each other, as a gate before a scheduled run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.operators import cleaning as C
from eventweave.plans.sql_fragments import TYPED_RAW_CTE
from eventweave.sources.tables import read_table


class AuditFailed(RuntimeError):
    """Some rule was broken more often than allowed."""


def _share(rows: DataFrame, name: str, broken: Column, rows_each: str | None = None) -> DataFrame:
    """One row that says how many ``rows`` were checked and how many are ``broken``."""
    weight = F.col(rows_each) if rows_each else F.lit(1)
    return rows.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(broken, weight)), F.lit(0)).cast("bigint").alias("broken"),
    )


def _unknown_users(facts: DataFrame, users: DataFrame, name: str) -> DataFrame:
    """Facts whose user the dimension lacks; counted per user before the join."""
    per_user = facts.dropna(subset=["user_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    known = users.select("user_id", F.lit(True).alias("known")).distinct()
    return _share(per_user.join(known, "user_id", "left"), name, F.col("known").isNull(), "rows")


def audit_tables(spark: SparkSession, data_dir: str, allowed: float = 0.02) -> DataFrame:
    """How often each rule between the tables is broken, and whether that is within ``allowed``.

    * ``event_user``, ``payment_user``: the user has a profile.
    * ``profile_market``: a profile's market id is a known market.
    * ``market_code``: a profile's market code, as entered, is that of its market id.
    * ``event_time``: an event isn't received before it happens.
    * ``event_copies``: copies of an event differ only in when they were received.
    * ``raw_line``: a raw line is readable.

    Repeated rows count each time.  :func:`require_passed` turns the report into a gate.
    """
    events = read_table(spark, data_dir, "app_events")
    users = read_table(spark, data_dir, "users")
    markets = read_table(spark, data_dir, "countries").select("country_id", "country_code")
    profiles = users.dropna(subset=["country_id"]).join(F.broadcast(markets), "country_id", "left")
    entered = profiles.filter(F.col("country").isNotNull() & F.col("country_code").isNotNull())
    content = F.struct(*[c for c in events.columns if c not in ("event_id", "received_at")])
    copies = events.groupBy("event_id").agg(F.min(content).alias("least"), F.max(content).alias("most"))
    raw = C.type_and_flag(read_table(spark, data_dir, "raw_events"))
    checks = [
        _unknown_users(events, users, "event_user"),
        _unknown_users(read_table(spark, data_dir, "payments"), users, "payment_user"),
        _share(profiles, "profile_market", F.col("country_code").isNull()),
        _share(entered, "market_code", F.upper(F.trim("country")) != F.col("country_code")),
        _share(events.dropna(subset=["event_ts"]), "event_time", F.col("received_at") < F.col("event_ts")),
        _share(copies, "event_copies", ~F.col("least").eqNullSafe(F.col("most"))),
        _share(raw, "raw_line", ~F.col(C.FLAG)),
    ]
    within = F.col("broken") <= F.lit(allowed) * F.col("checked")
    return reduce(DataFrame.unionByName, checks).withColumn("passed", within)


def require_passed(report: DataFrame) -> None:
    """Raise :class:`AuditFailed` with the names of the failed checks, if there are any."""
    failed = [
        f"{row.check_name} ({row.broken} of {row.checked})" for row in report.filter(~F.col("passed")).collect()
    ]
    if failed:
        raise AuditFailed(f"broken more often than allowed: {', '.join(sorted(failed))}")


_NO_PROFILE = "user_id NOT IN (SELECT user_id FROM users)"
_COPIES = "SELECT DISTINCT event_id, user_id, event_type, event_ts, amount, props FROM app_events"
# By check: what breaks it, and the rows that it looks at.
_CHECKS_SQL = {
    "event_user": (_NO_PROFILE, "app_events WHERE user_id IS NOT NULL"),
    "payment_user": (_NO_PROFILE, "payments WHERE user_id IS NOT NULL"),
    "profile_market": ("country_id NOT IN (SELECT country_id FROM countries)", "users WHERE country_id IS NOT NULL"),
    "market_code": (
        "upper(trim(country, ' ')) <> country_code",
        "users JOIN countries USING (country_id) WHERE country IS NOT NULL",
    ),
    "event_time": ("received_at < event_ts", "app_events WHERE event_ts IS NOT NULL"),
    "event_copies": ("n > 1", f"(SELECT count(*) AS n FROM ({_COPIES}) GROUP BY event_id)"),
    "raw_line": ("NOT is_valid", "flagged"),
}
AUDIT_TABLES_SQL = f"WITH {TYPED_RAW_CTE}, checks AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, {broken} AS is_broken FROM {rows}"
    for name, (broken, rows) in _CHECKS_SQL.items()
) + """)
SELECT check_name, count(*) AS checked, count(*) FILTER (WHERE is_broken) AS broken,
  count(*) FILTER (WHERE is_broken) <= 0.02 * count(*) AS passed
FROM checks GROUP BY check_name"""
