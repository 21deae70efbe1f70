"""Scheduled runs that keep the event tables up to date (:mod:`eventweave.operators.incremental`).

``tables`` is the folder or store location of the maintained tables; each run
adds what is new in ``data_dir``.  Without it the run starts new tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventweave.operators import erasure
from eventweave.operators import incremental as I
from eventweave.plans.sql_fragments import LATEST_PROFILE_CTE, TYPED_RAW_CTE
from eventweave.sources.run_tables import RunTables
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import new_run_dir


def _tables(spark, tables, options) -> RunTables:
    return RunTables(spark, tables or new_run_dir(spark, "event-tables"), dict(options or {}))


def merge_events(
    spark: SparkSession,
    data_dir: str,
    tables: str | None = None,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge newly landed raw lines into the valid and quarantine tables."""
    raw = read_table(spark, data_dir, "raw_events", options)
    return I.merge_raw_lines(_tables(spark, tables, options), raw, since, until)


MERGE_EVENTS_SQL = f"WITH {TYPED_RAW_CTE} SELECT user_id, event_type, event_ts, amount FROM clean"


def refresh_market_report(
    spark: SparkSession,
    data_dir: str,
    tables: str | None = None,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Take in new raw lines and profiles, then update events per day and market."""
    return I.refresh_market_report(
        _tables(spark, tables, options),
        read_table(spark, data_dir, "raw_events", options),
        read_table(spark, data_dir, "users", options),
        since,
        until,
    )


REFRESH_MARKET_REPORT_SQL = f"""WITH {TYPED_RAW_CTE}, {LATEST_PROFILE_CTE}
SELECT CAST(event_ts AS DATE) AS event_day, country_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount
FROM clean LEFT JOIN latest ON clean.user_id = latest.user_id GROUP BY ALL"""


def compact_market_tables(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = 128 << 20,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rewrite the small files of many runs of the market report as few large ones.

    ``data_dir`` is the location of the maintained tables.  Returns ``table_name, rows,
    files`` for the four tables that the report is made of.
    """
    done = I.compact(RunTables(spark, data_dir, dict(options or {})), file_bytes)
    return done.where("table_name <> 'user_activity'")


COMPACTED_TABLES_SQL = f"""WITH {TYPED_RAW_CTE}, {LATEST_PROFILE_CTE}
SELECT 'valid_events' AS table_name, count(*) AS rows, 1 AS files FROM clean
UNION ALL SELECT 'quarantine', count(*), 1 FROM flagged WHERE NOT is_valid
UNION ALL SELECT 'current_profiles', count(*), 1 FROM latest
UNION ALL SELECT 'market_report', count(*), 1 FROM (
  SELECT DISTINCT CAST(event_ts AS DATE), country_id FROM clean LEFT JOIN latest ON clean.user_id = latest.user_id)"""


def repair_quarantined_events(
    spark: SparkSession,
    data_dir: str,
    tables: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recover quarantined events with an oddly written user or time; return those added."""
    target = _tables(spark, tables, options)
    I.merge_raw_lines(target, read_table(spark, data_dir, "raw_events", options))
    return I.repair_quarantine(target)


_WHITE = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"
_USER_OF_U = """CASE WHEN regexp_full_match(u, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      THEN try_cast(trunc(try_cast(u AS DECIMAL(38, 9))) AS INTEGER) END"""
_DAY_TIME = "[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?"
REPAIR_QUARANTINED_EVENTS_SQL = f"""WITH {TYPED_RAW_CTE}, stripped AS (
  SELECT event_type, amount, trim(user_id_raw, {_WHITE}) AS u,
    regexp_replace(trim(event_time_raw, {_WHITE}), ' UTC$', '') AS t
  FROM flagged WHERE NOT is_valid
), parts AS (
  SELECT *, string_split_regex(split_part(t, '.', 1), '[-/ T:]') AS p FROM stripped
), reread AS (
  SELECT {_USER_OF_U} AS user_id,
    event_type,
    CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-{_DAY_TIME}|[0-9]{{4}}/[0-9]{{1,2}}/{_DAY_TIME}')
           AND CAST(p[4] AS INTEGER) < 24 AND CAST(p[5] AS INTEGER) < 60 AND CAST(p[6] AS INTEGER) < 60
         THEN try_cast(p[1] || '-' || p[2] || '-' || p[3] || ' ' || lpad(p[4], 2, '0') || ':'
                       || lpad(p[5], 2, '0') || ':' || lpad(p[6], 2, '0') AS TIMESTAMP)
         WHEN regexp_full_match(t, '[0-9]{{13}}')
         THEN make_timestamp(CAST(t AS BIGINT) // 1000 * 1000000) END AS event_ts,
    amount
  FROM parts
)
SELECT * FROM reread WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
EXCEPT SELECT user_id, event_type, event_ts, amount FROM clean"""


def erase_users(
    spark: SparkSession,
    data_dir: str,
    user_ids: DataFrame,
    tables: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write all stored tables anew without the given users; report rows removed and kept.

    ``user_ids`` has a column ``user_id``.  The new tables go to ``tables``.
    """
    stored = {n: read_table(spark, data_dir, n, options) for n in ("raw_events", "app_events", "payments", "users")}
    return erasure.erase_users(_tables(spark, tables, options), stored, user_ids)


# Expected report when all users whose id ends in 42 are erased.
USERS_ENDING_IN_42_ERASED_SQL = f"""WITH {TYPED_RAW_CTE}, erased AS (SELECT user_id FROM users WHERE user_id % 100 = 42),
lines AS (
  SELECT *, coalesce({_USER_OF_U} IN (SELECT user_id FROM erased), false) AS gone
  FROM (SELECT *, trim(user_id_raw, {_WHITE}) AS u FROM flagged)
), rows AS (
  SELECT 'raw_events' AS table_name, gone FROM lines
  UNION ALL SELECT 'valid_events', gone FROM (
    SELECT DISTINCT user_id, event_type, event_ts, amount, gone FROM lines WHERE is_valid)
  UNION ALL SELECT 'quarantine', gone FROM lines WHERE NOT is_valid
  UNION ALL SELECT 'app_events', coalesce(user_id IN (SELECT user_id FROM erased), false) FROM app_events
  UNION ALL SELECT 'payments', coalesce(user_id IN (SELECT user_id FROM erased), false) FROM payments
  UNION ALL SELECT 'users', user_id % 100 = 42 FROM users
)
SELECT table_name, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM rows GROUP BY table_name"""
