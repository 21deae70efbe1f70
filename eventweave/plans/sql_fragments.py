"""SQL building blocks shared by the expected-result queries.

Written for an engine with ``regexp_full_match``, ``try_cast`` and
``trim(text, chars)``.  Its ``lower`` uses simple case mapping, so the one
full mapping that occurs in event types, U+0130 (capital I with dot) to
``i`` plus U+0307, is spelled out before lowering.
"""

# Lenient integer: trimmed text matching the decimal pattern, truncated.
DECIMAL_REGEX = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
TIMESTAMP_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def int_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_REGEX}') THEN "
        f"try_cast(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def type_sql(col: str) -> str:
    return f"lower(replace(trim({col}, ' '), chr(304), 'i' || chr(775)))"


def ts_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{TIMESTAMP_REGEX}') "
        f"THEN try_cast({col} AS TIMESTAMP) END"
    )


# One typed row per raw line, with the raw and landing columns kept.
TYPED_RAW_CTE = f"""typed AS (
  SELECT *, {int_sql('user_id_raw')} AS user_id, {type_sql('event_type_raw')} AS event_type,
         {ts_sql('event_time_raw')} AS event_ts, {int_sql('amount_raw')} AS amount_parsed
  FROM raw_events
), flagged AS (
  SELECT *, coalesce(amount_parsed, 0) AS amount,
         (user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL) AS is_valid
  FROM typed
), clean AS (
  SELECT DISTINCT user_id, event_type, event_ts, amount FROM flagged WHERE is_valid
)"""

# Current profile per user: latest update, then larger market id, larger
# market code, later sign-up; NULL smallest.
LATEST_PROFILE_CTE = """latest AS (
  SELECT user_id, country, country_id, signup_ts, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
      country_id DESC NULLS LAST, country DESC NULLS LAST, signup_ts DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1
)"""
