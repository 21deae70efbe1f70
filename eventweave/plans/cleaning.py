"""Jobs over the raw landing feed: typing, validation, quarantine, publish.

All jobs type the feed with the same expressions
(:mod:`eventweave.operators.cleaning`), so a line's typed values, validity
and quarantine reason agree across reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.operators import cleaning as C
from eventweave.operators.aggregates import count_by, count_through_join, top_per_group
from eventweave.operators.joins import orphans
from eventweave.operators.prefix import ordered_running
from eventweave.plans.sql_fragments import TYPED_RAW_CTE
from eventweave.sources.object_store import ObjectStore
from eventweave.sources.sinks import write_parquet_bounded
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import new_run_dir, shared_dir

CLEAN_COLUMNS = ", ".join(C.TYPED_FIELDS)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line typed: user_id, event_type, event_ts, amount."""
    return C.normalize(_raw(spark, data_dir))


NORMALIZE_EVENTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT user_id, event_type, event_ts, amount_parsed AS amount FROM typed"""


def typed_flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with amount defaulted to 0 and the ``is_valid`` flag."""
    return C.type_and_flag(_raw(spark, data_dir))


TYPED_FLAGGED_EVENTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS}, is_valid FROM flagged"""


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed lines before deduplication, without the flag."""
    valid, _ = C.split_valid(C.type_and_flag(_raw(spark, data_dir)))
    return valid


VALID_ROWS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS} FROM flagged WHERE is_valid"""


def _publish(spark, data_dir, valid_uri, quarantine_uri, options=None):
    if valid_uri is None or quarantine_uri is None:
        run = new_run_dir(spark, "clean_events")
        valid_uri = valid_uri or f"{run}/valid"
        quarantine_uri = quarantine_uri or f"{run}/quarantine"
    return C.publish(_raw(spark, data_dir), valid_uri, quarantine_uri, options=options)


def clean_events_publish(
    spark: SparkSession,
    data_dir: str,
    valid_uri: str | None = None,
    quarantine_uri: str | None = None,
) -> DataFrame:
    """Clean the feed and publish valid and quarantine Parquet datasets.

    Returns the deduplicated valid rows as read back from ``valid_uri``.
    """
    return _publish(spark, data_dir, valid_uri, quarantine_uri).valid


CLEAN_EVENTS_PUBLISH_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS} FROM clean"""


def clean_events_quarantine(
    spark: SparkSession,
    data_dir: str,
    valid_uri: str | None = None,
    quarantine_uri: str | None = None,
) -> DataFrame:
    """The quarantine written by the cleaning run, read back."""
    return _publish(spark, data_dir, valid_uri, quarantine_uri).quarantine


CLEAN_EVENTS_QUARANTINE_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS}, is_valid FROM flagged WHERE NOT is_valid"""


def quarantine_with_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines with their raw text and landing columns kept."""
    flagged = C.type_and_flag(
        _raw(spark, data_dir), keep=(*C.RAW_FIELDS, *C.LANDING_FIELDS)
    )
    return flagged.filter(~F.col(C.FLAG)).drop(C.FLAG)


QUARANTINE_WITH_RAW_TEXT_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT user_id_raw, event_type_raw, event_time_raw, amount_raw, ingested_at, source_file,
       {CLEAN_COLUMNS}
FROM flagged WHERE NOT is_valid"""


def raw_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: lines missing it and lines whose text does not parse."""
    return C.parse_failure_report(_raw(spark, data_dir))


RAW_PARSE_FAILURES_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT 'user_id' AS field, count(*) FILTER (WHERE user_id_raw IS NULL) AS missing,
       count(*) FILTER (WHERE user_id_raw IS NOT NULL AND user_id IS NULL) AS unparsed,
       count(*) AS total FROM typed
UNION ALL
SELECT 'event_type', count(*) FILTER (WHERE event_type_raw IS NULL),
       count(*) FILTER (WHERE event_type_raw IS NOT NULL AND event_type IS NULL), count(*) FROM typed
UNION ALL
SELECT 'event_ts', count(*) FILTER (WHERE event_time_raw IS NULL),
       count(*) FILTER (WHERE event_time_raw IS NOT NULL AND event_ts IS NULL), count(*) FROM typed
UNION ALL
SELECT 'amount', count(*) FILTER (WHERE amount_raw IS NULL),
       count(*) FILTER (WHERE amount_raw IS NOT NULL AND amount_parsed IS NULL), count(*) FROM typed"""


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines counted by the first validity rule they break."""
    _, quarantine = C.split_valid(C.type_and_flag(_raw(spark, data_dir)))
    return C.quarantine_reason_counts(quarantine)


QUARANTINE_REASON_COUNTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT CASE WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN event_type IS NULL THEN 'missing_event_type'
            ELSE 'bad_event_ts' END AS reason, count(*) AS cnt
FROM flagged WHERE NOT is_valid GROUP BY 1"""


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines delivered and lines quarantined."""
    flagged = C.type_and_flag(_raw(spark, data_dir), keep=("source_file",))
    return C.quarantine_by_file(flagged)


QUARANTINE_BY_FILE_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE NOT is_valid) AS quarantined
FROM flagged GROUP BY source_file"""


def default_store(spark: SparkSession) -> ObjectStore:
    """A file-backed stand-in store under the shared folder."""
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        raise ValueError("pass an ObjectStore; the shared folder is not a local file path")
    path = base.split(":", 1)[1] if base.startswith("file:") else base
    return ObjectStore(endpoint="file://" + "/" + path.lstrip("/"), bucket="eventweave-store")


def clean_events_to_object_store(
    spark: SparkSession,
    data_dir: str,
    store: ObjectStore | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """The cleaning run with both outputs under ``<bucket>/<prefix>``.

    ``valid`` and ``quarantine`` go under the prefix, each replacing what
    was there; the valid rows are returned as read back from the store.
    """
    store = store or default_store(spark)
    prefix = prefix or new_run_dir(spark, "clean").rsplit("/", 1)[1]
    return _publish(
        spark,
        data_dir,
        store.uri(prefix, "valid"),
        store.uri(prefix, "quarantine"),
        options=store.options(),
    ).valid


CLEAN_EVENTS_TO_OBJECT_STORE_SQL = CLEAN_EVENTS_PUBLISH_SQL


def clean_events_layout_write(
    spark: SparkSession, data_dir: str, files: int = 16, uri: str | None = None
) -> DataFrame:
    """Publish the clean valid rows in at most ``files`` files, one user per file.

    Rows are deduplicated over all tasks first; only the write itself is
    bound to ``files`` tasks.
    """
    uri = uri or new_run_dir(spark, "clean_layout")
    write_parquet_bounded(_clean(spark, data_dir), uri, files, ["user_id"])
    return spark.read.parquet(uri)


CLEAN_EVENTS_LAYOUT_WRITE_SQL = CLEAN_EVENTS_PUBLISH_SQL


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_events(_raw(spark, data_dir)).valid


def clean_user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated events counted per user and type."""
    return count_by(_clean(spark, data_dir), ["user_id", "event_type"])


CLEAN_USER_TYPE_COUNTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT user_id, event_type, count(*) AS cnt FROM clean GROUP BY ALL"""


def _users_by_numeric_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users").withColumnRenamed("user_id", "_uid")


def clean_country_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events joined to users by numeric id, counted per market and type."""
    users = _users_by_numeric_id(spark, data_dir).select("_uid", "country_id")
    clean = _clean(spark, data_dir).withColumn("_uid", F.col("user_id").cast("bigint"))
    return count_through_join(
        clean, ["event_type"], [(users, "_uid", "inner", False)], ["country_id", "event_type"]
    )


CLEAN_COUNTRY_TYPE_COUNTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT u.country_id, c.event_type, count(*) AS cnt
FROM clean c JOIN users u ON CAST(c.user_id AS BIGINT) = u.user_id GROUP BY ALL"""


def clean_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose user id is absent from the user dimension."""
    users = read_table(spark, data_dir, "users").select(
        F.col("user_id").alias("_uid")
    )
    clean = _clean(spark, data_dir).withColumn("_uid", F.col("user_id").cast("bigint"))
    return orphans(clean, users, "_uid").drop("_uid")


CLEAN_ORPHAN_EVENTS_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS} FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = CAST(c.user_id AS BIGINT))"""


def clean_user_running_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, in time order: row number and running amount (bigint)."""
    clean = _clean(spark, data_dir).withColumn("_amount", F.col("amount").cast("bigint"))
    out = ordered_running(
        clean,
        by=["user_id"],
        order_by=["event_ts", "event_type", "amount"],
        value="_amount",
        running_name="running_amount",
        number_name="row_number",
    )
    return out.select(*C.TYPED_FIELDS, "row_number", "running_amount")


CLEAN_USER_RUNNING_AMOUNT_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS},
  CAST(row_number() OVER w AS INTEGER) AS row_number,
  CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_type, amount)"""


def clean_top_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clean events with the user's largest amount, ties kept."""
    return top_per_group(
        _clean(spark, data_dir),
        by=["user_id"],
        order_by=[F.col("amount").desc()],
        n=1,
        rank_name="dense_rank_by_amount",
    )


CLEAN_TOP_EVENT_PER_USER_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT {CLEAN_COLUMNS}, 1 AS dense_rank_by_amount FROM clean c
WHERE amount = (SELECT max(amount) FROM clean m WHERE m.user_id = c.user_id)"""


def late_lines_by_day(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """How late lines land, per event day, for tuning stream watermarks.

    Over raw lines whose event time parses: per calendar day of the event
    time, the number of lines, how many landed more than
    ``late_after_seconds`` after their event time, and the largest delay
    in seconds.  One scan and one partially aggregated group-by.
    """
    typed = C.normalize(_raw(spark, data_dir), keep=("ingested_at",)).filter(
        F.col("event_ts").isNotNull()
    )
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingested_at"))
    return (
        typed.withColumn("_delay_us", delay_us)
        .groupBy(F.to_date("event_ts").alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay_us") > late_after_seconds * 1_000_000).alias("late_lines"),
            (F.max("_delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )


LATE_LINES_BY_DAY_SQL = f"""WITH {TYPED_RAW_CTE}
SELECT CAST(event_ts AS DATE) AS event_day, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 3600000000) AS late_lines,
  max(epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000.0 AS max_delay_seconds
FROM typed WHERE event_ts IS NOT NULL GROUP BY 1"""


def redelivered_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: valid lines, and those another file also delivered.

    A valid line is shared when its typed row (user, type, time, amount)
    also comes from a different landing file, as happens when a collector
    redelivers events.  Lines are first counted per typed row and file, a
    window over each typed row counts its files, and the counts are summed
    per file; every shuffle carries aggregated rows keyed by event time, so
    a very active user is spread over all tasks.
    """
    typed = C.type_and_flag(_raw(spark, data_dir), keep=("source_file",))
    valid = typed.filter(F.col(C.FLAG))
    per_file = valid.groupBy(*C.TYPED_FIELDS, "source_file").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    files = F.count(F.lit(1)).over(Window.partitionBy(*C.TYPED_FIELDS))
    return (
        per_file.withColumn("_files", files)
        .groupBy("source_file")
        .agg(
            F.sum("_lines").alias("valid_lines"),
            F.sum(F.when(F.col("_files") > 1, F.col("_lines")).otherwise(0)).alias(
                "shared_lines"
            ),
        )
    )


REDELIVERED_LINES_BY_FILE_SQL = f"""WITH {TYPED_RAW_CTE}, per_file AS (
  SELECT {CLEAN_COLUMNS}, source_file, count(*) AS n FROM flagged WHERE is_valid GROUP BY ALL
), spread AS (
  SELECT *, count(*) OVER (PARTITION BY {CLEAN_COLUMNS}) AS files FROM per_file
)
SELECT source_file, sum(n) AS valid_lines,
  sum(CASE WHEN files > 1 THEN n ELSE 0 END) AS shared_lines
FROM spread GROUP BY source_file"""


SAMPLE_ORDER = (
    "ingested_at",
    "source_file",
    "user_id_raw",
    "event_type_raw",
    "event_time_raw",
    "amount_raw",
)


def quarantine_samples_by_reason(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Up to ``k`` quarantined raw lines per first-broken rule, earliest landed first.

    For inspecting new kinds of bad input: each sample keeps the raw text,
    the landing file and time, and its reason.  Filtering on the row number
    lets Spark keep only ``k`` rows per reason in every task before the
    shuffle, so a reason with billions of lines still moves ``k`` per task.
    """
    flagged = C.type_and_flag(
        _raw(spark, data_dir), keep=(*C.RAW_FIELDS, *C.LANDING_FIELDS)
    )
    quarantined = flagged.filter(~F.col(C.FLAG)).withColumn("reason", C.quarantine_reason())
    order = [F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]
    w = Window.partitionBy("reason").orderBy(*order)
    return (
        quarantined.withColumn("sample", F.row_number().over(w))
        .filter(F.col("sample") <= k)
        .select("reason", "sample", *C.RAW_FIELDS, *C.LANDING_FIELDS)
    )


QUARANTINE_SAMPLES_BY_REASON_SQL = f"""WITH {TYPED_RAW_CTE}, q AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user_id'
                 WHEN event_type IS NULL THEN 'missing_event_type'
                 ELSE 'bad_event_ts' END AS reason
  FROM flagged WHERE NOT is_valid
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY reason ORDER BY
    {", ".join(c + " ASC NULLS FIRST" for c in SAMPLE_ORDER)}) AS INTEGER) AS sample FROM q
)
SELECT reason, sample, user_id_raw, event_type_raw, event_time_raw, amount_raw, ingested_at, source_file
FROM numbered WHERE sample <= 20"""
