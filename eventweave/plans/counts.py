"""Counting jobs over the application event log.

Grouped counts pre-aggregate in every task before the shuffle, so the
load-test account that owns a tenth of all events costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.operators.aggregates import count_by, distinct_groups, top_k
from eventweave.operators.joins import enrich
from eventweave.operators.layout import cut_lineage, reused
from eventweave.operators.sketches import (
    approx_distinct_by,
    approx_distinct_tuples,
    heavy_hitters,
)
from eventweave.plans.cleaning import default_store
from eventweave.sources.generate import lookup_table
from eventweave.sources.object_store import ObjectStore
from eventweave.sources.sinks import write_parquet
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import new_run_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def user_type_counts_sink(
    spark: SparkSession, data_dir: str, uri: str | None = None
) -> DataFrame:
    """Events per (user, type), written as Parquet; returned by count descending."""
    uri = uri or new_run_dir(spark, "user_type_counts")
    counts = count_by(_events(spark, data_dir), ["user_id", "event_type"])
    write_parquet(counts, uri)
    return spark.read.parquet(uri).orderBy(F.col("cnt").desc(), "user_id", "event_type")


USER_TYPE_COUNTS_SINK_SQL = """SELECT user_id, event_type, count(*) AS cnt
FROM app_events GROUP BY ALL ORDER BY cnt DESC, user_id NULLS FIRST, event_type NULLS FIRST"""


def _type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(_events(spark, data_dir), ["event_type"])


TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS cnt FROM app_events GROUP BY ALL"


def type_counts_object_store(
    spark: SparkSession,
    data_dir: str,
    store: ObjectStore | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Events per type written under ``<bucket>/<prefix>``; read back."""
    store = store or default_store(spark)
    prefix = prefix or new_run_dir(spark, "type_counts").rsplit("/", 1)[1]
    uri = store.uri(prefix)
    write_parquet(_type_counts(spark, data_dir), uri, options=store.options())
    return spark.read.options(**store.options()).parquet(uri)


TYPE_COUNTS_OBJECT_STORE_SQL = TYPE_COUNTS_SQL


def parquet_roundtrip(
    spark: SparkSession, data_dir: str, uri: str | None = None
) -> DataFrame:
    """Events per type written to a folder, replacing it, and read back."""
    uri = uri or new_run_dir(spark, "type_counts")
    write_parquet(_type_counts(spark, data_dir), uri)
    return spark.read.parquet(uri)


PARQUET_ROUNDTRIP_SQL = TYPE_COUNTS_SQL


def user_type_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (user, type) pairs, NULL counting as a value."""
    return distinct_groups(_events(spark, data_dir), ["user_id", "event_type"])


USER_TYPE_GROUP_COUNT_SQL = """SELECT count(*) AS groups
FROM (SELECT DISTINCT user_id, event_type FROM app_events)"""

def top5_user_type_order() -> list:
    """Largest count first, then user id and type ascending, NULL first."""
    return [
        F.col("cnt").desc(),
        F.col("user_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
    ]


def grouped_total_and_top(
    counts: DataFrame, order_by, k: int = 5, keep_grouped: bool = False
) -> tuple[int, DataFrame, DataFrame | None]:
    """Compute a grouped result once; answer its total and its top ``k``.

    The grouped result is cached for the two answers and released before
    returning.  The top ``k`` rows (at most ``k``, a bounded result) come
    back as a literal table, and with ``keep_grouped`` the grouped rows are
    checkpointed while the cache is live, so neither recomputes from the
    input afterwards.  Returns ``(number of groups, top k rows, grouped
    rows or None)``.
    """
    spark = counts.sparkSession
    with reused(counts) as kept:
        total = kept.count()
        top_rows = top_k(kept, order_by, k)
        top = spark.createDataFrame(top_rows.collect(), top_rows.schema)
        grouped = cut_lineage(kept) if keep_grouped else None
    return total, top, grouped


def user_type_counts_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest (user, type) groups; the same cached result gives the total."""
    counts = count_by(_events(spark, data_dir), ["user_id", "event_type"])
    _, top, _ = grouped_total_and_top(counts, top5_user_type_order(), 5)
    return top


USER_TYPE_COUNTS_TOP5_SQL = """SELECT user_id, event_type, count(*) AS cnt
FROM app_events GROUP BY ALL
ORDER BY cnt DESC, user_id ASC NULLS FIRST, event_type ASC NULLS FIRST LIMIT 5"""


def top_users_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events; ties by user id."""
    known = _events(spark, data_dir).filter(F.col("user_id").isNotNull())
    counts = count_by(known, ["user_id"])
    return top_k(counts, [F.col("cnt").desc(), F.col("user_id").asc()], k)


TOP_USERS_BY_EVENTS_SQL = """SELECT user_id, count(*) AS cnt FROM app_events
WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY cnt DESC, user_id LIMIT 10"""

# Event type to category, supplied with the job as literal rows.
EVENT_CATEGORIES = [
    ("click", "engagement"),
    ("view", "engagement"),
    ("search", "engagement"),
    ("add_to_cart", "commerce"),
    ("purchase", "commerce"),
    ("signup", "account"),
    ("logout", "account"),
]


def inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its category from the literal lookup (exact match)."""
    events = _events(spark, data_dir)
    lookup = lookup_table(spark, EVENT_CATEGORIES, "event_type string, category string")
    joined = enrich(events, lookup, "event_type", "left", broadcast=True)
    return joined.select(*events.columns, "category")


_CATEGORY_VALUES = ", ".join(f"('{t}', '{c}')" for t, c in EVENT_CATEGORIES)

INLINE_LOOKUP_SQL = f"""SELECT e.*, l.category FROM app_events e
LEFT JOIN (VALUES {_CATEGORY_VALUES}) AS l(event_type, category)
ON e.event_type = l.event_type"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per category of the literal lookup; unmatched is one group."""
    return count_by(inline_lookup(spark, data_dir), ["category"])


CATEGORY_COUNTS_SQL = f"""SELECT category, count(*) AS cnt FROM ({INLINE_LOOKUP_SQL}) GROUP BY ALL"""


def approx_distinct_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event type (HyperLogLog++)."""
    return approx_distinct_by(
        _events(spark, data_dir), ["event_type"], "user_id", name="users_approx"
    )


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding more than one percent of all events, with their counts."""
    return heavy_hitters(_events(spark, data_dir), "user_id", 0.01, name="cnt_approx")


def approx_user_type_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct (user, type) pairs."""
    return approx_distinct_tuples(
        _events(spark, data_dir), ["user_id", "event_type"], name="groups_approx"
    )
