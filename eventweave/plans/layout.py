"""Reshaping, filtering, layout and materialisation jobs on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.columns import bucket_columns, modulo_key
from eventweave.operators.aggregates import count_by
from eventweave.operators.layout import cluster_by, compact, cut_lineage, partition_profile
from eventweave.sources.sinks import write_parquet
from eventweave.sources.tables import read_table
from eventweave.sources.workspace import new_run_dir


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def project_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, replace, derive and drop columns in one projection."""
    return _events(spark, data_dir).select(
        "event_id",
        "user_id",
        F.col("event_ts").alias("ts"),
        F.lower("event_type").alias("event_type"),
        "amount",
        F.coalesce(F.col("amount") != 0, F.lit(False)).alias("has_amount"),
    )


PROJECT_DERIVE_SQL = """SELECT event_id, user_id, event_ts AS ts,
  lower(replace(event_type, chr(304), 'i' || chr(775))) AS event_type, amount,
  coalesce(amount <> 0, false) AS has_amount FROM app_events"""


def filter_equals(spark: SparkSession, data_dir: str, value: str = "purchase") -> DataFrame:
    """Events whose type equals ``value`` exactly."""
    return _events(spark, data_dir).filter(F.col("event_type") == value)


FILTER_EQUALS_SQL = "SELECT * FROM app_events WHERE event_type = 'purchase'"


def keyed_layout_write(
    spark: SparkSession,
    data_dir: str,
    uri_a: str | None = None,
    uri_b: str | None = None,
    modulus: int = 10,
) -> DataFrame:
    """Lay events out by ``event_id % modulus`` in 4 partitions, then merge to 2.

    Dataset A: partitioned by ranges of the key into 4 partitions of about equal
    size, so each key sits in one file.  Dataset B: the stored partitions merged
    into 2 without regrouping, so each key still sits in one file.  Returns rows
    per key in B.
    """
    if uri_a is None or uri_b is None:
        run = new_run_dir(spark, "keyed_layout")
        uri_a, uri_b = uri_a or f"{run}/by_key_4", uri_b or f"{run}/merged_2"
    key = modulo_key("event_id", modulus)
    events = _events(spark, data_dir)
    options = {"maxRecordsPerFile": "0", "compression": "zstd"}
    write_parquet(cluster_by(events, 4, [key], ranges=True), uri_a, options=options)
    # Files are named after their partition; merging them needs no second shuffle.
    for pair, mode in (("01", "overwrite"), ("23", "append")):
        stored = spark.read.schema(events.schema).option("pathGlobFilter", f"part-0000[{pair}]-*").parquet(uri_a)
        write_parquet(compact(stored, 1), uri_b, mode=mode, options=options)
    back = spark.read.schema(events.schema).parquet(uri_b)
    return count_by(back, [key.alias("k")])


KEYED_LAYOUT_WRITE_SQL = "SELECT event_id % 10 AS k, count(*) AS cnt FROM app_events GROUP BY ALL"


def bucket_columns_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten remainder columns of the event id, checkpointed to cut lineage."""
    derived = _events(spark, data_dir).select("event_id").withColumns(
        bucket_columns("event_id", count=10, modulus=7)
    )
    return cut_lineage(derived)


BUCKET_COLUMNS_CHECKPOINT_SQL = "SELECT event_id, " + ", ".join(
    f"(event_id + {i}) % 7 AS c{i}" for i in range(10)
) + " FROM app_events"


def partition_profile_by_user(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition when events are hash-partitioned by user into ``n``."""
    return partition_profile(cluster_by(_events(spark, data_dir), n, ["user_id"]))
