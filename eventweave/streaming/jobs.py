"""Continuous jobs over landing folders of Parquet files.

Each job reads newly landed files of one table with its declared schema
(``readStream`` file source, oldest files first) and records its progress
in a checkpoint folder on shared storage, so a stopped job resumes where
it left off, without losing or repeating input.  Outputs are exactly-once:

* appends go to Parquet file sinks, whose commit log makes every
  micro-batch's files visible once even if the batch is retried;
* running counts are stateful aggregations whose complete result goes to a
  ``batch=<id>`` partition of its own, replaced on replay; the latest counts;
* event-id deduplication keeps, per micro-batch, the earliest-received
  copy of each id and drops ids already emitted by earlier batches; the
  micro-batch's rows go to their own ``batch=<id>`` partition, replaced on
  replay.

``available_now=True`` processes everything landed so far and stops,
which suits scheduled catch-up runs; otherwise a micro-batch starts every
``interval``.  For very large state (deduplication keys), run the session
with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventweave.operators import cleaning as C
from eventweave.operators.aggregates import count_by, count_through_join
from eventweave.operators.dimensions import earliest_per_key
from eventweave.operators.joins import enrich
from eventweave.operators.layout import reused
from eventweave.sources.tables import SCHEMAS
from eventweave.sources.workspace import stored

BATCH_COLUMN = "batch"


def read_landing(
    spark: SparkSession, uri: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of files landing in ``uri`` for ``table``.

    Files count however old their modification time is; by default Spark skips
    those a week older than the newest.
    """
    reader = spark.readStream.schema(StructType.fromDDL(SCHEMAS[table])).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(uri)


def start_writer(writer, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that stops after what has landed, or goes on at the interval."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def _append_parquet(
    df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool, interval: str
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return start_writer(writer, available_now, interval)


def write_batch(rows: DataFrame, uri: str, batch_id: int, within: Sequence[str] = ()) -> None:
    """Write a micro-batch's rows as partitions of its own, replacing an earlier try."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH_COLUMN)
        .parquet(uri)
    )


def start_clean_events(
    spark: SparkSession,
    landing_uri: str,
    valid_uri: str,
    quarantine_uri: str,
    checkpoint_uri: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Clean raw lines as they land: append valid and quarantined rows.

    Valid rows are deduplicated against every earlier micro-batch by a
    stateful ``dropDuplicates`` on the four typed columns; quarantined
    lines are appended with their repeats.  Two queries share the source
    folder, each with its own progress.
    """
    raw = read_landing(spark, landing_uri, "raw_events", max_files_per_trigger)
    flagged = C.type_and_flag(raw)
    valid, quarantine = C.split_valid(flagged)
    return [
        _append_parquet(
            valid.dropDuplicates(list(C.TYPED_FIELDS)),
            valid_uri,
            f"{checkpoint_uri}/valid",
            None,
            available_now,
            interval,
        ),
        _append_parquet(
            quarantine,
            quarantine_uri,
            f"{checkpoint_uri}/quarantine",
            None,
            available_now,
            interval,
        ),
    ]


def start_type_counts(
    spark: SparkSession,
    landing_uri: str,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep events-per-type counts current.

    Each micro-batch writes all counts to its own ``batch=<id>`` partition of
    ``output_uri``, as one file, so readers always find whole counts.
    :func:`read_type_counts` reads the latest.
    """
    events = read_landing(spark, landing_uri, "app_events", max_files_per_trigger)

    def write(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.coalesce(1), output_uri, batch_id)

    writer = (
        count_by(events, ["event_type"])
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(write)
    )
    return start_writer(writer, available_now, interval)


def read_type_counts(spark: SparkSession, output_uri: str) -> DataFrame:
    """Events per type as of the latest micro-batch."""
    counts = spark.read.parquet(output_uri)
    latest = counts.agg(F.max(BATCH_COLUMN)).first()[0]
    return counts.where(F.col(BATCH_COLUMN) == F.lit(latest)).drop(BATCH_COLUMN)


def start_country_type_counts(
    spark: SparkSession,
    landing_uri: str,
    users: DataFrame,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep joined-event counts per (market id, type) current.

    Each event counts once per row of its user in ``users``, which is copied when
    the job starts, so that a later export can replace it.  A micro-batch is counted per user before the join, so a very
    active user joins as a few rows, and writes its counts to its own
    ``batch=<id>`` partition, which a replay replaces.
    :func:`read_country_type_counts` sums the partitions.
    """
    events = read_landing(spark, landing_uri, "app_events", max_files_per_trigger)
    markets = stored(users.select("user_id", "country_id"), "stream-users")

    def write(batch: DataFrame, batch_id: int) -> None:
        joins = [(markets, "user_id", "inner", False)]
        keys = ["country_id", "event_type"]
        write_batch(count_through_join(batch, ["event_type"], joins, keys), output_uri, batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(write)
    return start_writer(writer, available_now, interval)


def read_country_type_counts(spark: SparkSession, output_uri: str) -> DataFrame:
    """Joined events per (market id, type) over all micro-batches so far."""
    counts = spark.read.parquet(output_uri)
    return counts.groupBy("country_id", "event_type").agg(F.sum("cnt").alias("cnt"))


def start_enrich_events(
    spark: SparkSession,
    landing_uri: str,
    users: DataFrame,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each arriving event left-joined to the ``users`` table.

    The table is copied when the job starts, so that a later export can replace it.
    """
    events = read_landing(spark, landing_uri, "app_events", max_files_per_trigger)
    return _append_parquet(
        enrich(events, stored(users, "stream-users"), "user_id", "left"),
        output_uri,
        checkpoint_uri,
        None,
        available_now,
        interval,
    )


def not_emitted(firsts: DataFrame, emitted: DataFrame) -> DataFrame:
    """Rows of ``firsts`` whose event id is not among the ``emitted`` ones.

    The emitted ids are first reduced to those of the micro-batch.  While that
    is small, Spark broadcasts it, and the history is read but not shuffled.
    """
    ids = firsts.select("event_id")
    seen = emitted.select("event_id").join(ids, "event_id", "left_semi")
    return firsts.join(seen, "event_id", "left_anti")


def start_dedupe_events(
    spark: SparkSession,
    landing_uri: str,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit each event id once: the first copy to arrive.

    Each micro-batch keeps its earliest-received copy per id and drops ids
    already in the output from earlier batches.  Its rows are written to
    the ``batch=<id>`` partition with dynamic overwrite, so a replayed
    batch replaces its own rows instead of adding to them.
    """
    events = read_landing(spark, landing_uri, "app_events", max_files_per_trigger)
    columns = events.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        try:
            emitted = (
                session.read.parquet(output_uri)
                .filter(F.col(BATCH_COLUMN) < batch_id)
            )
        except Exception as err:  # no output yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            emitted = None
        with reused(earliest_per_key(batch, ["event_id"], ["received_at"])) as firsts:
            new = firsts if emitted is None else not_emitted(firsts, emitted)
            write_batch(new.select(*columns), output_uri, batch_id)

    writer = (
        events.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(write)
    )
    return start_writer(writer, available_now, interval)


def read_deduped(spark: SparkSession, output_uri: str) -> DataFrame:
    """The deduplicated events emitted so far, without the batch column."""
    return spark.read.parquet(output_uri).drop(BATCH_COLUMN)
