"""Keep clean events, quarantine, profiles and the market report up to date.

All tables live in one :class:`eventweave.sources.run_tables.RunTables`, and a
run changes all of them or none:

* ``valid``: distinct valid events, partitioned by event day.  New rows are
  compared only with the days that they fall on.
* ``quarantine``: every invalid line, typed and with its raw text.
* ``repaired``: the raw text of lines that a repair moved out of quarantine.
* ``activity``: per run, events and purchases of each user and day among the
  rows new in ``valid``.  The report sums these, not the events.
* ``profiles``: the current profile of every user that a run brought; a
  user's row is the latest over all runs, so a run writes only its own users.
* ``market_report``: replaced by each refresh.

A line can become visible after a run that took in later ones, so a run goes by
what the tables hold and not by how far the last one came: it reads all lines
landed since a given time, or all there are, and adds those that are missing.
A repeated run finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.operators import cleaning as C
from eventweave.operators.dimensions import latest_profiles
from eventweave.operators.repair import reread_fields
from eventweave.sources.run_tables import RunTables
from eventweave.sources.tables import SCHEMAS
from eventweave.sources.workspace import staged

LINE = (*C.RAW_FIELDS, *C.LANDING_FIELDS)
RAW = SCHEMAS["raw_events"]
VALID = f"{C.TYPED_SCHEMA}, {C.DAY} date"
QUARANTINE = f"{RAW}, {C.QUARANTINE_SCHEMA}"
ACTIVITY = "user_id int, event_day date, events bigint, purchases bigint, purchase_amount bigint"
REPORT = "event_day date, country_id int, events bigint, purchases bigint, purchase_amount bigint"


def _time(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def touched_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of a day-partitioned table on the days that occur in ``incoming``.

    The days are a literal filter, which prunes partitions at planning time.  There are
    no more of them than the calendar has, however many events there are.
    """
    days = [row[0] for row in incoming.select(C.DAY).distinct().collect()]
    return existing.filter(F.col(C.DAY).isin(days))


def _add_valid(tables: RunTables, run: str, rows: DataFrame) -> DataFrame:
    """Write the distinct typed ``rows`` that ``valid`` lacks, and their activity."""
    distinct = C.deduplicate(rows, C.TYPED_FIELDS).withColumn(C.DAY, F.to_date("event_ts"))
    with staged(distinct, "incoming") as incoming:
        existing = touched_days(tables.read("valid", VALID), incoming)
        new = incoming.join(existing, [*C.TYPED_FIELDS, C.DAY], "left_anti")
        # One or a few right-sized files per day, not one from every task.
        tables.write(new.hint("rebalance", C.DAY), "valid", run, [C.DAY])
    reader = tables.spark.read.options(**tables.options).schema(VALID)
    new = reader.parquet(f"{tables.root}/valid/run={run}")
    bought = F.col("event_type") == "purchase"
    activity = new.groupBy("user_id", F.col(C.DAY).alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("amount").cast("bigint"))), F.lit(0)).alias("purchase_amount"),
    )
    tables.write(activity, "activity", run)
    return new.select(*C.TYPED_FIELDS)


def _add_lines(
    tables: RunTables, run: str, raw: DataFrame, since: dt.datetime | None, until: dt.datetime | None
) -> None:
    """Write what the raw lines landed in [since, until) add."""

    def landed(lines: DataFrame) -> DataFrame:
        if since:
            lines = lines.filter(F.col("ingested_at") >= _time(since))
        if until:
            lines = lines.filter(F.col("ingested_at") < _time(until))
        return lines.select(*LINE)

    valid, invalid = C.split_valid(C.type_and_flag(landed(raw), keep=LINE))
    # A line that landed twice is held twice, so repeats are counted.
    held = landed(tables.read("quarantine", QUARANTINE)).unionByName(landed(tables.read("repaired", RAW)))
    missing = C.type_and_flag(invalid.select(*LINE).exceptAll(held), keep=LINE)
    tables.write(missing, "quarantine", run)
    _add_valid(tables, run, valid.select(*C.TYPED_FIELDS))


def merge_raw_lines(
    tables: RunTables,
    raw: DataFrame,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Add raw lines landed in [since, until) that no earlier run took in.

    Without a limit, all lines present are compared.  An early ``since`` costs
    reading, a late one misses lines that landed before it but became visible
    only now.  Returns the valid events.
    """
    run = tables.new_run()
    _add_lines(tables, run, raw, since, until)
    tables.commit(run, ["valid", "quarantine", "activity"])
    return read_valid(tables)


def read_valid(tables: RunTables) -> DataFrame:
    """All valid events, each once."""
    return tables.read("valid", VALID).select(*C.TYPED_FIELDS)


def read_quarantine(tables: RunTables) -> DataFrame:
    """All quarantined lines as typed, repeats included."""
    return tables.read("quarantine", QUARANTINE).select(*C.TYPED_FIELDS, C.FLAG)


def upsert_profiles(tables: RunTables, incoming: DataFrame) -> DataFrame:
    """Add new users, and replace those whose incoming row is later; return all."""
    run = tables.new_run()
    tables.write(latest_profiles(incoming), "profiles", run)
    tables.commit(run, ["profiles"])
    return read_profiles(tables)


def read_profiles(tables: RunTables, run: str | None = None) -> DataFrame:
    """One current profile per user."""
    return latest_profiles(tables.read("profiles", SCHEMAS["users"], run))


def refresh_market_report(
    tables: RunTables,
    raw: DataFrame,
    users: DataFrame,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Take in new raw lines and profiles, and bring the daily market report up to date.

    A user's earlier events count for the user's current market, so the report
    is made anew from the activity of all runs.
    """
    run = tables.new_run()
    if since:
        users = users.filter(F.col("updated_at") >= _time(since))
    if until:
        users = users.filter(F.col("updated_at") < _time(until))
    _add_lines(tables, run, raw, since, until)
    tables.write(latest_profiles(users), "profiles", run)
    per_user = (
        tables.read("activity", ACTIVITY, run)
        .groupBy(F.col("user_id").cast("bigint").alias("user_id"), "event_day")
        .agg(*[F.sum(c).alias(c) for c in ("events", "purchases", "purchase_amount")])
    )
    markets = read_profiles(tables, run).select("user_id", "country_id")
    report = (
        per_user.join(markets, "user_id", "left")
        .groupBy("event_day", "country_id")
        .agg(*[F.sum(c).alias(c) for c in ("events", "purchases", "purchase_amount")])
    )
    tables.write(report, "market_report", run)
    tables.commit(
        run,
        ["valid", "quarantine", "activity", "profiles", "market_report"],
        replaced=["market_report"],
    )
    return tables.read("market_report", REPORT)


def repair_quarantine(tables: RunTables) -> DataFrame:
    """Move lines that a second, wider reading makes valid out of quarantine.

    Returns the events that ``valid`` lacked.  Lines that stay are written
    anew, so the quarantine holds each of them as before.
    """
    run = tables.new_run()
    reread = reread_fields(tables.read("quarantine", QUARANTINE))
    repaired, left = C.split_valid(C.flag_valid(reread))
    # Lines that stay keep the values of their first reading.
    unread = left.drop("user_id", "event_ts").withColumnsRenamed(
        {"first_user_id": "user_id", "first_event_ts": "event_ts"}
    )
    columns = tables.read("quarantine", QUARANTINE).columns
    tables.write(unread.select(*columns), "quarantine", run)
    tables.write(repaired.select(*LINE), "repaired", run)
    added = _add_valid(tables, run, repaired.select(*C.TYPED_FIELDS))
    tables.commit(run, ["valid", "quarantine", "repaired", "activity"], replaced=["quarantine"])
    return added


def compact(tables: RunTables, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite what many runs left in small files as few files of about ``file_bytes``.

    No row changes.  Readers see the old files until all tables are rewritten, and a run
    that fails on the way can be repeated.  The replaced files stay;
    ``tables.replaced_folders()`` names them, to be removed when no reader needs them.

    Returns ``table_name, rows, files``.
    """
    run = tables.new_run(rewrite=True)
    activity = tables.read("activity", ACTIVITY).groupBy("user_id", "event_day")
    sums = [F.sum(c).alias(c) for c in ("events", "purchases", "purchase_amount")]
    rewritten = [
        ("valid_events", "valid", tables.read("valid", VALID), [C.DAY], VALID),
        ("quarantine", "quarantine", tables.read("quarantine", QUARANTINE), ["ingested_at"], QUARANTINE),
        ("current_profiles", "profiles", read_profiles(tables), ["user_id"], SCHEMAS["users"]),
        ("market_report", "market_report", tables.read("market_report", REPORT), ["event_day"], REPORT),
        ("user_activity", "activity", activity.agg(*sums), ["user_id"], ACTIVITY),
    ]
    files = [tables.rewrite(df, table, run, order, file_bytes) for _, table, df, order, _ in rewritten]
    names = [table for _, table, *_ in rewritten]
    tables.commit(run, names, replaced=names)
    found = [
        (name, tables.read(table, schema).count(), count)
        for (name, table, _, _, schema), count in zip(rewritten, files, strict=True)
    ]
    return tables.spark.createDataFrame(found, "table_name string, rows bigint, files bigint")
