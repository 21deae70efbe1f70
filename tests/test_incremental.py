"""Runs that keep tables up to date: the same result however the input is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweave.operators import cleaning as C
from eventweave.operators import incremental as I
from eventweave.operators.dimensions import latest_profiles
from eventweave.plans import maintenance
from eventweave.sources.run_tables import RunTables, _file_sizes
from eventweave.sources.tables import SCHEMAS, read_table
from tests.conftest import rows_of

CUTOFF = dt.datetime(2026, 3, 16)


def test_merge_equals_full_run_and_repeats_change_nothing(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_events")
    tables = RunTables(spark, scratch)
    I.merge_raw_lines(tables, raw, until=CUTOFF)
    full = C.clean_events(raw)
    for _ in range(2):
        assert rows_of(I.merge_raw_lines(tables, raw, since=CUTOFF)) == rows_of(full.valid)
        assert rows_of(I.read_quarantine(tables)) == rows_of(full.quarantine)


@pytest.mark.parametrize("since", [None, dt.datetime(2026, 3, 1)])
def test_lines_that_show_up_late_are_taken_in(spark, scratch, since):
    def line(user, day, file="a"):
        return (user, "click", f"2026-03-0{day} 10:00:00", "1", dt.datetime(2026, 3, day), file)

    # Made-up raw lines for the test; x and y are no user ids, and only a repair reads the 7 behind a no-break space.
    first = [line("1", 5), line("x", 5), line("x", 2), line("\u00a07", 2)]
    late = [line("2", 2), line("x", 2), line("y", 2), line("y", 2)]
    schema = StructType.fromDDL(SCHEMAS["raw_events"])
    tables = RunTables(spark, scratch)
    I.merge_raw_lines(tables, spark.createDataFrame(first, schema))
    assert I.repair_quarantine(tables).count() == 1
    for _ in range(2):
        found = I.merge_raw_lines(tables, spark.createDataFrame(first + late, schema), since)
        assert sorted(r.user_id for r in found.collect()) == [1, 2, 7]
        held = tables.read("quarantine", I.QUARANTINE).select("user_id_raw").collect()
        assert sorted(r.user_id_raw for r in held) == ["x", "x", "x", "y", "y"]


@pytest.mark.parametrize("fails_at", ["valid", "activity", "profiles", "market_report", "commit"])
def test_failed_run_changes_no_table(spark, sf0001, scratch, monkeypatch, fails_at):
    raw, users = (read_table(spark, sf0001, t) for t in ("raw_events", "users"))
    tables = RunTables(spark, scratch)
    I.refresh_market_report(tables, raw, users, until=CUTOFF)

    def state():
        report = tables.read("market_report", I.REPORT)
        kept = (I.read_valid(tables), I.read_quarantine(tables), I.read_profiles(tables), report)
        return [rows_of(df) for df in kept]

    before = state()
    write = RunTables.write

    def failing_write(self, df, table, run, partition_by=()):
        if table == fails_at:
            raise OSError("made-up failure")
        write(self, df, table, run, partition_by)

    def failing_commit(self, *args, **kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(RunTables, "write", failing_write)
        if fails_at == "commit":
            patch.setattr(RunTables, "commit", failing_commit)
        with pytest.raises(OSError):
            I.refresh_market_report(tables, raw, users, since=CUTOFF)
    assert state() == before

    again = I.refresh_market_report(tables, raw, users, since=CUTOFF)
    at_once = I.refresh_market_report(RunTables(spark, f"{scratch}/other"), raw, users)
    assert rows_of(again) == rows_of(at_once)


def test_merge_reads_only_touched_days(spark, scratch):
    tables = RunTables(spark, scratch)
    # Made-up raw lines for the test, on two days.
    rows = [(str(d), "click", f"2026-03-0{d} 10:00:00", "1", dt.datetime(2026, 3, d), "a") for d in (1, 2)]
    raw = spark.createDataFrame(rows, StructType.fromDDL(SCHEMAS["raw_events"]))
    I.merge_raw_lines(tables, raw)
    incoming = spark.sql("SELECT DATE'2026-03-02' AS event_date")
    pruned = I.touched_days(tables.read("valid", I.VALID), incoming)
    assert [r.user_id for r in pruned.collect()] == [2]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_upsert_profiles(spark, scratch):
    t0, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 20)
    schema = StructType.fromDDL(SCHEMAS["users"])
    # Made-up profile rows for the test.
    base = spark.createDataFrame([(1, "DE", 3, t0, t0), (2, "PL", 7, t0, t0)], schema)
    incoming = spark.createDataFrame(
        [(1, "FR", 4, t0, later), (3, "IT", 8, t0, later), (2, "AT", 1, t0, t0)], schema
    )
    tables = RunTables(spark, scratch)
    I.upsert_profiles(tables, base)
    once = sorted(I.upsert_profiles(tables, incoming).collect())
    twice = sorted(I.upsert_profiles(tables, incoming).collect())
    assert once == twice == sorted(latest_profiles(base.unionByName(incoming)).collect())
    assert {r.user_id: r.country for r in once} == {1: "FR", 2: "PL", 3: "IT"}


def test_repair_moves_lines_once(spark, sf0001, scratch):
    added = maintenance.repair_quarantined_events(spark, sf0001, scratch).count()
    tables = RunTables(spark, scratch)
    raw = read_table(spark, sf0001, "raw_events")
    full = C.clean_events(raw)
    assert added > 0
    assert I.read_valid(tables).count() == full.valid.count() + added
    left = I.read_quarantine(tables)
    assert left.count() < full.quarantine.count()
    assert left.exceptAll(full.quarantine).count() == 0
    assert I.repair_quarantine(tables).count() == 0
    assert rows_of(I.read_quarantine(tables)) == rows_of(left)


def test_repair_reads_odd_times(spark):
    from eventweave.operators.repair import reread_timestamp

    # Made-up time texts for the test.
    texts = {
        "2026-3-1T4:05:06.789": "2026-03-01 04:05:06", "\u00a02026/03/01 04:05:06 UTC\n": "2026-03-01 04:05:06",
        "1772337906999": "2026-03-01 04:05:06", "9999999999999": "2286-11-20 17:46:39",
        "2026-03/01 04:05:06": None, "2026-02-30 04:05:06": None, "2026-03-01 04:05:60": None, "": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reread_timestamp("t").alias("r"))
    assert {r.t: r.r and str(r.r) for r in df.collect()} == texts


def test_compaction_changes_no_row_and_runs_go_on(spark, sf0001, scratch):
    raw, users = (read_table(spark, sf0001, t) for t in ("raw_events", "users"))
    tables, since = RunTables(spark, scratch), None
    for until in (dt.datetime(2026, 3, 8), CUTOFF):
        I.refresh_market_report(tables, raw, users, since, until)
        since = until

    def state():
        report = tables.read("market_report", I.REPORT)
        return [rows_of(df) for df in (I.read_valid(tables), I.read_quarantine(tables), I.read_profiles(tables), report)]

    before, old = state(), I.read_valid(tables)
    for _ in range(2):
        done = {r.table_name: (r.rows, r.files) for r in I.compact(tables).collect()}
        assert state() == before
        names = ("valid_events", "quarantine", "current_profiles", "market_report")
        assert [done[name] for name in names] == [(len(rows), 1) for rows in before]
    run = tables.commits()[-1].run
    # A reader from before the compaction still finds its files, and none in use is named for removal.
    assert rows_of(old) == before[0]
    assert tables.replaced_folders() and not any(run in folder for folder in tables.replaced_folders())
    I.refresh_market_report(tables, raw, users, since)
    fresh = RunTables(spark, f"{scratch}/fresh")
    report = I.refresh_market_report(fresh, raw, users)
    assert rows_of(tables.read("market_report", I.REPORT)) == rows_of(report)
    assert rows_of(I.read_valid(tables)) == rows_of(I.read_valid(fresh))


def test_rewritten_files_have_the_wanted_size(spark, scratch):
    tables = RunTables(spark, scratch)
    rows = spark.range(300_000).selectExpr("id % 7 AS day", "id", "repeat(string(id), int(id % 5)) AS note").repartition(20)
    count = tables.rewrite(rows, "numbers", "c1", ["day"], 400_000)
    sizes = _file_sizes(spark, f"{scratch}/numbers/run=c1")
    assert len(sizes) == count > 3
    assert max(sizes) <= 2 * 400_000 and sum(size < 200_000 for size in sizes) <= 1
    assert spark.read.parquet(f"{scratch}/numbers/run=c1").exceptAll(rows).count() == 0


def test_rewriting_sorts_no_whole_file(spark, scratch, monkeypatch):
    plans, parquet = {}, DataFrameWriter.parquet

    def planned(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    rows = spark.range(300_000).selectExpr("id % 70 AS day", "id").repartition(20)
    target = f"{scratch}/numbers/run=c1"
    assert RunTables(spark, scratch).rewrite(rows, "numbers", "c1", ["day"], 400_000) > 3
    assert "Sort" not in plans.pop(target)
    assert all("Sort" in plan for plan in plans.values())
    # Each file still holds a range of days.
    days = spark.read.parquet(target).groupBy(F.input_file_name()).agg(F.min("day").alias("a"), F.max("day").alias("z"))
    ranges = sorted((r.a, r.z) for r in days.collect())
    assert all(z <= a for (_, z), (a, _) in zip(ranges, ranges[1:], strict=False))
