"""Jobs whose result is a law rather than exact rows, and plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventweave.plans import cleaning, counts, enrichment, layout, timelines
from eventweave.sources.sinks import count_data_files, files_per_key
from eventweave.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_top_users_laws(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    n = events.count()
    exact = {r.user_id: r["count"] for r in events.groupBy("user_id").count().collect()}
    got = {r.user_id: r.cnt_approx for r in counts.approx_top_users(spark, sf001).collect()}
    assert 42424242 in got
    for user, c in exact.items():
        if user is not None and c > 0.01 * n:
            assert user in got
        if user in got:
            assert c >= 0.005 * n and abs(got[user] - c) <= 0.001 * n


def test_approx_group_count_within_5_percent(spark, sf001):
    exact = counts.user_type_group_count(spark, sf001).first().groups
    approx = counts.approx_user_type_groups(spark, sf001).first().groups_approx
    assert abs(approx - exact) <= 0.05 * exact


def test_partition_profile_laws(spark, sf001):
    rows = layout.partition_profile_by_user(spark, sf001).collect()
    total = read_table(spark, sf001, "app_events").count()
    assert len(rows) <= 16 and sum(r.rows for r in rows) == total
    assert all(0 <= r.partition_id < 16 for r in rows)
    hot = read_table(spark, sf001, "app_events").filter("user_id = 42424242").count()
    assert max(r.rows for r in rows) >= hot


def test_layout_write_bounds(spark, sf001, scratch):
    back = cleaning.clean_events_layout_write(spark, sf001, files=16, uri=f"{scratch}/clean")
    assert count_data_files(spark, f"{scratch}/clean") <= 16
    assert files_per_key(spark, f"{scratch}/clean", ["user_id"]).filter("files > 1").count() == 0
    assert back.filter(F.col("user_id").isNull()).count() == 0


def test_keyed_layout_bounds(spark, sf001, scratch):
    layout.keyed_layout_write(spark, sf001, f"{scratch}/a", f"{scratch}/b").collect()
    assert count_data_files(spark, f"{scratch}/a") <= 4
    assert count_data_files(spark, f"{scratch}/b") <= 2
    per_key = (
        spark.read.parquet(f"{scratch}/a")
        .select((F.col("event_id") % 10).alias("k"), F.input_file_name().alias("f"))
        .groupBy("k").agg(F.countDistinct("f").alias("files"))
    )
    assert per_key.filter("files > 1").count() == 0


def test_keyed_layout_spreads_keys_evenly(spark, sf001, scratch):
    for _ in range(2):
        layout.keyed_layout_write(spark, sf001, f"{scratch}/a", f"{scratch}/b").collect()
    total = read_table(spark, sf001, "app_events").count()
    # Ten keys of about equal size: at best three share one of four files, and five one of two.
    for name, most in (("a", 0.35), ("b", 0.65)):
        stored = spark.read.parquet(f"{scratch}/{name}").select((F.col("event_id") % 10).alias("k"), F.input_file_name().alias("f"))
        sizes = [r["count"] for r in stored.groupBy("f").count().collect()]
        assert sum(sizes) == total and max(sizes) <= most * total
        assert stored.distinct().groupBy("k").count().filter("count > 1").count() == 0


def test_keyed_layout_of_no_or_few_events(spark, sf001, scratch):
    events = read_table(spark, sf001, "app_events")
    for n in (0, 1):
        events.limit(n).write.parquet(f"{scratch}/{n}/app_events.parquet")
        rows = layout.keyed_layout_write(spark, f"{scratch}/{n}", f"{scratch}/a", f"{scratch}/b").collect()
        assert sum(r.cnt for r in rows) == n
        assert count_data_files(spark, f"{scratch}/b") <= 2


def test_reused_results_do_not_recompute(spark, sf001):
    top = counts.user_type_counts_top5(spark, sf001)
    grouped = enrichment.country_type_counts(spark, sf001)
    for df in (top, grouped):
        assert "FileScan" not in plan_of(df)
        assert "InMemoryTableScan" not in plan_of(df)


def test_fixed_tables_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(enrichment.events_by_country(spark, sf001))
    assert "BroadcastHashJoin" in plan_of(counts.inline_lookup(spark, sf001))


def test_rank_filters_limit_before_shuffle(spark, sf001):
    for df in (
        timelines.top_three_events_per_user(spark, sf001),
        cleaning.quarantine_samples_by_reason(spark, sf001),
    ):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan


def test_top_k_does_not_sort_globally(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(counts.top_users_by_events(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(layout.filter_equals(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    pruned = plan_of(enrichment.payment_counts_by_country(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint>" in pruned


def test_no_python_in_any_plan(spark, sf001):
    for module in (cleaning, counts, enrichment, layout, timelines):
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or not hasattr(module, f"{name.upper()}_SQL"):
                continue
            if "write" in name or "store" in name or "publish" in name or "quarantine" == name:
                continue
            plan = plan_of(fn(spark, sf001))
            for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
                assert node not in plan, (name, node)


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from eventweave.__main__ import jobs, main

    assert "events_by_country" in jobs() and "clean_events_publish" in jobs()
    assert main(["events_by_country", sf0001, "--out", f"{scratch}/ebc"]) == 0
    assert spark.read.parquet(f"{scratch}/ebc").columns == ["country_name", "event_type", "cnt"]
    tables = f"{scratch}/tables"
    refresh = ["refresh_market_report", sf0001, "--tables", tables, "--out", f"{scratch}/report"]
    assert main([*refresh, "--until", "2026-03-16"]) == 0
    before = spark.read.parquet(f"{scratch}/report").agg(F.sum("events")).first()[0]
    assert main([*refresh, "--since", "2026-03-16"]) == 0
    after = spark.read.parquet(f"{scratch}/report").agg(F.sum("events")).first()[0]
    assert before < after == cleaning.clean_events_publish(spark, sf0001).count()
    assert main(["--list"]) == 0
    assert "late_lines_by_day" in capsys.readouterr().out


def test_counts_aggregate_before_joining_users(spark, sf001):
    plan = plan_of(enrichment.country_type_top5(spark, sf001))
    join_at = plan.index("Join")
    # A partial aggregate of the events sits below the join.
    assert "HashAggregate" in plan[join_at:]

