"""Generated workloads: joins, group counts, layout and checkpoints at size."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventweave.functions.columns import bucket_columns
from eventweave.operators.aggregates import count_by, count_through_join, top_k
from eventweave.operators.layout import cluster_by, compact, cut_lineage, reused
from eventweave.sources.generate import range_source
from eventweave.sources.sinks import count_data_files, write_parquet


def test_join_then_count_every_group_equal(spark):
    events = range_source(spark, 2_000_000, {"user_id": 200_000, "event_type": 20}).drop("id")
    users = range_source(spark, 200_000).select(
        F.col("id").alias("user_id"), (F.col("id") % 50).alias("country_id")
    )
    counts = count_through_join(
        events, ["event_type"], [(users, "user_id", "inner", False)], ["country_id", "event_type"]
    )
    with reused(counts) as kept:
        assert kept.count() == 100
        assert kept.agg(F.min("cnt"), F.max("cnt")).first() == (20_000, 20_000)
        order = [F.col("cnt").desc(), F.col("country_id"), F.col("event_type")]
        top = [(r.country_id, r.event_type) for r in top_k(kept, order, 5).collect()]
    # Every group ties, so the tie-breakers decide the top five.
    assert top == [(0, 0), (0, 10), (1, 1), (1, 11), (2, 2)]


def test_grouped_counts_of_generated_events(spark):
    df = range_source(spark, 200_000, {"user_id": 10_000, "event_type": 50})
    counts = count_by(df, ["user_id", "event_type"])
    assert counts.count() == 10_000
    assert counts.agg(F.min("cnt"), F.max("cnt")).first() == (20, 20)


def test_layout_of_generated_keys(spark, scratch):
    df = range_source(spark, 100_000, {"k": 10})
    by_key = cluster_by(df, 4, ["k"])
    write_parquet(by_key, f"{scratch}/four")
    write_parquet(compact(by_key, 2), f"{scratch}/two")
    assert count_data_files(spark, f"{scratch}/four") <= 4
    assert count_data_files(spark, f"{scratch}/two") <= 2
    back = spark.read.parquet(f"{scratch}/two")
    assert {r.k: r.cnt for r in count_by(back, ["k"]).collect()} == {k: 10_000 for k in range(10)}


def test_checkpoint_of_derived_columns(spark):
    df = range_source(spark, 200_000).withColumns(bucket_columns("id", 10, 7))
    cut = cut_lineage(df)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "Range" not in plan
    assert cut.count() == 200_000
    assert cut.filter("c7 != c0 or c8 != c1 or c9 != c2 or c0 != id % 7").count() == 0
