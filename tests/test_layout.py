"""Layout, sinks, reuse and lineage cuts keep rows and bound files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import functions as F

from eventweave.operators.layout import (
    cluster_by,
    compact,
    cut_lineage,
    partition_profile,
    reused,
)
from eventweave.sources.generate import lookup_table, range_source
from eventweave.sources.sinks import (
    count_data_files,
    files_per_key,
    write_parquet,
    write_parquet_bounded,
)


def test_range_source(spark):
    df = range_source(spark, 100_000, {"k": 10})
    assert df.columns == ["id", "k"]
    counts = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert counts == {k: 10_000 for k in range(10)}


def test_lookup_table_of_any_length(spark):
    assert lookup_table(spark, [("a", 1)], "k string, v int").first().v == 1
    assert lookup_table(spark, [("a", 1)] * 10_001, "k string, v int").count() == 10_001


def test_cluster_and_compact_keep_rows(spark):
    df = range_source(spark, 10_000, {"k": 10})
    by_key = cluster_by(df, 4, ["k"])
    assert by_key.rdd.getNumPartitions() == 4
    keys_per_partition = (
        by_key.select(F.spark_partition_id().alias("p"), "k").distinct().groupBy("k").count()
    )
    assert keys_per_partition.filter("count > 1").count() == 0
    merged = compact(by_key, 2)
    assert merged.rdd.getNumPartitions() == 2
    assert merged.count() == 10_000


def test_partition_profile(spark):
    df = range_source(spark, 5_000, {"k": 3})
    profile = partition_profile(cluster_by(df, 16, ["k"]))
    rows = profile.collect()
    assert len(rows) <= 3 and sum(r.rows for r in rows) == 5_000
    assert len({r.partition_id for r in rows}) == len(rows)


def test_bounded_writes(spark, scratch):
    df = range_source(spark, 10_000, {"k": 10}).repartition(7)
    write_parquet_bounded(df, f"{scratch}/keyed", 4, keys=["k"])
    assert count_data_files(spark, f"{scratch}/keyed") <= 4
    assert files_per_key(spark, f"{scratch}/keyed", ["k"]).filter("files > 1").count() == 0
    write_parquet_bounded(df, f"{scratch}/merged", 2)
    assert count_data_files(spark, f"{scratch}/merged") <= 2
    # Fewer keys than partitions, and overwriting an existing output.
    few = range_source(spark, 100, {"k": 2})
    write_parquet_bounded(few, f"{scratch}/keyed", 6, keys=["k"])
    assert count_data_files(spark, f"{scratch}/keyed") <= 6
    holding = spark.read.parquet(f"{scratch}/keyed").select(F.input_file_name()).distinct()
    assert holding.count() == 2
    assert spark.read.parquet(f"{scratch}/keyed").count() == 100


def test_roundtrip_overwrites(spark, scratch):
    df = range_source(spark, 50, {"k": 5}).groupBy("k").count()
    for _ in range(2):
        write_parquet(df, f"{scratch}/counts")
    back = spark.read.parquet(f"{scratch}/counts")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())


def test_reused_releases_even_on_error(spark):
    df = range_source(spark, 1_000, {"k": 7}).groupBy("k").count()
    with reused(df) as kept:
        assert kept.count() == 7
        assert "InMemoryTableScan" in kept._jdf.queryExecution().executedPlan().toString()
    assert not df.is_cached
    try:
        with reused(df, StorageLevel.MEMORY_AND_DISK) as kept:
            kept.count()
            raise RuntimeError("boom")
    except RuntimeError:
        pass
    assert not df.is_cached


def test_cut_lineage(spark):
    df = range_source(spark, 2_000).withColumns({f"c{i}": (F.col("id") + i) % 7 for i in range(10)})
    cut = cut_lineage(df)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
    assert cut.filter("c7 != c0 or c8 != c1 or c9 != c2").count() == 0
    assert cut.count() == 2_000


def test_cut_lineage_leaves_a_callers_cache_alone(spark):
    df = range_source(spark, 1_000, {"k": 7}).groupBy("k").count()
    with reused(df) as kept:
        kept.count()
        cut_lineage(kept)
        assert kept.is_cached
    assert not df.is_cached
