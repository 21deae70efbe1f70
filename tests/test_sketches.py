"""Approximate counts stay within their error bounds; heavy hitters are exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventweave.operators.sketches import (
    approx_distinct_by,
    approx_distinct_tuples,
    heavy_hitters,
)
from eventweave.sources.tables import read_table


def test_approx_distinct_by_type(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    approx = {r.event_type: r.users_approx for r in
              approx_distinct_by(events, ["event_type"], "user_id", "users_approx").collect()}
    exact = {r.event_type: r.n for r in
             events.groupBy("event_type").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n), (k, n, approx[k])


def test_all_null_group_gives_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "t string, u bigint")
    got = {r.t: r.n for r in approx_distinct_by(df, ["t"], "u", "n").collect()}
    assert got == {"a": 0, "b": 1}


def test_approx_distinct_tuples(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    approx = approx_distinct_tuples(events, ["user_id", "event_type"], "g").first().g
    exact = events.select("user_id", "event_type").distinct().count()
    assert abs(approx - exact) <= 0.05 * exact


def test_heavy_hitters_match_brute_force(spark):
    # Made-up keys: 500 rows for key 1, 30 for key 2, singletons otherwise, plus NULLs.
    rows = [(1,)] * 500 + [(2,)] * 30 + [(k,) for k in range(100, 2100)] + [(None,)] * 40
    df = spark.createDataFrame(rows, "u bigint").repartition(5)
    n = len(rows)
    got = {r.u: r.cnt for r in heavy_hitters(df, "u", 0.01).collect()}
    expected = {1: 500, 2: 30}
    assert {k: v for k, v in expected.items() if v > 0.01 * n} == got


def test_heavy_hitters_below_one_in_ten_thousand(spark):
    # Made up for the test: 100 keys with two rows each among 30,000 single ones.
    df = spark.range(30_000).selectExpr("id AS u").union(spark.range(100).selectExpr("id AS u"))
    assert heavy_hitters(df, "u", 0.00005).count() == 100
