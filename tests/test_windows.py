"""Per-group running totals, row numbers and ranks."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventweave.functions import parse_timestamp
from eventweave.operators.aggregates import top_per_group
from eventweave.operators.prefix import dense_rank_desc, ordered_running

# Made up for the test: amounts tie for user 8, and user 9 starts with a refund.
TX = [
    (8, "2026-03-02 07:15:00", 40), (8, "2026-03-03 07:15:00", 40), (8, "2026-03-01 23:59:59", 65),
    (9, "2026-03-05 00:00:00", -12), (9, "2026-03-05 00:00:01", 30),
]


def tx(spark):
    df = spark.createDataFrame(TX, "user_id bigint, ts string, amount bigint")
    return df.withColumn("ts", parse_timestamp("ts"))


def test_running_number_rank(spark):
    df = tx(spark)
    running = ordered_running(df, ["user_id"], ["ts"], "amount", "running")
    out = dense_rank_desc(running, ["user_id"], "amount", "rank")
    got = sorted((r.user_id, r.amount, r.running, r.row_number, r.rank) for r in out.collect())
    assert got == [
        (8, 40, 105, 2, 2), (8, 40, 145, 3, 2), (8, 65, 65, 1, 1),
        (9, -12, -12, 1, 2), (9, 30, 18, 2, 1),
    ]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 3), (2, None), (2, None), (None, 4), (None, 9)],
        "user_id bigint, amount bigint",
    )
    top = top_per_group(df, ["user_id"], [F.col("amount").desc()], 1, "rank")
    got = sorted((r.user_id or -1, r.amount or -1, r.rank) for r in top.collect())
    assert got == [(-1, 9, 1), (1, 5, 1), (1, 5, 1), (2, -1, 1), (2, -1, 1)]


def test_ordered_running_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, 1, 5), (1, 1, 2, None), (1, 1, 3, 2), (None, 2, 4, 7), (None, 1, 5, 1)],
        "g bigint, t bigint, id bigint, v bigint",
    )
    out = ordered_running(df, ["g"], ["t", "id"], "v", "run", "rn")
    got = sorted((r.id, r.run, r.rn) for r in out.collect())
    # NULL time sorts first; a NULL value leaves the running sum unchanged.
    assert got == [(1, 5, 1), (2, 5, 2), (3, 7, 3), (4, 8, 2), (5, 1, 1)]
    first_null = spark.createDataFrame([(1, 1, None), (1, 2, 3)], "g bigint, t bigint, v bigint")
    got = [r.run for r in ordered_running(first_null, ["g"], ["t"], "v", "run", None).orderBy("t").collect()]
    assert got == [None, 3]
