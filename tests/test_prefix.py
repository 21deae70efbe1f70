"""Skew-split running values equal plain windows, however groups are split."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventweave.operators.prefix import (
    dense_rank_desc,
    in_pieces,
    last_known,
    ordered_running,
)
from eventweave.sources.tables import read_table
from tests.conftest import rows_of


def plain(df, by, order, value, desc=False):
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*by).orderBy(*cols)
    out = df.withColumn("rn", F.row_number().over(w))
    if value:
        out = out.withColumn("run", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return out


def made_up(spark):
    # Made-up rows: one hot group, a NULL group, NULL times and NULL values.
    rows = [(1, t % 97 if t % 13 else None, t, t % 5 if t % 7 else None) for t in range(400)]
    rows += [(None, t, 1000 + t, 3) for t in range(60)]
    rows += [(k, k, 5000 + k, k) for k in range(2, 40)]
    return spark.createDataFrame(rows, "g bigint, t bigint, id bigint, v bigint")


@pytest.fixture(params=[1, 8, 40])
def pieces(spark, request):
    """Cut orders into this many pieces."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("desc", [False, True])
def test_running_matches_plain_window(spark, pieces, desc):
    df = made_up(spark)
    got = ordered_running(df, ["g"], ["t", "id"], "v", "run", "rn", descending=desc)
    want = plain(df, ["g"], ["t", "id"], "v", desc).select(*df.columns, "run", "rn")
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_running_over_the_whole_table(spark, pieces):
    df = made_up(spark)
    got = ordered_running(df, [], ["t", "id"], "v", "run", "rn")
    want = plain(df, [], ["t", "id"], "v").select(*got.columns)
    assert rows_of(got) == rows_of(want)


def test_dense_rank_matches_window(spark, pieces):
    df = made_up(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.withColumn("dr", F.dense_rank().over(w))
    assert rows_of(dense_rank_desc(df, ["g"], "v", "dr")) == rows_of(want)


def test_last_known_matches_window(spark, pieces):
    df = made_up(spark).withColumn("v", F.when(F.col("id") % 11 == 0, F.col("v")))
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.withColumn("last", F.last("v", ignorenulls=True).over(w))
    assert rows_of(last_known(df, ["g"], ["t", "id"], "v", "last")) == rows_of(want)


def test_payments_match_plain_window(spark, sf001):
    pay = read_table(spark, sf001, "payments")
    got = ordered_running(pay, ["user_id"], ["ts", "payment_id"], "amount", "run", "rn")
    want = plain(pay, ["user_id"], ["ts", "payment_id"], "amount").select(*got.columns)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("time", ["id", "CASE WHEN id = 0 THEN 1000000000 ELSE id END", "7", "NULL"],
                         ids=["even", "outlier", "ties", "nulls"])
def test_one_large_group_spreads_over_pieces(spark, time):
    df = spark.range(8000).selectExpr("1 AS g", f"CAST({time} AS bigint) AS t", "id")
    rows = in_pieces(df, ["g"], [F.col("t").asc_nulls_first(), F.col("id").asc()])
    largest = rows.groupBy("_pfx_piece").count().agg(F.max("count")).first()[0]
    assert largest < 2000  # 1,000 if cut evenly, 8,000 in a plain window


row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.integers(-100, 100)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=120), st.booleans())
def test_split_running_property(spark, rows, desc):
    data = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g bigint, t bigint, id bigint, v bigint")
    got = ordered_running(df, ["g"], ["t", "id"], "v", "run", "rn", descending=desc)
    want = plain(df, ["g"], ["t", "id"], "v", desc).select(*df.columns, "run", "rn")
    assert rows_of(got.select(*want.columns)) == rows_of(want)
