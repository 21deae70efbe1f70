"""Grouped counts, group totals, top-k and dimension reductions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventweave.operators.aggregates import count_by, distinct_groups, row_count, top_k
from eventweave.operators.dimensions import earliest_per_key, latest_profiles
from tests.conftest import rows_of

# Made-up events for the test: user 7 searches often, user 4 leaves at once, one user is unknown.
EVENTS = [(7, "search")] * 3 + [(7, "purchase"), (4, "logout"), (None, "search"), (12, "purchase")]


def test_counts(spark):
    df = spark.createDataFrame(EVENTS, "user_id bigint, event_type string")
    by_both = count_by(df, ["user_id", "event_type"]).orderBy(F.col("cnt").desc()).collect()
    assert tuple(by_both[0]) == (7, "search", 3)
    assert {tuple(r) for r in count_by(df, ["event_type"]).collect()} == {("search", 4), ("purchase", 2), ("logout", 1)}
    assert row_count(df).first().cnt == 7
    assert distinct_groups(df, ["user_id", "event_type"]).first().groups == 5


def test_null_is_a_group(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (None, None)], "u bigint, t string")
    assert count_by(df, ["u", "t"]).count() == 2
    assert distinct_groups(df, ["u", "t"]).first().groups == 2


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(3, "b", 5), (1, "a", 5), (2, None, 5), (9, "z", 1)],
                               "u bigint, t string, cnt bigint")
    order = [F.col("cnt").desc(), F.col("u").asc_nulls_first(), F.col("t").asc_nulls_first()]
    assert [r.u for r in top_k(df, order, 2).collect()] == [1, 2]


def test_latest_profile_rules(spark):
    # Made-up profile rows for the test.
    rows = [
        (1, "DE", 3, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),
        (1, "FR", 4, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),  # tie on time: larger id wins
        (1, "AT", 9, "2026-01-01 00:00:00", "2026-02-01 00:00:00"),  # older
        (2, None, None, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),
        (2, "PL", 7, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),  # NULL market is smallest
        (3, "aa", 1, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),
        (3, "ab", 1, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),  # larger code wins
    ]
    users = spark.createDataFrame(rows, "user_id bigint, country string, country_id int, "
                                        "signup_ts string, updated_at string").select(
        "user_id", "country", "country_id",
        F.col("signup_ts").cast("timestamp_ntz").alias("signup_ts"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )
    latest = latest_profiles(users)
    assert latest.columns == users.columns
    got = {r.user_id: r.country for r in latest.collect()}
    assert got == {1: "FR", 2: "PL", 3: "ab"}


def test_earliest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 1, "c"), (1, 3, "a")],
                               "k bigint, t bigint, v string")
    assert rows_of(earliest_per_key(df, ["k"], ["t"])) == [
        ((1, 1), (1, 3), (1, "a")), ((1, 2), (1, 1), (1, "c"))
    ]


def test_count_through_join_equals_row_join(spark):
    from eventweave.operators.aggregates import count_through_join

    facts = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (3, None), (9, "a")],
        "u bigint, t string",
    )
    dim = spark.createDataFrame([(1, 10), (1, 11), (2, None), (3, 10)], "u bigint, c int")
    names = spark.createDataFrame([(10, "x"), (11, "y")], "c int, n string")
    for how in ("inner", "left"):
        got = count_through_join(facts, ["t"], [(dim, "u", how, False)], ["c", "t"])
        want = count_by(facts.join(dim, "u", how), ["c", "t"])
        assert rows_of(got) == rows_of(want)
    got = count_through_join(
        facts, ["t"], [(dim, "u", "inner", False), (names, "c", "inner", True)], ["n", "t"]
    )
    want = count_by(facts.join(dim, "u").join(names, "c"), ["n", "t"])
    assert rows_of(got) == rows_of(want)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])),
             min_size=0, max_size=40),
    st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 2))),
             min_size=0, max_size=12),
    st.sampled_from(["inner", "left"]),
)
def test_count_through_join_property(spark, facts, dims, how):
    from eventweave.operators.aggregates import count_through_join

    f = spark.createDataFrame(facts, "u bigint, t string")
    d = spark.createDataFrame(dims, "u bigint, c int")
    got = count_through_join(f, ["t"], [(d, "u", how, False)], ["c", "t"])
    assert rows_of(got) == rows_of(count_by(f.join(d, "u", how), ["c", "t"]))
