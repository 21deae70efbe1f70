"""Joins of facts to dimensions, with NULL, duplicate and missing keys."""

from __future__ import annotations

from eventweave.operators.joins import enrich, keys_without_facts, orphans
from tests.conftest import rows_of

# Made up for the test: users 11 and 15 are active but unknown, user 30 is known but inactive.
FACT = [(11, "login"), (12, "login"), (12, "search"), (12, "logout"), (13, "search"), (15, "login")]
DIM = [(13, "PT"), (12, "JP"), (30, "PT")]


def frames(spark):
    fact = spark.createDataFrame(FACT, "user_id bigint, event_type string")
    dim = spark.createDataFrame(DIM, "user_id bigint, country string")
    return fact, dim


def test_left_join_keeps_unmatched(spark):
    fact, dim = frames(spark)
    for hint in (False, True):
        out = enrich(fact, dim, "user_id", "left", broadcast=hint)
        assert out.columns == ["user_id", "event_type", "country"]
        got = {(r.user_id, r.event_type): r.country for r in out.collect()}
        assert got[(15, "login")] is None and got[(12, "search")] == "JP" and len(got) == 6


def test_anti_and_filter(spark):
    fact, dim = frames(spark)
    assert sorted(r.user_id for r in orphans(fact, dim, "user_id").collect()) == [11, 15]
    japan = enrich(fact, dim, "user_id", "left", broadcast=True).filter("country = 'JP'")
    assert japan.count() == 3


def test_null_and_duplicate_keys(spark):
    fact = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "user_id bigint, t string")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "user_id bigint, c string")
    left = enrich(fact, dim, "user_id", "left")
    assert left.count() == 5  # the NULL key once, each repeat of 1 twice
    assert orphans(fact, dim, "user_id").count() == 1
    empty = spark.createDataFrame([], "user_id bigint, c string")
    assert enrich(fact, empty, "user_id", "left").count() == 3
    assert orphans(fact, empty, "user_id").count() == 3


def test_inner_plus_anti_equals_left_for_unique_keys(spark):
    fact, dim = frames(spark)
    inner = enrich(fact, dim, "user_id", "inner").count()
    anti = orphans(fact, dim, "user_id").count()
    assert inner + anti == enrich(fact, dim, "user_id", "left").count()


def test_keys_without_facts(spark):
    fact, dim = frames(spark)
    extra = dim.union(spark.createDataFrame([(9, "US"), (9, "US")], dim.schema))
    assert rows_of(keys_without_facts(extra, fact, "user_id")) == [((1, 9),), ((1, 30),)]
