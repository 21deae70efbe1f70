"""Carts, visits, market history, audit and erasure on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from eventweave.__main__ import main
from eventweave.operators.erasure import erase_users
from eventweave.operators.returning import learn_return_model, predict_returns
from eventweave.plans import audit, enrichment, maintenance, usage
from eventweave.sources.run_tables import RunTables
from eventweave.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 10)


def minute(n: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=n)


def event(number, user, kind, at, amount=None, props=None):
    return (number, user, kind, at, amount, DAY + dt.timedelta(days=9), props)


@pytest.fixture
def tables(spark, scratch):
    """Writes the given tables, the others empty, and returns their folder."""

    def write(**rows):
        for name, schema in SCHEMAS.items():
            frame = spark.createDataFrame(rows.get(name, []), StructType.fromDDL(schema))
            frame.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_moves_within_and_between_visits(spark, tables):
    events = [
        event(1, 7, "View", minute(0)),
        event(2, 7, "view", minute(29)),
        event(3, 7, None, minute(59)),  # no step, but the visit goes on
        event(4, 7, "purchase", minute(89)),
        event(5, 7, "logout", minute(120)),  # a new visit
        event(6, 8, None, minute(0)),  # a visit without a step
        event(7, None, "view", minute(0)),
    ]
    found = usage.visit_next_steps(spark, tables(app_events=[*events, events[0]])).collect()
    assert {(r.from_type, r.to_type): (r.moves, r.share) for r in found} == {
        (None, "view"): (1, 0.5),
        (None, "logout"): (1, 0.5),
        ("view", "view"): (1, 0.5),
        ("view", "purchase"): (1, 0.5),
        ("purchase", None): (1, 1.0),
        ("logout", None): (1, 1.0),
    }


def test_cart_after_the_last_purchase(spark, tables):
    events = [
        event(1, 1, "add_to_cart", minute(0), 5, '{"sku":"old"}'),
        event(2, 1, "PURCHASE", minute(5), 5),
        event(3, 1, "add_to_cart", minute(5), 5, '{"sku":"bought at once"}'),
        event(4, 1, "add_to_cart", minute(6), 4, '{"sku":"b"}'),
        event(5, 1, "Add_To_Cart", minute(7), None, '{"sku":"B"}'),
        event(6, 2, "add_to_cart", minute(7), 1, '{"sku":12}'),
        event(7, 3, "add_to_cart", minute(60 * 24), 1, "not json"),
    ]
    at = minute(60 * 24 + 7)
    found = usage.abandoned_carts(spark, tables(app_events=[*events, events[3]]), at).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(1, minute(7), 2, 4, ["B", "b"]), (2, minute(7), 1, 1, [])]


def test_events_count_for_the_market_of_their_time(spark, tables):
    users = [
        (1, "DE", 4, DAY, minute(10)),
        (1, "de", 4, DAY, minute(20)),  # the same market goes on
        (1, "FR", 5, DAY, minute(30)),
        (1, "DE", 4, DAY, minute(40)),  # back again
        (2, None, None, DAY, minute(10)),
    ]
    events = [event(i, 1, "purchase", minute(m), 10) for i, m in enumerate((0, 25, 30, 50, 60))]
    events.append(event(9, 3, "purchase", minute(0), 10))
    found = enrichment.user_market_history(spark, tables(users=[*users, users[0]], app_events=events))
    assert [tuple(r) for r in found.orderBy("user_id", "valid_from").collect()] == [
        (1, 4, minute(10), minute(30), 2, 20),
        (1, 5, minute(30), minute(40), 1, 10),
        (1, 4, minute(40), None, 2, 20),
        (2, None, minute(10), None, 0, 0),
    ]


def test_audit_stops_a_run(spark, tables, scratch):
    events = [event(i, 1, "view", minute(0)) for i in range(3)] + [event(2, 5, "view", minute(0))]
    folder = tables(app_events=events, users=[(1, " de", 4, DAY, DAY)], countries=[(4, "DE", "Germany")])
    report = {r.check_name: tuple(r)[1:] for r in audit.audit_tables(spark, folder).collect()}
    assert report == {
        "event_user": (4, 1, False),
        "payment_user": (0, 0, True),
        "profile_market": (1, 0, True),
        "market_code": (1, 0, True),
        "event_time": (4, 0, True),
        "event_copies": (3, 1, False),
        "raw_line": (0, 0, True),
    }
    with pytest.raises(audit.AuditFailed, match="event_copies .1 of 3., event_user .1 of 4."):
        main(["audit_tables", folder, "--out", f"{scratch}/report", "--gate"])
    assert spark.read.parquet(f"{scratch}/report").count() == 7
    audit.require_passed(audit.audit_tables(spark, folder, allowed=0.5))


def test_erasing_twice_removes_nothing_more(spark, tables, scratch):
    lines = [
        ("\t7 ", "view", "bad time", "1", DAY, "a"),
        ("7", "view", "2026-03-01 09:00:00", "1", DAY, "a"),
        ("8", "view", "2026-03-01 09:00:00", "1", DAY, "a"),
        ("8", "view", "2026-03-01 09:00:00", "1", DAY, "b"),
        ("7x", "view", "2026-03-01 09:00:00", "1", DAY, "b"),
        (None, "view", "2026-03-01 09:00:00", "1", DAY, "b"),
    ]
    events = [event(1, 7, "view", DAY), event(2, None, "view", DAY), event(3, 8, "view", DAY)]
    folder = tables(raw_events=lines, app_events=events, users=[(7, None, None, DAY, DAY)] * 2)
    gone = spark.createDataFrame([(7,), (7,), (None,), (1 << 40,)], "user_id bigint")
    report = maintenance.erase_users(spark, folder, gone, f"{scratch}/new")
    assert {r.table_name: (r.removed, r.kept) for r in report.collect()} == {
        "raw_events": (2, 4),
        "valid_events": (1, 1),
        "quarantine": (1, 2),
        "app_events": (1, 2),
        "payments": (0, 0),
        "users": (2, 0),
    }
    new = RunTables(spark, f"{scratch}/new")
    left = {n: new.read(n, SCHEMAS[n]) for n in ("raw_events", "app_events", "payments", "users")}
    assert sorted(r.event_id for r in left["app_events"].collect()) == [2, 3]
    again = erase_users(RunTables(spark, f"{scratch}/again"), left, gone)
    assert {r.table_name: (r.removed, r.kept) for r in again.collect()} == {
        r.table_name: (0, r.kept) for r in report.collect()
    }


def test_return_predictions_rank_users(spark, sf001):
    found = usage.predict_returning_users(spark, sf001).toPandas()
    came, stayed_away = found[found.returned], found[~found.returned]
    rank = found.return_probability.rank()
    pairs = len(came) * len(stayed_away)
    assert (rank[found.returned].sum() - len(came) * (len(came) + 1) / 2) / pairs >= 0.6
    assert found.user_id.is_unique and found.return_probability.between(0, 1).all()
    assert abs(found.return_probability.mean() - found.returned.mean()) < 0.05


def test_return_predictions_do_not_look_ahead(spark, sf0001, tables, scratch):
    at = dt.datetime(2026, 3, 25)
    events = enrichment.dedupe_app_events(spark, sf0001).select("user_id", "event_ts").dropna()
    earlier = events.filter("event_ts < '2026-03-25'")
    model = learn_return_model(events, at, f"{scratch}/model")
    chances = {r.user_id: r.return_probability for r in predict_returns(events, at, model).collect()}
    again = learn_return_model(earlier, at, f"{scratch}/again")
    for row in predict_returns(earlier, at, again).collect():
        assert not row.returned and abs(row.return_probability - chances[row.user_id]) < 1e-6
    for row in usage.predict_returning_users(spark, sf0001, at, f"{scratch}/model").collect():
        assert abs(row.return_probability - chances[row.user_id]) < 1e-9
    assert usage.predict_returning_users(spark, tables()).count() == 0
