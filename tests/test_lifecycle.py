"""Lifecycle verdicts and replay against a sequential simulation and a scripted scenario."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lifecycle_simulation import simulate
from shoplane import schemas
from shoplane.operators import lifecycle as ops
from shoplane.plans import lifecycle


@pytest.fixture(scope="module")
def logged(duck):
    orders = {
        r[0]: dict(price=r[1], status=r[2], customer_account=r[3], paid=r[4], courier_account=r[5])
        for r in duck.execute(
            "SELECT order_id, price, status, customer_account, paid, courier_account FROM shop_order"
        ).fetchall()
    }
    events = duck.execute("SELECT seq, kind, order_id, account, balance FROM order_event").fetchall()
    return orders, events


def test_verdicts_match_sequential_simulation(spark, base, logged):
    orders, events = logged
    want, _ = simulate(events, orders)
    got = {r.seq: (r.kind, r.order_id, r.accepted, r.error) for r in lifecycle.order_event_verdicts(spark, base).collect()}
    assert got == want


def test_replay_matches_simulation_and_is_idempotent(spark, base, logged):
    orders, events = logged
    _, state = simulate(events, orders)
    replayed = lifecycle.order_event_replay(spark, base)
    got = {r.order_id: (r.status, r.paid, r.courier_account) for r in replayed.collect()}
    assert got == {k: (v["status"], v["paid"], v["courier_account"]) for k, v in state.items()}
    # A second replay can only move orders forward: a pickup logged before the payment
    # is rejected the first time and accepted once the stored order is already paid.
    again = ops.replay_orders(ops.distinct_events(spark.read.parquet(f"{base}/order_event.parquet")), replayed)
    rank = {"CREATED": 0, "PENDING": 1, "COMPLETE": 2}
    first = {r.order_id: r for r in replayed.collect()}
    for r in again.collect():
        assert rank[r.status] >= rank[first[r.order_id].status] and r.paid >= first[r.order_id].paid


@pytest.mark.parametrize("kind", ["pay", "pickup", "deliver"])
def test_one_kind_matches_simulation(spark, base, logged, kind):
    orders, events = logged
    want, _ = simulate([e for e in events if e[1] == kind], orders)
    fn = {"pay": lifecycle.apply_payments, "pickup": lifecycle.apply_pickups, "deliver": lifecycle.apply_deliveries}[kind]
    got = {r.seq: (r.kind, r.order_id, r.accepted, r.error) for r in fn(spark, base).collect()}
    assert got == want


# Made-up wallet accounts for the scripted scenario.
CUSTOMER = "0x" + "a" * 40
COURIER = "0x" + "c" * 40
STRANGER = "0x" + "b" * 40


def _script(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (1, "pay", None, CUSTOMER, Decimal("500")),
        (2, "pickup", "-1", COURIER, None),
        (3, "deliver", "x", CUSTOMER, None),
        (4, "pickup", "10000000000", COURIER, None),
        (5, "pickup", "1", None, None),
        (6, "pickup", "1", "", None),
        (7, "pickup", "1", "aaaa", None),
        (8, "pickup", "1", COURIER, None),
        (9, "deliver", "1", CUSTOMER, None),
        (10, "pay", "1", CUSTOMER, Decimal("100")),
        (11, "pay", "1", STRANGER, Decimal("500")),
        (12, "pay", " 01 ", CUSTOMER.upper().replace("0X", ""), Decimal("179.00")),
        (13, "pay", "1", CUSTOMER, Decimal("500")),
        (14, "pickup", "1", COURIER.upper().replace("0X", "0x"), None),
        (15, "deliver", "1", STRANGER, None),
        (16, "pickup", "1", STRANGER, None),
        (17, "deliver", "1", CUSTOMER, None),
        (18, "pickup", "1", COURIER, None),
        (19, "pay", "2", None, None),
        (19, "pay", "2", None, None),
    ]
    events = spark.createDataFrame(
        [(s, t0 + dt.timedelta(hours=s), k, o, a, b) for s, k, o, a, b in rows], schemas.ORDER_EVENT
    )
    orders = spark.createDataFrame(
        [
            (1, 179.0, "CREATED", t0, "c@x.example", CUSTOMER, False, None),
            (2, 386.2, "CREATED", t0, "c@x.example", CUSTOMER, False, None),
        ],
        schemas.SHOP_ORDER,
    )
    return events, orders


def test_scripted_lifecycle(spark):
    events, orders = _script(spark)
    got = {r.seq: r.error for r in ops.judge_events(ops.distinct_events(events), orders).collect()}
    assert got == {
        1: "Missing order id.",
        2: "Invalid order id.",
        3: "Invalid order id.",
        4: "Invalid order id.",
        5: "Missing address.",
        6: "Missing address.",
        7: "Invalid address.",
        8: "Transfer not complete.",
        9: "Invalid order id.",
        10: "Insufficient funds.",
        11: "Invalid customer account.",
        12: None,
        13: "Transfer already complete.",
        14: None,
        15: "Invalid customer account.",
        16: "Invalid order id.",
        17: None,
        18: "Invalid order id.",
        19: "Insufficient funds.",
    }
    state = {r.order_id: (r.status, r.paid, r.courier_account) for r in ops.replay_orders(ops.distinct_events(events), orders).collect()}
    assert state == {1: ("COMPLETE", True, COURIER), 2: ("CREATED", False, None)}
    times = ops.fulfilment_times(ops.distinct_events(events), orders).collect()
    assert [(r.order_id, r.hours_to_deliver) for r in times] == [(1, 5.0)]


def test_summary_counts_every_request(spark, base, duck):
    total = sum(r.events for r in lifecycle.event_verdict_summary(spark, base).collect())
    assert total == duck.execute("SELECT count(DISTINCT seq) FROM order_event").fetchall()[0][0]


def test_status_changes_agree_with_replay(spark, base):
    changes = lifecycle.order_status_changes(spark, base)
    unchanged = changes.filter(
        (F.col("new_status") == F.col("old_status")) & (F.col("new_paid") == F.col("old_paid"))
    ).count()
    assert changes.count() > 0 and unchanged == 0


@pytest.mark.parametrize(
    "name,sql",
    [
        ("order_event_verdicts", ops.ORDER_EVENT_VERDICTS_SQL),
        ("apply_payments", ops.APPLY_PAYMENTS_SQL),
        ("apply_pickups", ops.APPLY_PICKUPS_SQL),
        ("apply_deliveries", ops.APPLY_DELIVERIES_SQL),
        ("order_event_replay", ops.ORDER_EVENT_REPLAY_SQL),
        ("event_verdict_summary", ops.EVENT_VERDICT_SUMMARY_SQL),
        ("order_fulfilment_times", ops.ORDER_FULFILMENT_TIMES_SQL),
        ("order_status_changes", ops.ORDER_STATUS_CHANGES_SQL),
        ("foreign_account_attempts", ops.FOREIGN_ACCOUNT_ATTEMPTS_SQL),
    ],
)
def test_lifecycle_queries_match_expected_sql(spark, base, duck, name, sql):
    from conftest import assert_same_rows

    assert_same_rows(getattr(lifecycle, name)(spark, base), duck, sql)


def test_courier_pickup_latency_matches_expected_sql(spark, base, duck):
    from conftest import assert_same_rows

    assert_same_rows(lifecycle.courier_pickup_latency(spark, base), duck, ops.COURIER_PICKUP_LATENCY_SQL)
