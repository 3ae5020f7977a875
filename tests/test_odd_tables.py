"""The brute-force and expected-result SQL checks again, on the small tables with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from feed_simulation import parse
from lifecycle_simulation import simulate
from shoplane.operators import feeds as feed_ops
from shoplane.operators import lifecycle as lifecycle_ops
from shoplane.operators import orders as order_ops
from shoplane.operators import reports as report_ops
from shoplane.operators import users as user_ops
from shoplane.plans import feeds, lifecycle, orders, reports, users
from shoplane.schemas import TABLES


@pytest.fixture(scope="module")
def odd_base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_base):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd_base, name + '.parquet')}')")
    yield con
    con.close()


CASES = [
    (reports.product_statistics, report_ops.PRODUCT_STATISTICS_SQL),
    (reports.category_statistics, report_ops.CATEGORY_STATISTICS_SQL),
    (reports.customer_order_summary, report_ops.CUSTOMER_ORDER_SUMMARY_SQL),
    (orders.validate_orders, order_ops.VALIDATE_ORDERS_SQL),
    (orders.order_intake, order_ops.ORDER_INTAKE_SQL),
    (feeds.validate_catalog_feed, feed_ops.VALIDATE_CATALOG_FEED_SQL),
    (feeds.catalog_feed_verdicts, feed_ops.CATALOG_FEED_VERDICTS_SQL),
    (lifecycle.order_event_verdicts, lifecycle_ops.ORDER_EVENT_VERDICTS_SQL),
    (lifecycle.order_event_replay, lifecycle_ops.ORDER_EVENT_REPLAY_SQL),
    (users.account_request_processing, user_ops.ACCOUNT_REQUEST_PROCESSING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_expected_sql(spark, odd_base, odd_duck, fn, sql):
    assert_same_rows(fn(spark, odd_base), odd_duck, sql)


def test_odd_lifecycle_matches_simulation(spark, odd_base, odd_duck):
    orders_in = {
        r[0]: dict(price=r[1], status=r[2], customer_account=r[3], paid=r[4], courier_account=r[5])
        for r in odd_duck.execute(
            "SELECT order_id, price, status, customer_account, paid, courier_account FROM shop_order"
        ).fetchall()
    }
    events = odd_duck.execute("SELECT seq, kind, order_id, account, balance FROM order_event").fetchall()
    want, _ = simulate(events, orders_in)
    got = {r.seq: (r.kind, r.order_id, r.accepted, r.error) for r in lifecycle.order_event_verdicts(spark, odd_base).collect()}
    assert got == want


def test_odd_feed_parsing_matches_python_csv(spark, odd_base, odd_duck):
    got = {(r.feed_id, r.line_no): (r.n_fields, r.categories, r.name, r.price) for r in feeds.read_catalog_feed(spark, odd_base).collect()}
    want = {}
    for feed_id, line_no, line in odd_duck.execute("SELECT feed_id, line_no, line FROM feed_line").fetchall():
        f = parse(line)
        want[(feed_id, line_no)] = (None if f is None else len(f), *[(f[i] if f is not None and len(f) > i else None) for i in range(3)])
    assert got == want
