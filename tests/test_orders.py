"""Order intake against expected-result SQL, laws of placing and hand-made requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import assert_same_rows
from shoplane import schemas
from shoplane.operators import orders as ops
from shoplane.plans import orders


def test_validate_orders_matches_expected_sql(spark, base, duck):
    assert_same_rows(orders.validate_orders(spark, base), duck, ops.VALIDATE_ORDERS_SQL)


def test_placed_orders_are_dense_priced_and_in_seq_order(spark, base, duck):
    placed = orders.place_orders(spark, base).collect()
    stored_max = duck.execute("SELECT max(order_id) FROM shop_order").fetchall()[0][0]
    ids = sorted(r.order_id for r in placed)
    assert ids == list(range(stored_max + 1, stored_max + 1 + len(placed)))
    by_time = [r.order_id for r in sorted(placed, key=lambda r: r.order_id)]
    assert by_time == ids
    lines = orders.explode_order_lines(spark, base)
    prices = spark.read.parquet(f"{base}/shop_product.parquet").select(
        "product_id", F.col("price").cast("decimal(18,2)").alias("unit")
    )
    totals = {
        r.order_id: r.total
        for r in lines.join(prices, "product_id").groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit")).alias("total")).collect()
    }
    for r in placed:
        assert totals.get(r.order_id, Decimal("0")) == r.price
        assert r.status == "CREATED" and r.paid is False and r.courier_account is None


def test_order_intake_counts(spark, base, duck):
    verdicts = orders.order_intake(spark, base)
    n = duck.execute("SELECT count(DISTINCT seq) FROM order_request").fetchall()[0][0]
    assert verdicts.count() == n
    assert verdicts.filter("accepted AND order_id IS NULL").count() == 0
    assert verdicts.filter("NOT accepted AND order_id IS NOT NULL").count() == 0


def test_hand_made_requests(spark):
    # Made-up order requests, one per rule, with a made-up wallet account.
    t0 = dt.datetime(2025, 1, 1)
    acct = "0x" + "ab" * 20
    rows = [
        (1, None, acct),
        (2, [(None, None)], acct),
        (3, [("1", "1"), ("1", None)], acct),
        (4, [("x", "1")], acct),
        (5, [("-1", "1")], acct),
        (6, [("1", "x")], acct),
        (7, [("1", "2.7")], acct),
        (8, [("10000000000", "1")], acct),
        (9, [("1", "1")], None),
        (10, [("1", "1")], ""),
        (11, [("1", "1")], "asdasd"),
        (12, [], acct.upper().replace("0X", "")),
        (13, [(" 2 ", "3"), ("1", "2"), ("2", "1")], acct),
        (15, [("2", str(2**63 - 1))] * 20, acct),
        (16, [("1", "1")], acct + "\n"),
        (14, [("1", "1e2"), ("x", "1")], acct),
        (14, [("1", "1e2"), ("x", "1")], acct),
    ]
    reqs = spark.createDataFrame(
        [(s, t0 + dt.timedelta(minutes=s), "u@x.example", [{"id": i, "quantity": q} for i, q in (items or [])] if items is not None else None, a)
         for s, items, a in rows],
        schemas.ORDER_REQUEST,
    )
    products = spark.createDataFrame([(1, "Lamp", 12.5), (2, "Chair", 80.25)], schemas.SHOP_PRODUCT)
    got = {r.seq: r.error for r in ops.validate_orders(reqs, products).collect()}
    assert got == {
        1: "Field requests is missing.",
        2: "Product id is missing for request number 0.",
        3: "Product quantity is missing for request number 1.",
        4: "Invalid product id for request number 0.",
        5: "Invalid product id for request number 0.",
        6: "Invalid product quantity for request number 0.",
        7: "Invalid product quantity for request number 0.",
        8: "Invalid product for request number 0.",
        9: "Field address is missing.",
        10: "Field address is missing.",
        11: "Invalid address.",
        12: None,
        13: None,
        14: "Invalid product quantity for request number 0.",
        15: None,
        16: "Invalid address.",
    }
    existing = spark.createDataFrame([(5, 1.0, "COMPLETE", t0, "a", acct, True, acct)], schemas.SHOP_ORDER)
    placed = {r.seq: r for r in ops.place_orders(ops.validate_orders(reqs, products), existing).collect()}
    assert placed[12].order_id == 6 and placed[12].price == Decimal("0.00")
    assert placed[12].customer_account == "0x" + "ab" * 20
    assert placed[13].order_id == 7 and placed[13].price == 4 * Decimal("80.25") + 2 * Decimal("12.50")
    assert placed[15].order_id == 8 and placed[15].price is None


def test_intake_queries_match_expected_sql(spark, base, duck):
    assert_same_rows(orders.place_orders(spark, base), duck, ops.PLACE_ORDERS_SQL)
    assert_same_rows(orders.explode_order_lines(spark, base), duck, ops.EXPLODE_ORDER_LINES_SQL)
    assert_same_rows(orders.order_intake(spark, base), duck, ops.ORDER_INTAKE_SQL)
    assert_same_rows(orders.order_intake_daily_counts(spark, base), duck, ops.ORDER_INTAKE_DAILY_COUNTS_SQL)
