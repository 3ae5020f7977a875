"""Reports against expected-result SQL on the sf0.01 tables, plus their laws."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from shoplane.operators import reports as ops
from shoplane.plans import reports as jobs

CASES = [
    ("product_statistics", ops.PRODUCT_STATISTICS_SQL),
    ("category_statistics", ops.CATEGORY_STATISTICS_SQL),
    ("order_line_counts", ops.ORDER_LINE_COUNTS_SQL),
    ("top_products_by_units", ops.TOP_PRODUCTS_BY_UNITS_SQL),
    ("daily_sales_by_category", ops.DAILY_SALES_BY_CATEGORY_SQL),
    ("monthly_revenue", ops.MONTHLY_REVENUE_SQL),
    ("customer_order_summary", ops.CUSTOMER_ORDER_SUMMARY_SQL),
    ("order_status_funnel", ops.ORDER_STATUS_FUNNEL_SQL),
    ("product_price_bands", ops.PRODUCT_PRICE_BANDS_SQL),
    ("settle_payouts", ops.SETTLE_PAYOUTS_SQL),
    ("courier_delivery_summary", ops.COURIER_DELIVERY_SUMMARY_SQL),
    ("orders_to_deliver", ops.ORDERS_TO_DELIVER_SQL),
    ("orders_with_repeated_products", ops.ORDERS_WITH_REPEATED_PRODUCTS_SQL),
    ("orders_by_unknown_users", ops.ORDERS_BY_UNKNOWN_USERS_SQL),
    ("order_price_audit", ops.ORDER_PRICE_AUDIT_SQL),
    ("stalled_paid_orders", ops.STALLED_PAID_ORDERS_SQL),
    ("user_directory", ops.USER_DIRECTORY_SQL),
    ("export_report_json", ops.EXPORT_REPORT_JSON_SQL),
    ("repeat_buyer_rate", ops.REPEAT_BUYER_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_expected_sql(spark, base, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, base), duck, sql)


def test_product_statistics_conserves_units(spark, base, duck):
    stats = jobs.product_statistics(spark, base)
    total = stats.agg(F.sum(F.col("sold") + F.col("waiting"))).first()[0]
    want = duck.execute(
        "SELECT sum(quantity) FROM order_line l JOIN shop_order o USING (order_id) "
        "JOIN shop_product p USING (product_id)"
    ).fetchall()[0][0]
    assert total == want


def test_report_document_is_sorted_compact_json(spark, base):
    doc = jobs.export_report_json(spark, base).first()["document"]
    assert ", " not in doc[:50] and doc.startswith('{"statistics":[{"name":')
    entries = json.loads(doc)["statistics"]
    assert [list(e) for e in entries[:1]] == [["name", "sold", "waiting"]]
    names = [e["name"] for e in entries]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
    rows = {r["name"]: (r["sold"], r["waiting"]) for r in jobs.product_statistics(spark, base).collect()}
    assert {e["name"]: (e["sold"], e["waiting"]) for e in entries} == rows


def test_category_report_ties_use_binary_name_order(spark):
    cats = spark.createDataFrame([(1, "Aisle2"), (2, "Aisle10"), (3, "Aisle10"), (4, "Zed")], "category_id long, name string")
    links = spark.createDataFrame([(1, 10, 4)], "link_id long, product_id long, category_id long")
    lines = spark.createDataFrame([(1, 100, 10, 3)], "line_id long, order_id long, product_id long, quantity long")
    orders = spark.createDataFrame([(100, "COMPLETE")], "order_id long, status string")
    got = [tuple(r) for r in ops.category_statistics(cats, links, lines, orders).orderBy("position").collect()]
    assert got == [(1, 4, "Zed", 3), (2, 2, "Aisle10", 0), (3, 3, "Aisle10", 0), (4, 1, "Aisle2", 0)]


def test_payout_of_179_leaves_one(spark):
    orders = spark.createDataFrame(
        [(1, 179.0, "COMPLETE", "0xabc"), (2, 50.0, "CREATED", None)],
        "order_id long, price double, status string, courier_account string",
    )
    got = [tuple(r) for r in ops.settle_payouts(orders).collect()]
    assert got == [(1, "0xabc", 179, 143, 35, 1)]


def test_read_shop_tables_matches_expected_sql(spark, base, duck):
    from shoplane.sources.tables import READ_SHOP_TABLES_SQL, read_shop_tables

    assert_same_rows(read_shop_tables(spark, base), duck, READ_SHOP_TABLES_SQL)


def test_flagship_plan_prunes_columns_and_aggregates_before_the_shuffle(spark, base):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.product_statistics(spark, base).explain(mode="formatted")
    plan = out.getvalue()
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_products_are_grouped_after_lines_are_dealt_out(spark, base):
    from shoplane.plans import reports

    plan = reports.orders_with_repeated_products(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_daily_sales_deal_lines_out_by_their_number(spark, base, monkeypatch):
    monkeypatch.setattr("shoplane.functions.dealing.ROWS_PER_TASK", 5_000)
    plan = jobs.daily_sales_by_category(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L, 11\), REPARTITION_BY_NUM", plan)) == 2
