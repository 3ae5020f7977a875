"""Tables that grow by additions, and tables stored by month."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

from conftest import assert_same_rows, data_dir

from shoplane.operators import sales
from shoplane.plans import feeds, orders, reports
from shoplane.schemas import TABLES
from shoplane.sources.additions import GrowingTables, MonthlyTable
from shoplane.sources.tables import ShopTables


def new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="additions-"), "run")


def written_rows(spark, root: str, table: str) -> int:
    """Rows of a table that lie under ``root``, whoever reads them."""
    return sum(spark.read.parquet(f).count() for f in GrowingTables(spark, root).folders()[table] if f.startswith(root))


def test_only_new_rows_are_written(spark, base):
    t = ShopTables(spark, base)
    root = new_folder()
    verdicts, placed = orders.run_order_intake(t, "intake", root)
    accepted = verdicts.filter("accepted").count()
    assert written_rows(spark, root, "shop_order") == accepted > 0
    after = t.replace(**placed)
    assert after.shop_order.count() == t.shop_order.count() + accepted
    assert after.order_line.exceptAll(t.order_line).count() == written_rows(spark, root, "order_line") > 0
    root = new_folder()
    _, catalog = feeds.run_feed_load(t, "feeds", root=root)
    assert t.replace(**catalog).shop_product.count() == t.shop_product.count() + written_rows(spark, root, "shop_product")


def test_additions_are_seen_whole_or_not_at_all(spark):
    t = ShopTables(spark, data_dir("sf0.001"))
    tables = GrowingTables(spark, new_folder()).start(t.folders("shop_product", "product_link"))
    stored = tables.read("shop_product").count()
    rows = {"shop_product": t.shop_product.limit(3), "product_link": t.product_link.limit(2)}
    # An addition that stops before its commit leaves rows behind that nobody reads.
    rows["shop_product"].write.parquet(f"{tables.new_folder()}/shop_product")
    assert tables.read("shop_product").count() == stored
    assert tables.add("more", rows) == tables.add("more", rows) == 1
    assert tables.read("shop_product").count() == stored + 3
    assert tables.read("shop_product", version=0).count() == stored


def test_order_versions_grow_by_month_and_stay_readable(spark):
    base, run = data_dir("sf0.001"), new_folder()
    found = sorted(orders.order_table_versions(spark, base, run).collect())
    requests = [r for r in orders.order_intake(spark, base).collect() if r.accepted]
    times = {r.seq: r.ts for r in ShopTables(spark, base).order_request.collect()}
    per_month = Counter(times[r.seq].date().replace(day=1) for r in requests)
    assert [(r.month, r.added_orders) for r in found[1:]] == sorted(per_month.items())
    tables = GrowingTables(spark, run)
    for before, row in zip(found, found[1:]):
        assert (row.orders, row.lines) == (before.orders + row.added_orders, before.lines + row.added_lines)
    for row in (found[0], found[5], found[-1]):
        own = tables.read("shop_order", row.version).collect()
        assert (row.orders, row.lines) == (len(own), tables.read("order_line", row.version).count())
        assert abs(row.value - sum(r.price for r in own)) < 0.01
    newest = tables.read("shop_order")
    assert newest.select("order_id").distinct().count() == newest.count()
    assert tables.read("order_line").join(newest, "order_id", "left_anti").count() == 0
    assert sorted(orders.order_table_versions(spark, base, run).collect()) == found


def test_sales_facts_match_sql_and_add_up(spark, base, duck):
    facts = reports.sales_fact_table(spark, base)
    assert_same_rows(facts, duck, sales.SALES_FACT_SQL)
    prices = {r.order_id: r.price for r in ShopTables(spark, base).shop_order.collect()}
    for row in facts.groupBy("order_id").agg({"amount": "sum"}).collect():
        assert row[1] is None or abs(row[1] - prices[row.order_id]) < 1e-6 * max(prices[row.order_id], 1)


def test_a_second_run_replaces_months_and_one_is_read_alone(spark):
    base, folder = data_dir("sf0.001"), new_folder()
    first = reports.sales_fact_table(spark, base, folder)
    rows = sorted(first.collect(), key=repr)
    assert sorted(reports.sales_fact_table(spark, base, folder).collect(), key=repr) == rows
    table = MonthlyTable(spark, folder)
    month = sorted(table.months())[2]
    alone = table.read(sales.SALES_SCHEMA, month)
    assert sorted(alone.collect(), key=repr) == [r for r in rows if f"{r.month:%Y-%m}" == month]
    assert {f.split("part=")[1].split("/")[0] for f in alone.inputFiles()} == {month}
    table.replace(alone)
    assert list(table.months()) == [month] and sorted(first.collect(), key=repr) == rows


def test_sales_lines_are_dealt_out_by_their_number(spark, base, monkeypatch):
    monkeypatch.setattr("shoplane.functions.dealing.ROWS_PER_TASK", 5_000)
    t = ShopTables(spark, base)
    facts = sales.sales_facts(t.order_line, t.shop_order, t.shop_product, t.product_link, t.shop_category, t.shop_user)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L, 11\), REPARTITION_BY_NUM", plan)) == 3


def test_wide_sales_lines_are_shuffled_and_sorted_by_no_product(spark, base):
    t = ShopTables(spark, base)
    facts = sales.sales_facts(t.order_line, t.shop_order, t.shop_product, t.product_link, t.shop_category, t.shop_user)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"(\w+Join) \[(\w+)#", plan).groups() == ("ShuffledHashJoin", "order_id")


def test_sales_lines_of_gone_repeated_and_unknown_products(spark):
    def rows(table: str, *values: tuple):
        return spark.createDataFrame(values, TABLES[table])

    at = dt.datetime(2025, 3, 4)
    facts = sales.sales_facts(
        rows("order_line", (1, 1, 10, 2), (2, 1, 11, 1), (3, 1, None, 1), (4, 2, 12, 1), (5, 3, 10, 1), (6, None, 10, 1)),
        rows("shop_order", (1, 30.0, "CREATED", at, "A@x.test", None, False, None), (2, 5.0, "CREATED", at, None, None, False, None)),
        rows("shop_product", (10, "cup", 5.0), (12, "pan", 1.0), (12, "pot", 3.0), (None, "jar", 9.0)),
        rows("product_link", (1, 10, 1), (2, 10, 1), (3, 11, 2), (4, 11, 1), (5, None, 1), (6, 10, 9)),
        rows("shop_category", (1, "Kitchen"), (2, "Bath")),
        rows("shop_user", (7, "a@X.test", "A", "B", "customer")),
    )
    found = facts.select("line_id", "user_id", "product_name", "categories", "amount").collect()
    assert sorted((tuple(r) for r in found), key=str) == [
        (1, 7, "cup", ["Kitchen"], 30.0),
        (2, 7, None, ["Bath", "Kitchen"], 0.0),
        (3, 7, None, [], 0.0),
        (4, None, "pan", [], 1.25),
        (4, None, "pot", [], 3.75),
    ]
