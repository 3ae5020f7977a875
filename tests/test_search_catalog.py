"""Search, catalog upkeep and order history against expected-result SQL and hand-made cases."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same_rows, rows_of
from shoplane.operators import catalog as catalog_ops
from shoplane.plans import catalog, search


def test_search_terms_ignore_case(spark, base):
    lower = rows_of(search.search_products(spark, base, "ber", "kit"))
    upper = rows_of(search.search_products(spark, base, "BER", "KIT"))
    assert lower == upper and lower


@pytest.fixture()
def tiny_catalog(spark):
    # A made-up catalog with wildcard characters, a backslash and a dangling link.
    products = spark.createDataFrame(
        [(1, "100% Cotton", 5.0), (2, "A_B", 6.0), (3, "back\\slash", 7.0), (4, "Lonely", 8.0), (5, "Cotton Kit", 9.0)],
        "product_id long, name string, price double",
    )
    categories = spark.createDataFrame(
        [(1, "Kitchen"), (2, "Garden"), (3, "Kitchen"), (4, "Empty")], "category_id long, name string"
    )
    links = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 3, 3), (5, 5, 1), (6, 5, 1), (7, 5, 99)],
        "link_id long, product_id long, category_id long",
    )
    return products, categories, links


@pytest.mark.parametrize(
    "name,sql",
    [
        ("list_catalog", catalog_ops.LIST_CATALOG_SQL),
        ("catalog_integrity_report", catalog_ops.CATALOG_INTEGRITY_REPORT_SQL),
        ("duplicate_category_names", catalog_ops.DUPLICATE_CATEGORY_NAMES_SQL),
    ],
)
def test_catalog_reports_match_expected_sql(spark, base, duck, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, base), duck, sql)


def test_deletes_leave_no_orphans(spark):
    products = spark.createDataFrame([(1, "Mug", 2.0), (2, "Pan", 3.0)], "product_id long, name string, price double")
    links = spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "link_id long, product_id long, category_id long")
    lines = spark.createDataFrame([(1, 10, 1, 2), (2, 10, 2, 1)], "line_id long, order_id long, product_id long, quantity long")
    names = spark.createDataFrame([("MUG",), ("nothing",)], "name string")
    p, k, l = catalog_ops.delete_products(products, links, lines, names)
    assert [r.product_id for r in p.collect()] == [2]
    assert [r.link_id for r in k.collect()] == [2]
    assert [r.line_id for r in l.collect()] == [2]
    cats = spark.createDataFrame([(1, "Toys"), (2, "toys"), (3, " Toys ")], "category_id long, name string")
    c, k2 = catalog_ops.delete_categories(cats, links, spark.createDataFrame([("TOYS",)], "name string"))
    assert sorted(r.category_id for r in c.collect()) == [2, 3]
    assert k2.count() == 0


def test_purge_matches_expected_sql(spark, base, duck):
    assert_same_rows(catalog.purge_catalog(spark, base), duck, catalog_ops.PURGE_CATALOG_SQL)


def test_purge_keeps_order_headers(spark, base):
    got = {r.table_name: r.rows for r in catalog.purge_catalog(spark, base).collect()}
    stored = spark.read.parquet(f"{base}/shop_order.parquet").count()
    assert got == {"shop_product": 0, "shop_category": 0, "product_link": 0, "order_line": 0, "shop_order": stored}


def test_category_sales_by_normal_name_matches_expected_sql(spark, base, duck):
    assert_same_rows(catalog.category_sales_by_normal_name(spark, base), duck, catalog_ops.CATEGORY_SALES_BY_NORMAL_NAME_SQL)
    total = sum(r.sold for r in catalog.category_sales_by_normal_name(spark, base).collect())
    from shoplane.plans import reports

    assert total == sum(r.sold for r in reports.category_statistics(spark, base).collect())
