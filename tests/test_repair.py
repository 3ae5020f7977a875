"""Catalog repair against expected-result SQL, and what must hold afterwards."""

from __future__ import annotations

from conftest import assert_same_rows

from shoplane.operators import catalog as catalog_ops
from shoplane.operators import repair
from shoplane.plans import catalog
from shoplane.sources.tables import ShopTables


def test_repair_matches_sql(spark, base, duck):
    assert_same_rows(catalog.catalog_repair(spark, base), duck, repair.CATALOG_REPAIR_SQL)


def test_a_second_repair_changes_nothing(spark, base):
    t = ShopTables(spark, base)
    # Links to a product and a category that do not exist, and a link entered twice, made up for the test.
    links = t.product_link.unionByName(
        spark.createDataFrame([(10**9, 10**9, 1), (10**9 + 1, 1, 10**9), (10**9 + 2, 7, 1), (10**9 + 3, 7, 1)], t.product_link.schema)
    )
    done = repair.repair_links(t.shop_category, t.shop_product, links)
    actions = {r.action for r in done.collect()}
    assert actions == {"dangling", "repeated", "moved", "kept"}
    kept = repair.merged_categories(t.shop_category).filter("category_id = remaining_id")
    categories = t.shop_category.join(kept, "category_id", "left_semi")
    remaining = done.filter("category_id is not null").select("link_id", "product_id", "category_id")
    assert {r.action for r in repair.repair_links(categories, t.shop_product, remaining).collect()} == {"kept"}
    assert catalog_ops.duplicate_category_names(categories, remaining).count() == 0
    report = catalog_ops.catalog_integrity_report(t.shop_product, categories, remaining, t.order_line, t.shop_order)
    assert report.filter("kind in ('duplicate_link', 'dangling_link')").count() == 0
