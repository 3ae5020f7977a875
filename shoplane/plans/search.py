"""Catalog search jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import search as ops
from shoplane.session import new_run_dir
from shoplane.sources.documents import write_document
from shoplane.sources.tables import ShopTables


def search_products(spark: SparkSession, base: str, name: str = "", category: str = "") -> DataFrame:
    t = ShopTables(spark, base)
    return ops.search_products(t.shop_product, t.shop_category, t.product_link, name, category)


def search_categories(spark: SparkSession, base: str, name: str = "", category: str = "") -> DataFrame:
    t = ShopTables(spark, base)
    return ops.search_categories(t.shop_product, t.shop_category, t.product_link, name, category)


def catalog_search(spark: SparkSession, base: str, name: str = "", category: str = "") -> DataFrame:
    """Answer one search; its JSON document (keys categories, products) is written beside the run."""
    t = ShopTables(spark, base)
    response = ops.catalog_search(t.shop_product, t.shop_category, t.product_link, name, category)
    write_document(ops.search_document(response), new_run_dir(spark, "catalog_search"))
    return response
