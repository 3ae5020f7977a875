"""Graph jobs: identity clusters over shared wallets and co-purchase structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import graph as ops
from shoplane.sources.tables import ShopTables


def account_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.account_identity_clusters(t.shop_order, t.order_request)


def copurchase_product_clusters(spark: SparkSession, base: str) -> DataFrame:
    return ops.copurchase_product_clusters(ShopTables(spark, base).order_line)


def category_pair_copurchase(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.category_pair_copurchase(t.order_line, t.shop_order, t.product_link)
