"""Estimates and samples as jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import sketches as ops
from shoplane.sources.tables import ShopTables


def approx_distinct_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.approx_distinct_buyers_per_product(t.order_line, t.shop_order)


def approx_order_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_order_price_quantiles(ShopTables(spark, base).shop_order)


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    return ops.heavy_hitter_products(ShopTables(spark, base).order_line)


def stratified_order_sample(spark: SparkSession, base: str) -> DataFrame:
    return ops.stratified_order_sample(ShopTables(spark, base).shop_order)
