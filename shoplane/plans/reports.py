"""Sales reports as jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import reports as ops
from shoplane.operators import sales
from shoplane.session import new_run_dir
from shoplane.sources.additions import MonthlyTable
from shoplane.sources.documents import report_document, write_document, write_document_parts
from shoplane.sources.tables import ShopTables


def product_statistics(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.product_statistics(t.order_line, t.shop_order, t.shop_product)


def product_statistics_document(spark: SparkSession, base: str) -> DataFrame:
    """The product report as one document ``{"statistics": [{name, sold, waiting}, ...]}`` sorted by name."""
    stats = product_statistics(spark, base)
    return report_document(stats, "statistics", ["name"], ["name", "sold", "waiting"])


def product_statistics_report(spark: SparkSession, base: str) -> DataFrame:
    """Compute the product report, publish ``{"statistics": [...]}`` sorted by name and return its rows.

    The document is written by many tasks, one entry per line, so its size is
    not limited by what one task or one row can hold.
    """
    stats = product_statistics(spark, base).select("name", "sold", "waiting")
    write_document_parts(
        stats, "statistics", ["name"], new_run_dir(spark, "product_statistics_report"), entry_cols=["name", "sold", "waiting"]
    )
    return stats


def export_report_json(spark: SparkSession, base: str) -> DataFrame:
    """Publish the product report document and return it as one row."""
    doc = product_statistics_document(spark, base)
    write_document(doc, new_run_dir(spark, "export_report_json"))
    return doc


def category_statistics(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.category_statistics(t.shop_category, t.product_link, t.order_line, t.shop_order)


def category_statistics_report(spark: SparkSession, base: str) -> DataFrame:
    """Rank categories, publish ``{"statistics": [names in position order]}`` and return the ranking."""
    ranked = category_statistics(spark, base)
    write_document_parts(
        ranked, "statistics", ["position"], new_run_dir(spark, "category_statistics_report"), value_col="name"
    )
    return ranked


def order_line_counts(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.order_line_counts(t.order_line, t.shop_order, t.shop_product)


def top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.top_products_by_units(t.order_line, t.shop_order, t.shop_product)


def daily_sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.daily_sales_by_category(t.order_line, t.shop_order, t.product_link, t.shop_category)


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return ops.monthly_revenue(ShopTables(spark, base).shop_order)


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.customer_order_summary(t.shop_order, t.order_line, t.shop_user)


def order_status_funnel(spark: SparkSession, base: str) -> DataFrame:
    return ops.order_status_funnel(ShopTables(spark, base).shop_order)


def product_price_bands(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.product_price_bands(t.shop_product, t.order_line, t.shop_order)


def settle_payouts(spark: SparkSession, base: str) -> DataFrame:
    return ops.settle_payouts(ShopTables(spark, base).shop_order)


def courier_delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.courier_delivery_summary(t.shop_order, t.order_line)


def orders_to_deliver(spark: SparkSession, base: str) -> DataFrame:
    return ops.orders_to_deliver(ShopTables(spark, base).shop_order)


def orders_with_repeated_products(spark: SparkSession, base: str) -> DataFrame:
    return ops.orders_with_repeated_products(ShopTables(spark, base).order_line)


def orders_by_unknown_users(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.orders_by_unknown_users(t.shop_order, t.shop_user)


def order_price_audit(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.order_price_audit(t.shop_order, t.order_line, t.shop_product)


def stalled_paid_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.stalled_paid_orders(ShopTables(spark, base).shop_order)


def user_directory(spark: SparkSession, base: str) -> DataFrame:
    return ops.user_directory(ShopTables(spark, base).shop_user)


def repeat_buyer_rate(spark: SparkSession, base: str) -> DataFrame:
    return ops.repeat_buyer_rate(ShopTables(spark, base).shop_order)


def sales_fact_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Store the wide sales table by month in ``folder``; a repeated run replaces its months. Returns all months."""
    t = ShopTables(spark, base)
    facts = sales.sales_facts(t.order_line, t.shop_order, t.shop_product, t.product_link, t.shop_category, t.shop_user)
    table = MonthlyTable(spark, folder or new_run_dir(spark, "sales_fact_table"))
    table.replace(facts)
    return table.read(sales.SALES_SCHEMA)
