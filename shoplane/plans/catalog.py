"""Catalog upkeep jobs: listings, integrity checks and deletions written to new folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane import schemas
from shoplane.operators import catalog as ops
from shoplane.operators import repair
from shoplane.operators.reports import category_statistics
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.documents import write_table
from shoplane.sources.tables import ShopTables


def write_tables(
    spark: SparkSession, job: str, tables: dict[str, DataFrame], root: str | None = None
) -> dict[str, DataFrame]:
    """Write each table into one new run folder (or ``root``) and return them read back with their schemas."""
    root = root or new_run_dir(spark, job)
    out = {}
    for name, df in tables.items():
        path = f"{root}/{name}.parquet"
        write_table(df.select(*schemas.TABLES[name].fieldNames()), path)
        out[name] = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return out


def list_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.list_catalog(t.shop_product, t.shop_category, t.product_link)


def catalog_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.catalog_integrity_report(t.shop_product, t.shop_category, t.product_link, t.order_line, t.shop_order)


def duplicate_category_names(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.duplicate_category_names(t.shop_category, t.product_link)


def delete_products(spark: SparkSession, base: str, names: DataFrame) -> DataFrame:
    """Remove the named products, their links and order lines; write the three new tables."""
    t = ShopTables(spark, base)
    product, link, line = ops.delete_products(t.shop_product, t.product_link, t.order_line, names)
    written = write_tables(spark, "delete_products", {"shop_product": product, "product_link": link, "order_line": line})
    return written["shop_product"]


def delete_categories(spark: SparkSession, base: str, names: DataFrame) -> DataFrame:
    """Remove the first category of each name and its links; write both new tables."""
    t = ShopTables(spark, base)
    category, link = ops.delete_categories(t.shop_category, t.product_link, names)
    written = write_tables(spark, "delete_categories", {"shop_category": category, "product_link": link})
    return written["shop_category"]


def unlink_categories(spark: SparkSession, base: str, link_ids: DataFrame) -> DataFrame:
    """Remove the listed links and write the new link table."""
    t = ShopTables(spark, base)
    written = write_tables(spark, "unlink_categories", {"product_link": ops.unlink_categories(t.product_link, link_ids)})
    return written["product_link"]


def purge_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Empty categories, products, links and order lines; order headers stay as stored."""
    t = ShopTables(spark, base)
    product, category, link, line = ops.purge_catalog(t.shop_product, t.shop_category, t.product_link, t.order_line)
    written = write_tables(
        spark,
        "purge_catalog",
        {"shop_product": product, "shop_category": category, "product_link": link, "order_line": line},
    )
    counts = [
        written[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in ("shop_product", "shop_category", "product_link", "order_line")
    ]
    counts.append(t.shop_order.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit("shop_order").alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def category_sales_by_normal_name(spark: SparkSession, base: str) -> DataFrame:
    """Delivered units per category normal name, adding up spellings that differ in case or spaces."""
    t = ShopTables(spark, base)
    ranked = category_statistics(t.shop_category, t.product_link, t.order_line, t.shop_order)
    return ops.category_sales_by_normal_name(t.shop_category, ranked)


def catalog_repair(spark: SparkSession, base: str) -> DataFrame:
    """Merge categories that differ only in spelling and mend the links; write both tables, return what was done to each link."""
    t = ShopTables(spark, base)
    actions = checkpoint(repair.repair_links(t.shop_category, t.shop_product, t.product_link))
    remaining = repair.merged_categories(t.shop_category).filter("category_id = remaining_id")
    write_tables(
        spark,
        "catalog_repair",
        {
            "shop_category": t.shop_category.join(remaining, "category_id", "left_semi"),
            "product_link": actions.filter(F.col("category_id").isNotNull()),
        },
    )
    return actions
