"""Catalog feed jobs: parse, judge, and load uploaded feeds into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import feeds as ops
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.additions import GrowingTables
from shoplane.sources.documents import write_table
from shoplane.sources.feeds import parse_feed_lines, read_feed_files
from shoplane.sources.tables import ShopTables


def read_catalog_feed(spark: SparkSession, base: str) -> DataFrame:
    return parse_feed_lines(ShopTables(spark, base).feed_line).drop("received_at")


def validate_catalog_feed(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.validate_lines(t.feed_line, t.shop_product).select(
        "feed_id", "line_no", "categories", "name", "price", "error"
    )


def catalog_feed_verdicts(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.feed_verdicts(ops.validate_lines(t.feed_line, t.shop_product)).select(
        "feed_id", "accepted", "line_no", "error"
    )


def feed_error_summary(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.feed_error_summary(ops.feed_verdicts(ops.validate_lines(t.feed_line, t.shop_product)))


def compute_feed_load(t: ShopTables, feed_line: DataFrame | None = None) -> dict[str, DataFrame]:
    """Judge and load all feeds in arrival order; returns new rows and per-feed verdicts."""
    lines = t.feed_line if feed_line is None else feed_line
    validated = checkpoint(ops.validate_lines(lines, t.shop_product))
    settled = checkpoint(ops.settle_feeds(validated))
    return ops.load_feeds(validated, settled, t.shop_product, t.shop_category, t.product_link)


def run_feed_load(
    t: ShopTables, job: str, feed_line: DataFrame | None = None, root: str | None = None
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Load the feeds; returns their verdicts and the folders of the catalog tables.

    Only new products, categories and links are written, into a new folder (or ``root``).
    """
    spark = t.spark
    loaded = compute_feed_load(t, feed_line)
    root = root or new_run_dir(spark, job)
    write_table(loaded["feeds"], f"{root}/feed_verdicts.parquet")
    tables = GrowingTables(spark, root).start(t.folders("shop_product", "shop_category", "product_link"))
    products = loaded["products"].withColumn("price", F.col("price").cast("double"))
    tables.add("catalog feeds", {"shop_product": products, "shop_category": loaded["categories"], "product_link": loaded["links"]})
    return spark.read.parquet(f"{root}/feed_verdicts.parquet"), tables.folders()


def catalog_feed_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every uploaded feed in arrival order; return one verdict row per feed."""
    verdicts, _ = run_feed_load(ShopTables(spark, base), "catalog_feed_load")
    return verdicts


def load_feed_files(spark: SparkSession, base: str, feed_dir: str) -> DataFrame:
    """Load feeds uploaded as text files (one file per feed) against the stored catalog."""
    verdicts, _ = run_feed_load(ShopTables(spark, base), "catalog_feed_load", read_feed_files(spark, feed_dir))
    return verdicts


def load_products(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    loaded = compute_feed_load(t)
    stored = t.shop_product.select("product_id", "name", F.col("price").cast("decimal(18,2)").alias("price"))
    return stored.unionByName(loaded["products"])


def upsert_categories(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return t.shop_category.unionByName(compute_feed_load(t)["categories"])


def link_categories(spark: SparkSession, base: str) -> DataFrame:
    return compute_feed_load(ShopTables(spark, base))["links"]
