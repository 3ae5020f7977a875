"""Repair the stored catalog: one category for each name, and links that lead somewhere, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.operators.catalog import normal_name


def merged_categories(shop_category: DataFrame) -> DataFrame:
    """``category_id`` and the category that stays for its name, ignoring case and outer spaces: that with the smallest id."""
    named = shop_category.select("category_id", normal_name("name").alias("_name"))
    first = named.groupBy("_name").agg(F.min("category_id").alias("remaining_id"))
    return named.join(first, "_name").select("category_id", "remaining_id")


def repair_links(shop_category: DataFrame, shop_product: DataFrame, product_link: DataFrame) -> DataFrame:
    """What happens to each link: 'dangling' and 'repeated' ones go, 'moved' ones follow their category, the rest are kept."""
    found = (
        product_link.withColumnRenamed("category_id", "old_category_id")
        .join(merged_categories(shop_category).withColumnRenamed("category_id", "old_category_id"), "old_category_id", "left")
        .join(shop_product.select("product_id", F.lit(True).alias("_exists")), "product_id", "left")
        .withColumn("_leads", F.col("remaining_id").isNotNull() & F.coalesce("_exists", F.lit(False)))
    )
    first = found.filter("_leads").groupBy("product_id", "remaining_id").agg(F.min("link_id").alias("_first"))
    action = (
        F.when(~F.col("_leads"), "dangling")
        .when(F.col("link_id") > F.col("_first"), "repeated")
        .when(F.col("remaining_id") != F.col("old_category_id"), "moved")
        .otherwise("kept")
    )
    return found.join(first, ["product_id", "remaining_id"], "left").withColumn("action", action).select(
        "link_id",
        "product_id",
        "old_category_id",
        F.when(F.col("action").isin("moved", "kept"), F.col("remaining_id")).alias("category_id"),
        "action",
    )


CATALOG_REPAIR_SQL = r"""
WITH c AS (SELECT category_id, min(category_id) OVER (PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS remaining
           FROM shop_category),
l AS (SELECT k.*, c.remaining, p.product_id IS NOT NULL AND c.category_id IS NOT NULL AS leads
      FROM product_link k LEFT JOIN c ON c.category_id = k.category_id
      LEFT JOIN shop_product p ON p.product_id = k.product_id),
a AS (SELECT *, CASE WHEN NOT leads THEN 'dangling'
                     WHEN link_id > min(link_id) FILTER (WHERE leads) OVER (PARTITION BY product_id, remaining) THEN 'repeated'
                     WHEN remaining <> category_id THEN 'moved' ELSE 'kept' END AS action FROM l)
SELECT link_id, product_id, category_id AS old_category_id,
       CASE WHEN action IN ('moved', 'kept') THEN remaining END AS category_id, action
FROM a
"""
