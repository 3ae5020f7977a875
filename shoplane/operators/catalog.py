"""Catalog upkeep: listing, integrity checks, duplicate names and deletions.

Deletions are anti-joins that return new tables; a caller writes them to new
folders, so no table is overwritten while a plan still reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.parsing import fold, strip_white


def list_catalog(shop_product: DataFrame, shop_category: DataFrame, product_link: DataFrame) -> DataFrame:
    """Every product, category and link as (kind, id, name); nothing filtered or merged."""
    return (
        shop_product.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "name")
        .unionByName(shop_category.select(F.lit("category").alias("kind"), F.col("category_id").alias("id"), "name"))
        .unionByName(
            product_link.select(
                F.lit("link").alias("kind"), F.col("link_id").alias("id"), F.lit(None).cast("string").alias("name")
            )
        )
    )


def catalog_integrity_report(
    shop_product: DataFrame,
    shop_category: DataFrame,
    product_link: DataFrame,
    order_line: DataFrame,
    shop_order: DataFrame,
) -> DataFrame:
    """Broken references and gaps, one row per finding: (kind, id, other_id)."""
    products = shop_product.select("product_id")
    categories = shop_category.select("category_id")
    links = product_link.select("link_id", "product_id", "category_id")
    none = F.lit(None).cast("bigint")

    to_existing_category = links.join(categories, "category_id", "left_semi")
    to_existing_product = links.join(products, "product_id", "left_semi")
    without_category = products.join(to_existing_category, "product_id", "left_anti").select(
        F.lit("product_without_category").alias("kind"), F.col("product_id").alias("id"), none.alias("other_id")
    )
    without_product = categories.join(to_existing_product, "category_id", "left_anti").select(
        F.lit("category_without_product").alias("kind"), F.col("category_id").alias("id"), none.alias("other_id")
    )
    duplicate = (
        links.groupBy("product_id", "category_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit("duplicate_link").alias("kind"), F.col("product_id").alias("id"), F.col("category_id").alias("other_id"))
    )
    dangling = (
        links.join(products, "product_id", "left_anti")
        .select("link_id")
        .unionByName(links.join(categories, "category_id", "left_anti").select("link_id"))
        .distinct()
        .select(F.lit("dangling_link").alias("kind"), F.col("link_id").alias("id"), none.alias("other_id"))
    )
    lines = order_line.select("line_id", "order_id", "product_id")
    orphan = (
        lines.join(shop_order.select("order_id"), "order_id", "left_anti")
        .select("line_id")
        .unionByName(lines.join(products, "product_id", "left_anti").select("line_id"))
        .distinct()
        .select(F.lit("orphan_line").alias("kind"), F.col("line_id").alias("id"), none.alias("other_id"))
    )
    return without_category.unionByName(without_product).unionByName(duplicate).unionByName(dangling).unionByName(orphan)


def normal_name(c: str) -> F.Column:
    return fold(strip_white(c))


def duplicate_category_names(shop_category: DataFrame, product_link: DataFrame) -> DataFrame:
    """Categories whose names differ only in case or surrounding white space."""
    cats = shop_category.select("category_id", "name", normal_name("name").alias("norm_name"))
    links = product_link.groupBy("category_id").agg(F.count(F.lit(1)).alias("_links"))
    return (
        cats.join(links, "category_id", "left")
        .groupBy("norm_name")
        .agg(
            F.sort_array(F.collect_list("category_id")).alias("category_ids"),
            F.sort_array(F.collect_set("name")).alias("spellings"),
            F.coalesce(F.sum("_links"), F.lit(0)).cast("bigint").alias("n_links"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") > 1)
        .drop("_n")
    )


def category_sales_by_normal_name(shop_category: DataFrame, ranked: DataFrame) -> DataFrame:
    """Delivered units of categories merged by normal name (trimmed, lower-cased).

    ``ranked`` is the category ranking (category_id, sold); spellings that
    differ only in case or surrounding white space split a category's sales,
    and this view adds them back together.
    """
    return (
        shop_category.select("category_id", normal_name("name").alias("norm_name"))
        .join(ranked.select("category_id", "sold"), "category_id")
        .groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("categories"),
            F.sum("sold").cast("bigint").alias("sold"),
        )
    )


def delete_products(
    shop_product: DataFrame, product_link: DataFrame, order_line: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove products named (ignoring case) in ``names.name`` with their links and order lines."""
    wanted = names.select(fold("name").alias("_key")).distinct()
    removed = shop_product.withColumn("_key", fold("name")).join(wanted, "_key", "left_semi").select("product_id")
    return (
        shop_product.join(removed, "product_id", "left_anti"),
        product_link.join(removed, "product_id", "left_anti"),
        order_line.join(removed, "product_id", "left_anti"),
    )


def delete_categories(
    shop_category: DataFrame, product_link: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """For each name, remove the category with the smallest id whose name equals it ignoring case."""
    wanted = names.select(fold("name").alias("_key")).distinct()
    removed = (
        shop_category.withColumn("_key", fold("name"))
        .join(wanted, "_key", "left_semi")
        .groupBy("_key")
        .agg(F.min("category_id").alias("category_id"))
        .select("category_id")
    )
    return (
        shop_category.join(removed, "category_id", "left_anti"),
        product_link.join(removed, "category_id", "left_anti"),
    )


def unlink_categories(product_link: DataFrame, link_ids: DataFrame) -> DataFrame:
    """Links whose id is not listed in ``link_ids.link_id``."""
    return product_link.join(link_ids.select("link_id").distinct(), "link_id", "left_anti")


def purge_catalog(
    shop_product: DataFrame, shop_category: DataFrame, product_link: DataFrame, order_line: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Empty the catalog and all order lines; order headers are kept by the caller."""
    return shop_product.limit(0), shop_category.limit(0), product_link.limit(0), order_line.limit(0)


LIST_CATALOG_SQL = """
SELECT 'product' AS kind, product_id AS id, name FROM shop_product
UNION ALL SELECT 'category', category_id, name FROM shop_category
UNION ALL SELECT 'link', link_id, NULL FROM product_link
"""

CATALOG_INTEGRITY_REPORT_SQL = """
SELECT 'product_without_category' AS kind, p.product_id AS id, CAST(NULL AS BIGINT) AS other_id FROM shop_product p
WHERE NOT EXISTS (SELECT 1 FROM product_link k JOIN shop_category c ON c.category_id = k.category_id
                  WHERE k.product_id = p.product_id)
UNION ALL
SELECT 'category_without_product', c.category_id, NULL FROM shop_category c
WHERE NOT EXISTS (SELECT 1 FROM product_link k JOIN shop_product p ON p.product_id = k.product_id
                  WHERE k.category_id = c.category_id)
UNION ALL
SELECT 'duplicate_link', product_id, category_id FROM product_link GROUP BY product_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'dangling_link', k.link_id, NULL FROM product_link k
WHERE k.product_id NOT IN (SELECT product_id FROM shop_product)
   OR k.category_id NOT IN (SELECT category_id FROM shop_category)
UNION ALL
SELECT 'orphan_line', l.line_id, NULL FROM order_line l
WHERE l.order_id NOT IN (SELECT order_id FROM shop_order)
   OR l.product_id NOT IN (SELECT product_id FROM shop_product)
"""

DUPLICATE_CATEGORY_NAMES_SQL = """
WITH c AS (SELECT category_id, name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS norm_name
           FROM shop_category),
     k AS (SELECT category_id, count(*) AS n FROM product_link GROUP BY category_id)
SELECT norm_name, list(c.category_id ORDER BY c.category_id) AS category_ids,
       list(DISTINCT name ORDER BY name) AS spellings, CAST(coalesce(sum(k.n), 0) AS BIGINT) AS n_links
FROM c LEFT JOIN k ON k.category_id = c.category_id
GROUP BY norm_name HAVING count(*) > 1
"""

CATEGORY_SALES_BY_NORMAL_NAME_SQL = """
WITH sold AS (
  SELECT k.category_id, sum(l.quantity) AS sold
  FROM order_line l
  JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_link k ON k.product_id = l.product_id
  GROUP BY k.category_id)
SELECT lower(regexp_replace(c.name, '^\\s+|\\s+$', '', 'g')) AS norm_name, CAST(count(*) AS BIGINT) AS categories,
       CAST(coalesce(sum(s.sold), 0) AS BIGINT) AS sold
FROM shop_category c LEFT JOIN sold s ON s.category_id = c.category_id
GROUP BY 1
"""

PURGE_CATALOG_SQL = """
SELECT 'shop_product' AS table_name, CAST(0 AS BIGINT) AS rows
UNION ALL SELECT 'shop_category', 0
UNION ALL SELECT 'product_link', 0
UNION ALL SELECT 'order_line', 0
UNION ALL SELECT 'shop_order', count(*) FROM shop_order
"""
