"""The wide sales table: every order line with its order, buyer, product and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.dealing import deal_out, tasks_for
from shoplane.functions.parsing import fold

SALES_SCHEMA = (
    "line_id bigint, order_id bigint, month date, created_at timestamp_ntz, status string, user_id bigint, "
    "product_id bigint, product_name string, categories array<string>, quantity bigint, amount double"
)


def sales_facts(
    order_line: DataFrame,
    shop_order: DataFrame,
    shop_product: DataFrame,
    product_link: DataFrame,
    shop_category: DataFrame,
    shop_user: DataFrame,
) -> DataFrame:
    """One row per line of a stored order.

    ``amount`` is the line's share of the order's stored price, in proportion to
    quantity times today's product price (0 for a product that is gone); null if
    no line of the order has such a value.  Lines get the names of their product while
    they are looked up for its price, and are then dealt out by order to as many tasks
    as they need, so that a task does not grow with the table.
    """
    tasks = tasks_for(order_line)
    names = (
        product_link.select("product_id", "category_id")
        .distinct()
        .join(shop_category, "category_id")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list("name")).alias("categories"))
    )
    products = shop_product.select("product_id", F.col("name").alias("product_name"), F.col("price").alias("_today"))
    buyers = shop_user.groupBy(fold("email").alias("_email")).agg(F.min("user_id").alias("user_id"))
    orders = shop_order.withColumn("_email", fold("user_email")).join(buyers, "_email", "left")
    weight = F.col("quantity") * F.coalesce("_today", F.lit(0.0))
    priced = order_line.join(products, "product_id", "left").select("order_id", weight.alias("_weight"))
    # Added up before the join, so that an order with very many lines is not gathered in one window.
    weights = deal_out(priced, tasks, "order_id").groupBy("order_id").agg(F.sum("_weight").alias("_order_weight"))
    # A product that is gone may still have links, hence the full join.
    catalog = products.join(names, "product_id", "full")
    lines = order_line.join(catalog, "product_id", "left").withColumn("_weight", weight)
    # Hashing the orders, of which a task has no more than lines, spares sorting the wide lines.
    weighted = deal_out(orders, tasks, "order_id").join(weights, "order_id").hint("shuffle_hash")
    return (
        deal_out(lines, tasks, "order_id")
        .join(weighted, "order_id")
        .select(
            "line_id",
            "order_id",
            F.trunc("created_at", "month").alias("month"),
            "created_at",
            "status",
            "user_id",
            "product_id",
            "product_name",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            "quantity",
            F.when(F.col("_order_weight") > 0, F.col("price") * F.col("_weight") / F.col("_order_weight")).alias("amount"),
        )
    )


SALES_FACT_SQL = """
WITH names AS (SELECT k.product_id, list(c.name ORDER BY encode(c.name)) AS categories
               FROM (SELECT DISTINCT product_id, category_id FROM product_link) k
               JOIN shop_category c ON c.category_id = k.category_id GROUP BY k.product_id),
buyers AS (SELECT lower(email) AS email, min(user_id) AS user_id FROM shop_user GROUP BY 1),
lines AS (SELECT l.*, p.name, l.quantity * coalesce(p.price, 0) AS weight
          FROM order_line l LEFT JOIN shop_product p ON p.product_id = l.product_id),
weights AS (SELECT order_id, sum(weight) AS total FROM lines GROUP BY order_id)
SELECT l.line_id, l.order_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.created_at, o.status, b.user_id,
       l.product_id, l.name AS product_name, coalesce(n.categories, []) AS categories, l.quantity,
       CASE WHEN w.total > 0 THEN o.price * l.weight / w.total END AS amount
FROM lines l JOIN shop_order o ON o.order_id = l.order_id JOIN weights w ON w.order_id = l.order_id
LEFT JOIN names n ON n.product_id = l.product_id LEFT JOIN buyers b ON b.email = lower(o.user_email)
"""
