"""Sales and order reports over the stored tables.

All reports aggregate order lines before fanning out to names or categories,
so the wide joins only see one row per product or per order.  Grouped sums use
Spark's partial aggregation, which keeps hot products and bulk buyers from
piling onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.dealing import deal_out, tasks_for
from shoplane.functions.parsing import fold, strip_white
from shoplane.functions.time import micros_between

COMPLETE = "COMPLETE"


def _is_complete() -> F.Column:
    return F.col("status") == F.lit(COMPLETE)


def product_units(order_line: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Per product_id: units in completed orders (sold) and in all other orders (waiting)."""
    orders = shop_order.select("order_id", _is_complete().alias("_complete"))
    return (
        order_line.select("order_id", "product_id", "quantity")
        .join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("_complete"), F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("sold"),
            F.sum(F.when(~F.col("_complete"), F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("waiting"),
        )
    )


def product_statistics(order_line: DataFrame, shop_order: DataFrame, shop_product: DataFrame) -> DataFrame:
    """Units sold and waiting per product that has any; lines without order or product are ignored."""
    return (
        product_units(order_line, shop_order)
        .join(shop_product.select("product_id", "name"), "product_id")
        .filter((F.col("sold") > 0) | (F.col("waiting") > 0))
        .select("product_id", "name", "sold", "waiting")
    )


def completed_units_by_product(order_line: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Per product_id, units on lines of completed orders."""
    done = shop_order.filter(_is_complete()).select("order_id")
    return (
        order_line.select("order_id", "product_id", "quantity")
        .join(done, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("sold"))
    )


def category_statistics(
    shop_category: DataFrame, product_link: DataFrame, order_line: DataFrame, shop_order: DataFrame
) -> DataFrame:
    """Every category ranked by delivered units, most first, ties by name then id.

    A product's units count once per link, so a repeated link counts twice.
    The category table is a small fixed taxonomy, so the final ranking window
    over it runs in one task.
    """
    sold_by_product = completed_units_by_product(order_line, shop_order)
    sold_by_category = (
        product_link.select("product_id", "category_id")
        .join(sold_by_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("sold").cast("bigint").alias("sold"))
    )
    ranked = shop_category.select("category_id", "name").join(sold_by_category, "category_id", "left")
    ranked = ranked.withColumn("sold", F.coalesce(F.col("sold"), F.lit(0)).cast("bigint"))
    order = Window.orderBy(F.col("sold").desc(), F.col("name").asc(), F.col("category_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("position"), "category_id", "name", "sold"
    )


def order_line_counts(order_line: DataFrame, shop_order: DataFrame, shop_product: DataFrame) -> DataFrame:
    """Lines whose order and product exist, in all orders and in completed ones."""
    lines = (
        order_line.select("order_id", "product_id")
        .join(shop_product.select("product_id"), "product_id", "left_semi")
        .join(shop_order.select("order_id", "status"), "order_id")
    )
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count_if(_is_complete()).cast("bigint").alias("completed_lines"),
    )


def top_products_by_units(
    order_line: DataFrame, shop_order: DataFrame, shop_product: DataFrame, k: int = 20
) -> DataFrame:
    """The k best sellers by delivered units, ties by smaller product_id."""
    sold = (
        completed_units_by_product(order_line, shop_order)
        .filter(F.col("sold") > 0)
        .join(shop_product.select("product_id", "name"), "product_id")
    )
    top = sold.orderBy(F.col("sold").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("sold").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "name", "sold")


def daily_sales_by_category(
    order_line: DataFrame, shop_order: DataFrame, product_link: DataFrame, shop_category: DataFrame
) -> DataFrame:
    """Units and distinct orders per calendar day and category, for completed orders.

    Nearly every line is an (order, category) pair of its own, so lines are dealt out
    by order before they are grouped.
    """
    tasks = tasks_for(order_line)
    links = product_link.select("product_id", "category_id").join(
        shop_category.select("category_id"), "category_id", "left_semi"
    )
    lines = order_line.select("order_id", "product_id", "quantity").join(links, "product_id").drop("product_id")
    done = shop_order.filter(_is_complete()).select("order_id", F.to_date("created_at").alias("day"))
    per_order = (
        deal_out(lines, tasks, "order_id")
        .join(deal_out(done, tasks, "order_id"), "order_id")
        .groupBy("day", "order_id", "category_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        per_order.groupBy("day", "category_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).cast("bigint").alias("orders"))
        .filter(F.col("units") > 0)
    )


def monthly_revenue(shop_order: DataFrame) -> DataFrame:
    """Orders and stored order value per calendar month and status."""
    return (
        shop_order.select(F.trunc(F.to_date("created_at"), "month").alias("month"), "status", "price")
        .groupBy("month", "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("price").cast("double").alias("revenue"))
    )


def units_per_order(order_line: DataFrame) -> DataFrame:
    return order_line.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def customer_order_summary(shop_order: DataFrame, order_line: DataFrame, shop_user: DataFrame) -> DataFrame:
    """Per customer email (lower-cased): orders, completions, units, spend, first and last order."""
    orders = shop_order.select(
        "order_id", fold("user_email").alias("email"), "status", "price", "created_at"
    ).join(units_per_order(order_line), "order_id", "left")
    summary = orders.groupBy("email").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(_is_complete()).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(_is_complete(), F.col("price"))), F.lit(0.0)).cast("double").alias("spent"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    users = shop_user.select(fold("email").alias("email")).distinct().withColumn("_known", F.lit(True))
    return summary.join(users, "email", "left").select(
        "email",
        "orders",
        "completed_orders",
        "units",
        "spent",
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("registered"),
    )


def order_status_funnel(shop_order: DataFrame) -> DataFrame:
    """Orders per (status, paid) and their share of all orders."""
    counts = shop_order.groupBy("status", "paid").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    # At most three statuses times two flags: the window over all groups is tiny.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("status", "paid", "orders", (F.col("orders") / total).cast("double").alias("share"))


def repeat_buyer_rate(shop_order: DataFrame, within_days: int = 30) -> DataFrame:
    """Per month of a customer's first order: customers, those who ordered again within ``within_days``, and the share.

    Customers are lower-cased buyer emails.  Each customer's first two orders (by
    time, then order id) are picked before the shuffle, so a bulk buyer sends few rows.
    """
    orders = shop_order.select(fold("user_email").alias("email"), "created_at", "order_id")
    place = F.dense_rank().over(Window.partitionBy("email").orderBy("created_at", "order_id"))
    first_two = orders.withColumn("_place", place).filter(F.col("_place") <= 2)
    per_customer = first_two.groupBy("email").agg(
        F.min("created_at").alias("_first"), F.max(F.when(F.col("_place") == 2, F.col("created_at"))).alias("_second")
    ).select(
        F.trunc(F.to_date("_first"), "month").alias("month"),
        (
            F.col("email").isNotNull()
            & F.col("_second").isNotNull()
            & (micros_between(F.col("_first"), F.col("_second")) <= F.lit(within_days * 86_400_000_000))
        ).alias("_repeat"),
    )
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if("_repeat").cast("bigint").alias("repeat_customers"),
        (F.count_if("_repeat") / F.count(F.lit(1))).cast("double").alias("repeat_rate"),
    )


# Lower bounds of the catalog price bands; the last band has no upper limit.
PRICE_BAND_LOWS = [0, 10, 25, 50, 100, 250]


def price_band(price: F.Column) -> F.Column:
    band = F.lit(None).cast("int")
    for low in PRICE_BAND_LOWS:
        band = F.when(price >= F.lit(low), F.lit(low)).otherwise(band)
    return band


def product_price_bands(shop_product: DataFrame, order_line: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Products and delivered units per current-price band; empty bands are listed too."""
    spark = shop_product.sparkSession
    bands = spark.createDataFrame([(low,) for low in PRICE_BAND_LOWS], "band_low int")
    products = shop_product.select("product_id", price_band(F.col("price")).alias("band_low"))
    sold = completed_units_by_product(order_line, shop_order)
    per_band = (
        products.join(sold, "product_id", "left")
        .groupBy("band_low")
        .agg(F.count(F.lit(1)).cast("bigint").alias("products"), F.sum("sold").cast("bigint").alias("sold"))
    )
    return bands.join(per_band, "band_low", "left").select(
        "band_low",
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("sold"),
    )


def payout_amounts(amount: F.Column) -> tuple[F.Column, F.Column]:
    """Owner's 80% and courier's 20% of a whole amount, each rounded down."""
    exact = amount.cast("decimal(20,0)")
    return F.floor(exact * 80 / 100).cast("bigint"), F.floor(exact * 20 / 100).cast("bigint")


def settle_payouts(shop_order: DataFrame) -> DataFrame:
    """Split each delivered order's whole price between owner and courier; the remainder is 0 or 1."""
    done = shop_order.filter(_is_complete()).select(
        "order_id", "courier_account", F.floor("price").cast("bigint").alias("amount")
    )
    owner, courier = payout_amounts(F.col("amount"))
    return done.select(
        "order_id",
        "courier_account",
        "amount",
        owner.alias("owner_share"),
        courier.alias("courier_share"),
        (F.col("amount") - owner - courier).alias("remainder"),
    )


def courier_delivery_summary(shop_order: DataFrame, order_line: DataFrame) -> DataFrame:
    """Per courier account: deliveries, units carried and courier payout."""
    done = shop_order.filter(_is_complete()).select(
        "order_id",
        F.lower(strip_white("courier_account")).alias("courier_account"),
        F.floor("price").cast("bigint").alias("amount"),
    )
    _, courier = payout_amounts(F.col("amount"))
    return (
        done.join(units_per_order(order_line), "order_id", "left")
        .groupBy("courier_account")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.sum(courier).cast("bigint").alias("courier_total"),
        )
    )


def orders_to_deliver(shop_order: DataFrame) -> DataFrame:
    """The courier queue: every order still CREATED, paid or not."""
    return shop_order.filter(F.col("status") == "CREATED").select("order_id", "user_email")


def orders_with_repeated_products(order_line: DataFrame) -> DataFrame:
    """(order, product) pairs on several lines, with the first line's quantity.

    Few pairs repeat, so grouping each scanned split first would only hold nearly all its
    lines in memory; lines are dealt out by pair before they are grouped.
    """
    return (
        order_line.repartition("order_id", "product_id")
        .groupBy("order_id", "product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.min_by("quantity", "line_id").cast("bigint").alias("first_quantity"),
        )
        .filter(F.col("n_lines") > 1)
    )


def orders_by_unknown_users(shop_order: DataFrame, shop_user: DataFrame) -> DataFrame:
    """Orders whose buyer email matches no registered user, ignoring case."""
    users = shop_user.select(fold("email").alias("_email")).distinct()
    return (
        shop_order.withColumn("_email", fold("user_email"))
        .join(users, "_email", "left_anti")
        .select("order_id", "user_email", "status", "price")
    )


def order_price_audit(shop_order: DataFrame, order_line: DataFrame, shop_product: DataFrame) -> DataFrame:
    """Stored order total against the total of its lines at today's catalog prices."""
    prices = shop_product.select("product_id", F.col("price").cast("decimal(18,2)").alias("_unit"))
    per_order = (
        order_line.select("order_id", "product_id", "quantity")
        .join(prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("_unit")).alias("_catalog"),
            F.count_if(F.col("_unit").isNull()).cast("bigint").alias("missing_lines"),
        )
    )
    out = shop_order.select("order_id", F.col("price").cast("decimal(18,2)").alias("stored_price")).join(
        per_order, "order_id", "left"
    )
    catalog = F.coalesce(F.col("_catalog"), F.lit(0)).cast("decimal(38,2)")
    return out.select(
        "order_id",
        "stored_price",
        catalog.alias("catalog_price"),
        (F.col("stored_price") - catalog).cast("decimal(38,2)").alias("difference"),
        F.coalesce(F.col("missing_lines"), F.lit(0)).cast("bigint").alias("missing_lines"),
    )


def stalled_paid_orders(shop_order: DataFrame, days: int = 7) -> DataFrame:
    """Paid orders still CREATED at least ``days`` days before the newest order time."""
    as_of = shop_order.agg(F.max("created_at")).scalar()
    waited = micros_between(F.col("created_at"), as_of)
    return (
        shop_order.filter((F.col("status") == "CREATED") & F.col("paid"))
        .filter(waited >= F.lit(days * 86_400_000_000))
        .select(
            "order_id",
            "user_email",
            "created_at",
            F.floor(waited / F.lit(86_400_000_000)).cast("int").alias("days_waiting"),
        )
    )


def user_directory(shop_user: DataFrame) -> DataFrame:
    """Registered users per role and lower-cased email domain."""
    return (
        shop_user.select("role", fold(F.substring_index("email", "@", -1)).alias("domain"))
        .groupBy("role", "domain")
        .agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    )


# Expected-result SQL over the stored tables (DuckDB dialect), used by the tests to check the reports.

PRODUCT_STATISTICS_SQL = """
SELECT l.product_id, p.name,
       CAST(sum(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN o.status <> 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM order_line l
JOIN shop_order o ON o.order_id = l.order_id
JOIN shop_product p ON p.product_id = l.product_id
GROUP BY l.product_id, p.name
HAVING sum(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) > 0
    OR sum(CASE WHEN o.status <> 'COMPLETE' THEN l.quantity ELSE 0 END) > 0
"""

PRODUCT_STATISTICS_REPORT_SQL = f"SELECT name, sold, waiting FROM ({PRODUCT_STATISTICS_SQL}) s"

CATEGORY_STATISTICS_SQL = """
WITH sold AS (
  SELECT k.category_id, sum(l.quantity) AS sold
  FROM order_line l
  JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_link k ON k.product_id = l.product_id
  GROUP BY k.category_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(s.sold, 0) DESC, c.name COLLATE "binary" ASC, c.category_id ASC)
            AS INTEGER) AS position,
       c.category_id, c.name, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold
FROM shop_category c LEFT JOIN sold s ON s.category_id = c.category_id
"""

ORDER_LINE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE o.status = 'COMPLETE') AS BIGINT) AS completed_lines
FROM order_line l
JOIN shop_order o ON o.order_id = l.order_id
WHERE l.product_id IN (SELECT product_id FROM shop_product)
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
WITH sold AS (
  SELECT l.product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS sold
  FROM order_line l
  JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN shop_product p ON p.product_id = l.product_id
  GROUP BY l.product_id, p.name HAVING sum(l.quantity) > 0)
SELECT CAST(row_number() OVER (ORDER BY sold DESC, product_id) AS INTEGER) AS rank, product_id, name, sold
FROM sold ORDER BY sold DESC, product_id LIMIT 20
"""

DAILY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(o.created_at AS DATE) AS day, k.category_id,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM order_line l
JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
JOIN product_link k ON k.product_id = l.product_id
JOIN shop_category c ON c.category_id = k.category_id
GROUP BY 1, 2
HAVING sum(l.quantity) > 0
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_order GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH units AS (SELECT order_id, sum(quantity) AS units FROM order_line GROUP BY order_id),
     users AS (SELECT DISTINCT lower(email) AS email FROM shop_user)
SELECT lower(o.user_email) AS email,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.status = 'COMPLETE') AS BIGINT) AS completed_orders,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(o.price) FILTER (WHERE o.status = 'COMPLETE'), 0) AS DOUBLE) AS spent,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       bool_or(r.email IS NOT NULL) AS registered
FROM shop_order o
LEFT JOIN units u ON u.order_id = o.order_id
LEFT JOIN users r ON r.email = lower(o.user_email)
GROUP BY lower(o.user_email)
"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT status, paid, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM shop_order) AS share
FROM shop_order GROUP BY status, paid
"""

PRODUCT_PRICE_BANDS_SQL = """
WITH bands(band_low) AS (VALUES (0), (10), (25), (50), (100), (250)),
     sold AS (
       SELECT l.product_id, sum(l.quantity) AS sold
       FROM order_line l JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
       GROUP BY l.product_id),
     banded AS (
       SELECT p.product_id,
              CASE WHEN p.price >= 250 THEN 250 WHEN p.price >= 100 THEN 100 WHEN p.price >= 50 THEN 50
                   WHEN p.price >= 25 THEN 25 WHEN p.price >= 10 THEN 10 WHEN p.price >= 0 THEN 0 END AS band_low
       FROM shop_product p)
SELECT CAST(b.band_low AS INTEGER) AS band_low,
       CAST(count(x.product_id) AS BIGINT) AS products,
       CAST(coalesce(sum(s.sold), 0) AS BIGINT) AS sold
FROM bands b
LEFT JOIN banded x ON x.band_low = b.band_low
LEFT JOIN sold s ON s.product_id = x.product_id
GROUP BY b.band_low
"""

SETTLE_PAYOUTS_SQL = """
SELECT order_id, courier_account, amount,
       CAST(amount * 80 // 100 AS BIGINT) AS owner_share,
       CAST(amount * 20 // 100 AS BIGINT) AS courier_share,
       CAST(amount - amount * 80 // 100 - amount * 20 // 100 AS BIGINT) AS remainder
FROM (SELECT order_id, courier_account, CAST(floor(price) AS BIGINT) AS amount
      FROM shop_order WHERE status = 'COMPLETE') t
"""

COURIER_DELIVERY_SUMMARY_SQL = """
WITH units AS (SELECT order_id, sum(quantity) AS units FROM order_line GROUP BY order_id)
SELECT lower(trim(o.courier_account)) AS courier_account,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units,
       CAST(sum(CAST(floor(o.price) AS BIGINT) * 20 // 100) AS BIGINT) AS courier_total
FROM shop_order o LEFT JOIN units u ON u.order_id = o.order_id
WHERE o.status = 'COMPLETE'
GROUP BY 1
"""

ORDERS_TO_DELIVER_SQL = "SELECT order_id, user_email FROM shop_order WHERE status = 'CREATED'"

ORDERS_WITH_REPEATED_PRODUCTS_SQL = """
SELECT order_id, product_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(arg_min(quantity, line_id) AS BIGINT) AS first_quantity
FROM order_line GROUP BY order_id, product_id HAVING count(*) > 1
"""

ORDERS_BY_UNKNOWN_USERS_SQL = """
SELECT order_id, user_email, status, price FROM shop_order
WHERE lower(user_email) NOT IN (SELECT lower(email) FROM shop_user)
"""

ORDER_PRICE_AUDIT_SQL = """
WITH per_order AS (
  SELECT l.order_id,
         sum(CAST(l.quantity AS DECIMAL(20,0)) * CAST(p.price AS DECIMAL(18,2))) AS catalog,
         count(*) FILTER (WHERE p.product_id IS NULL) AS missing_lines
  FROM order_line l LEFT JOIN shop_product p ON p.product_id = l.product_id
  GROUP BY l.order_id)
SELECT o.order_id, CAST(o.price AS DECIMAL(18,2)) AS stored_price,
       CAST(coalesce(x.catalog, 0) AS DECIMAL(38,2)) AS catalog_price,
       CAST(CAST(o.price AS DECIMAL(18,2)) - coalesce(x.catalog, 0) AS DECIMAL(38,2)) AS difference,
       CAST(coalesce(x.missing_lines, 0) AS BIGINT) AS missing_lines
FROM shop_order o LEFT JOIN per_order x ON x.order_id = o.order_id
"""

STALLED_PAID_ORDERS_SQL = """
WITH a AS (SELECT max(created_at) AS as_of FROM shop_order)
SELECT o.order_id, o.user_email, o.created_at,
       CAST(floor(date_diff('microsecond', o.created_at, a.as_of) / 86400000000) AS INTEGER) AS days_waiting
FROM shop_order o, a
WHERE o.status = 'CREATED' AND o.paid AND o.created_at <= a.as_of - INTERVAL 7 DAY
"""

USER_DIRECTORY_SQL = """
SELECT role, lower(regexp_extract(email, '[^@]*$')) AS domain, CAST(count(*) AS BIGINT) AS users
FROM shop_user GROUP BY 1, 2
"""

EXPORT_REPORT_JSON_SQL = f"""
SELECT '{{"statistics":[' || coalesce(string_agg(CAST(json_object('name', name, 'sold', sold, 'waiting', waiting) AS VARCHAR),
                                                ',' ORDER BY name COLLATE "binary"), '') || ']}}' AS document
FROM ({PRODUCT_STATISTICS_SQL}) s
"""

REPEAT_BUYER_RATE_SQL = """
WITH o AS (SELECT lower(user_email) AS email, created_at, order_id FROM shop_order),
r AS (SELECT email, created_at, order_id,
             row_number() OVER (PARTITION BY email ORDER BY created_at, order_id) AS n FROM o),
c AS (SELECT f.email, f.created_at AS first_at, s.created_at AS second_at
      FROM r f LEFT JOIN r s ON s.email = f.email AND s.n = 2 WHERE f.n = 1)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE second_at <= first_at + INTERVAL 30 DAY) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE second_at <= first_at + INTERVAL 30 DAY) / count(*) AS repeat_rate
FROM c GROUP BY 1
"""
