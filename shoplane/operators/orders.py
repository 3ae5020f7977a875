"""Order intake: validate new order requests, place headers and store their lines.

Items are exploded with their position, checked with built-in expressions and
looked up in the catalog by one join; the first failing item per request is a
grouped ``min`` over (position, rule).  New order ids are dense and follow the
request sequence, numbered without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import max_id, number_rows
from shoplane.functions.parsing import is_account, normal_account, parse_integer

REQUESTS_MISSING = "Field requests is missing."
ADDRESS_MISSING = "Field address is missing."
ADDRESS_INVALID = "Invalid address."

# Item rules in the order they are checked, with their messages.
ITEM_MESSAGES = {
    2: "Product id is missing for request number {n}.",
    3: "Product quantity is missing for request number {n}.",
    4: "Invalid product id for request number {n}.",
    5: "Invalid product quantity for request number {n}.",
    6: "Invalid product for request number {n}.",
}


def distinct_requests(order_request: DataFrame) -> DataFrame:
    # Re-delivered requests are identical rows: whole-row distinct drops them with a hash aggregate.
    return order_request.distinct()


def request_items(requests: DataFrame) -> DataFrame:
    """One row per item: seq, position from 0, raw and parsed id and quantity."""
    return requests.select("seq", F.posexplode("requests").alias("pos", "item")).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("id"),
        F.col("item.quantity").alias("quantity"),
        parse_integer("item.id").alias("product_id"),
        parse_integer("item.quantity").alias("qty"),
    )


def priced_items(items: DataFrame, shop_product: DataFrame) -> DataFrame:
    """Items with the first rule they fail (null if none) and the catalog unit price."""
    prices = shop_product.select(
        F.col("product_id").alias("_pid"), F.col("price").cast("decimal(18,2)").alias("unit_price")
    )
    # Items whose id is not an integer skip the lookup, so they never share one join key.
    keyed = items.filter(F.col("product_id").isNotNull())
    unkeyed = items.filter(F.col("product_id").isNull())
    looked_up = keyed.join(prices, F.col("product_id") == F.col("_pid"), "left").unionByName(
        unkeyed, allowMissingColumns=True
    )
    rule = (
        F.when(F.col("id").isNull(), F.lit(2))
        .when(F.col("quantity").isNull(), F.lit(3))
        .when(F.col("product_id").isNull() | (F.col("product_id") <= 0), F.lit(4))
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit(5))
        .when(F.col("_pid").isNull(), F.lit(6))
    )
    return looked_up.withColumn("rule", rule).drop("_pid")


def _item_message(first: Column) -> Column:
    out = F.lit(None).cast("string")
    for rule, text in ITEM_MESSAGES.items():
        before, after = text.split("{n}")
        out = F.when(first["rule"] == rule, F.concat(F.lit(before), first["pos"].cast("string"), F.lit(after))).otherwise(out)
    return out


def validate_orders(order_request: DataFrame, shop_product: DataFrame) -> DataFrame:
    """One row per distinct seq with the request fields, error, item count and catalog total.

    A total that does not fit 18 digits is null; the request is judged like any other.
    """
    requests = distinct_requests(order_request)
    items = priced_items(request_items(requests), shop_product)
    per_request = items.groupBy("seq").agg(
        F.min(F.when(F.col("rule").isNotNull(), F.struct("pos", "rule"))).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.try_sum(F.coalesce(F.col("qty").cast("decimal(20,0)") * F.col("unit_price"), F.lit(0))).alias("_total"),
    )
    judged = requests.join(per_request, "seq", "left")
    error = (
        F.when(F.col("requests").isNull(), F.lit(REQUESTS_MISSING))
        .when(F.col("_first").isNotNull(), _item_message(F.col("_first")))
        .when(F.col("address").isNull() | (F.col("address") == ""), F.lit(ADDRESS_MISSING))
        .when(~is_account("address"), F.lit(ADDRESS_INVALID))
    )
    return judged.select(
        "seq",
        "ts",
        "user_email",
        "address",
        error.alias("error"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.when(F.col("n_items").isNull(), F.lit(0)).otherwise(F.col("_total").try_cast("decimal(18,2)")).cast("decimal(18,2)").alias("total"),
    )


def place_orders(validated: DataFrame, shop_order: DataFrame | None = None, start: int | None = None) -> DataFrame:
    """New headers for valid requests, ids continuing from the stored maximum in seq order.

    The maximum comes from ``shop_order`` or is given as ``start``.  Returns the
    header columns plus ``seq`` so lines and verdicts can refer to it.
    """
    valid = validated.filter(F.col("error").isNull())
    first = max_id(shop_order, "order_id") if start is None else start
    numbered = number_rows(valid, ["seq"], "order_id", first)
    return numbered.select(
        "seq",
        "order_id",
        F.col("total").alias("price"),
        F.lit("CREATED").alias("status"),
        F.col("ts").alias("created_at"),
        "user_email",
        normal_account("address").alias("customer_account"),
        F.lit(False).alias("paid"),
        F.lit(None).cast("string").alias("courier_account"),
    )


def explode_order_lines(order_request: DataFrame, placed: DataFrame) -> DataFrame:
    """One line per item of every placed request; repeated products stay separate lines."""
    items = request_items(distinct_requests(order_request))
    return items.join(placed.select("seq", "order_id"), "seq").select(
        "order_id",
        F.col("pos").alias("line_no"),
        "product_id",
        F.col("qty").alias("quantity"),
    )


def number_lines(order_line: DataFrame, new_lines: DataFrame) -> DataFrame:
    """New lines as stored: their line_id continues from the stored maximum."""
    numbered = number_rows(new_lines, ["order_id", "line_no"], "line_id", max_id(order_line, "line_id"))
    return numbered.select("line_id", "order_id", "product_id", "quantity")


def intake_verdicts(validated: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per request: accepted, error and the new order id (null when rejected)."""
    return validated.join(placed.select("seq", "order_id"), "seq", "left").select(
        "seq", F.col("error").isNull().alias("accepted"), "error", "order_id"
    )


def intake_daily_counts(validated: DataFrame) -> DataFrame:
    """Per calendar day of request time: requests, accepted, rejected and items accepted."""
    ok = F.col("error").isNull()
    return validated.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(ok).cast("bigint").alias("accepted"),
        F.count_if(~ok).cast("bigint").alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("n_items"))), F.lit(0)).cast("bigint").alias("items"),
    )


VALIDATE_ORDERS_SQL = r"""
WITH r AS (SELECT * FROM order_request QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
items AS (
  SELECT seq, pos, item.id AS id, item.quantity AS quantity,
         TRY_CAST(NULLIF(regexp_extract(item.id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS pid,
         TRY_CAST(NULLIF(regexp_extract(item.quantity, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS qty
  FROM (SELECT seq, unnest(requests) AS item, unnest(range(len(requests))) AS pos FROM r)),
judged AS (
  SELECT i.seq, i.pos,
         CASE WHEN i.id IS NULL THEN 'Product id is missing for request number '
              WHEN i.quantity IS NULL THEN 'Product quantity is missing for request number '
              WHEN i.pid IS NULL OR i.pid <= 0 THEN 'Invalid product id for request number '
              WHEN i.qty IS NULL OR i.qty <= 0 THEN 'Invalid product quantity for request number '
              WHEN p.product_id IS NULL THEN 'Invalid product for request number ' END AS msg
  FROM items i LEFT JOIN shop_product p ON p.product_id = i.pid),
first_fail AS (
  SELECT seq, arg_min(msg || CAST(pos AS VARCHAR) || '.', pos) AS msg FROM judged WHERE msg IS NOT NULL GROUP BY seq)
SELECT r.seq,
       CASE WHEN r.requests IS NULL THEN 'Field requests is missing.'
            WHEN f.msg IS NOT NULL THEN f.msg
            WHEN r.address IS NULL OR r.address = '' THEN 'Field address is missing.'
            WHEN NOT regexp_full_match(r.address, '(0x)?[0-9a-fA-F]{40}') THEN 'Invalid address.' END AS error
FROM r LEFT JOIN first_fail f ON f.seq = r.seq
"""

_VALID_REQUESTS_SQL = f"""
WITH v AS ({VALIDATE_ORDERS_SQL}),
r AS (SELECT * FROM order_request QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT r.*, (SELECT max(order_id) FROM shop_order) + row_number() OVER (ORDER BY r.seq) AS new_order_id
FROM r JOIN v ON v.seq = r.seq WHERE v.error IS NULL
"""

PLACE_ORDERS_SQL = f"""
WITH ok AS ({_VALID_REQUESTS_SQL}),
items AS (SELECT new_order_id, unnest(requests) AS item FROM ok),
totals AS (
  SELECT i.new_order_id, sum(CAST(TRIM(i.item.quantity) AS BIGINT) * CAST(p.price AS DECIMAL(18,2))) AS total
  FROM items i JOIN shop_product p ON p.product_id = CAST(TRIM(i.item.id) AS BIGINT)
  GROUP BY i.new_order_id)
SELECT ok.new_order_id AS order_id, CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS price, 'CREATED' AS status,
       ok.ts AS created_at, ok.user_email, '0x' || regexp_replace(lower(ok.address), '^0x', '') AS customer_account,
       false AS paid, CAST(NULL AS VARCHAR) AS courier_account
FROM ok LEFT JOIN totals t ON t.new_order_id = ok.new_order_id
"""

EXPLODE_ORDER_LINES_SQL = f"""
WITH ok AS ({_VALID_REQUESTS_SQL})
SELECT new_order_id AS order_id, CAST(pos AS INTEGER) AS line_no,
       CAST(TRIM(item.id) AS BIGINT) AS product_id, CAST(TRIM(item.quantity) AS BIGINT) AS quantity
FROM (SELECT new_order_id, unnest(requests) AS item, unnest(range(len(requests))) AS pos FROM ok)
"""

ORDER_INTAKE_SQL = f"""
WITH v AS ({VALIDATE_ORDERS_SQL}), ok AS ({_VALID_REQUESTS_SQL})
SELECT v.seq, v.error IS NULL AS accepted, v.error, ok.new_order_id AS order_id
FROM v LEFT JOIN ok ON ok.seq = v.seq
"""

ORDER_INTAKE_DAILY_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_ORDERS_SQL}),
r AS (SELECT * FROM order_request QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT CAST(r.ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE v.error IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE v.error IS NOT NULL) AS BIGINT) AS rejected,
       CAST(coalesce(sum(len(r.requests)) FILTER (WHERE v.error IS NULL), 0) AS BIGINT) AS items
FROM r JOIN v ON v.seq = r.seq GROUP BY 1
"""
