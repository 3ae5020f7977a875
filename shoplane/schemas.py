"""Declared column types of the stored shop tables and the raw request logs.

Every reader applies these schemas explicitly; nothing is inferred from files.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


SHOP_CATEGORY = _struct([("category_id", T.LongType()), ("name", T.StringType())])

SHOP_USER = _struct(
    [
        ("user_id", T.LongType()),
        ("email", T.StringType()),
        ("forename", T.StringType()),
        ("surname", T.StringType()),
        ("role", T.StringType()),
    ]
)

SHOP_PRODUCT = _struct(
    [("product_id", T.LongType()), ("name", T.StringType()), ("price", T.DoubleType())]
)

PRODUCT_LINK = _struct(
    [("link_id", T.LongType()), ("product_id", T.LongType()), ("category_id", T.LongType())]
)

SHOP_ORDER = _struct(
    [
        ("order_id", T.LongType()),
        ("price", T.DoubleType()),
        ("status", T.StringType()),
        ("created_at", T.TimestampNTZType()),
        ("user_email", T.StringType()),
        ("customer_account", T.StringType()),
        ("paid", T.BooleanType()),
        ("courier_account", T.StringType()),
    ]
)

ORDER_LINE = _struct(
    [
        ("line_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
    ]
)

ORDER_EVENT = _struct(
    [
        ("seq", T.LongType()),
        ("ts", T.TimestampNTZType()),
        ("kind", T.StringType()),
        ("order_id", T.StringType()),
        ("account", T.StringType()),
        ("balance", T.DecimalType(38, 2)),
    ]
)

ORDER_ITEM = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("quantity", T.StringType(), True)]
)

# The same requests as they lie in log files, numbered in the order of their arrival.
ORDER_EVENT_FILE = T.StructType([T.StructField("file_no", T.LongType()), *ORDER_EVENT.fields])

ORDER_REQUEST = _struct(
    [
        ("seq", T.LongType()),
        ("ts", T.TimestampNTZType()),
        ("user_email", T.StringType()),
        ("requests", T.ArrayType(ORDER_ITEM, True)),
        ("address", T.StringType()),
    ]
)

FEED_LINE = _struct(
    [
        ("feed_id", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("received_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_REQUEST = _struct(
    [
        ("seq", T.LongType()),
        ("ts", T.TimestampNTZType()),
        ("action", T.StringType()),
        ("forename", T.StringType()),
        ("surname", T.StringType()),
        ("email", T.StringType()),
        ("password", T.StringType()),
    ]
)

# Stored tables first, then the raw logs that feed them.
TABLES: dict[str, T.StructType] = {
    "shop_category": SHOP_CATEGORY,
    "shop_user": SHOP_USER,
    "shop_product": SHOP_PRODUCT,
    "product_link": PRODUCT_LINK,
    "shop_order": SHOP_ORDER,
    "order_line": ORDER_LINE,
    "order_event": ORDER_EVENT,
    "order_event_file": ORDER_EVENT_FILE,
    "order_request": ORDER_REQUEST,
    "feed_line": FEED_LINE,
    "account_request": ACCOUNT_REQUEST,
}

STORED_TABLES = ("shop_product", "shop_category", "product_link", "shop_order", "order_line", "shop_user")

# Columns that identify one request in each raw log; rows equal in these are re-deliveries.
REQUEST_KEYS: dict[str, tuple[str, ...]] = {
    "order_event": ("seq",),
    "order_event_file": ("file_no", "seq"),
    "order_request": ("seq",),
    "account_request": ("seq",),
    "feed_line": ("feed_id", "line_no"),
}

MONEY = T.DecimalType(18, 2)
