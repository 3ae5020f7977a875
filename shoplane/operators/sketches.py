"""Estimates and samples: distinct buyers, price quantiles, heavy hitters, stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.dealing import deal_out, tasks_for
from shoplane.functions.parsing import fold


def approx_distinct_buyers_per_product(order_line: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Distinct buyer emails (lower-cased) per product.

    A sketch cannot promise a 5% relative error on products with a dozen
    buyers, so all buyers are counted, each as a 64-bit hash of the email.  Few
    (product, buyer) pairs repeat, so they are dealt out by the pair (which
    spreads a best-selling product over all tasks) before they are grouped.
    """
    tasks = tasks_for(order_line)
    email = fold("user_email")
    buyers = shop_order.select("order_id", F.when(email.isNotNull(), F.xxhash64(email)).alias("buyer"))
    bought = deal_out(order_line.select("order_id", "product_id"), tasks, "order_id").join(
        deal_out(buyers, tasks, "order_id"), "order_id"
    )
    return (
        deal_out(bought.select("product_id", "buyer"), tasks, "product_id", "buyer")
        .groupBy("product_id")
        .agg(F.count_distinct("buyer").cast("double").alias("buyers_estimate"))
    )


def approx_order_price_quantiles(shop_order: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of stored totals per status (rank error about 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        shop_order.groupBy("status")
        .agg(q.alias("_q"))
        .select(
            "status",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def heavy_hitter_products(order_line: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product with partial aggregation is exact and as cheap as a
    sketch: each task ships at most one row per product it saw.
    """
    total = order_line.agg(F.count(F.lit(1))).scalar()
    return (
        order_line.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .filter(F.col("_lines") >= total * F.lit(share))
        .select("product_id", F.col("_lines").cast("double").alias("lines_estimate"))
    )


def uniform_from_key(key: F.Column, seed: int) -> F.Column:
    """A number in [0, 1) fixed by the key and the seed, independent of partitioning."""
    bits = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53))
    return bits.cast("double") / float(1 << 53)


def stratified_order_sample(shop_order: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each order independently with probability ``fraction`` within every status.

    The draw depends only on (seed, order_id, status), so the same seed gives
    the same sample on any cluster layout.
    """
    draw = uniform_from_key(F.concat_ws("\u0001", F.col("status"), F.col("order_id").cast("string")), seed)
    return shop_order.filter(draw < F.lit(fraction))
