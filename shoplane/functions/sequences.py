"""Per-key "previous row" values that stay balanced when one key holds a large share of the rows.

A window partitioned by the key alone sorts every row of a hot key in one
task.  Here each key's rows are cut into blocks of ``span`` consecutive order
values; the window runs inside a block (at most ``span`` rows), and the first
row of a block takes its value from the nearest earlier block of the same key,
looked up on a table with one row per (key, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 20


def _join_blocks(rows: DataFrame, blocks: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join per-block values back to rows on (key, block); a null key matches itself, as in a window."""
    right = blocks.withColumnRenamed(key, "_bkey").withColumnRenamed("_blk", "_bblk")
    cond = rows[key].eqNullSafe(right["_bkey"]) & (rows["_blk"] == right["_bblk"])
    return rows.join(right, cond, how).drop("_bkey", "_bblk")


def previous_in_key(df: DataFrame, key: str, order: str, value: str, out: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` by integer column ``order`` (null for the first)."""
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(span)))
    inside = Window.partitionBy(key, "_blk").orderBy(order)
    blocked = blocked.withColumn("_prev_in", F.lag(value).over(inside)).withColumn(
        "_is_first", F.row_number().over(inside) == 1
    )
    blocks = blocked.groupBy(key, "_blk").agg(F.max_by(value, order).alias("_last"))
    carried = blocks.select(
        key, "_blk", F.lag("_last").over(Window.partitionBy(key).orderBy("_blk")).alias("_carry")
    )
    return (
        _join_blocks(blocked, carried, key)
        .withColumn(out, F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_prev_in")))
        .drop("_blk", "_prev_in", "_is_first", "_carry")
    )


def last_before_in_key(df: DataFrame, key: str, order: str, value: str, out: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out``: the last non-null ``value`` strictly before each row within its ``key``."""
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(span)))
    before = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in", F.last(value, ignorenulls=True).over(before))
    blocks = blocked.filter(F.col(value).isNotNull()).groupBy(key, "_blk").agg(F.max_by(value, order).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = _join_blocks(blocked.select(key, "_blk").distinct(), blocks, key, "left")
    carried = all_blocks.select(key, "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        _join_blocks(blocked, carried, key)
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_blk", "_in", "_carry")
    )


def running_total(df: DataFrame, key: str, order: str, value: str, out: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up to this one by integer column ``order``.

    Each block adds up its own rows and then the total of the blocks before it.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(span)))
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(key, "_blk").agg(F.sum(value).alias("_total"))
    carried = blocks.select(key, "_blk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    return (
        _join_blocks(blocked.withColumn("_in", F.sum(value).over(inside)), carried, key)
        .withColumn(out, F.col("_in") + F.col("_carry"))
        .drop("_blk", "_in", "_carry")
    )
