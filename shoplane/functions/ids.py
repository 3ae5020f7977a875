"""Dense, ordered ids without a single-task global sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the ordering columns and sorted within each partition;
each row's position inside its partition comes from
``monotonically_increasing_id()`` and the partition sizes (one small row per
partition) give each partition's offset.  The tagged rows are checkpointed so
that the positions stay fixed if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import checkpoint

_LOW_BITS = (1 << 33) - 1


def max_id(df: DataFrame, column: str) -> Column:
    """Largest value of an id column as a lazy scalar subquery, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def number_rows(df: DataFrame, order_by: list[str], id_col: str, start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_by``, which must be a total order."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = checkpoint(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so the window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position: Column = F.col("_pos").bitwiseAND(F.lit(_LOW_BITS))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_offset") + position + F.lit(1)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
