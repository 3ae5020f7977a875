"""Deal rows out by key to as many tasks as their number calls for.

Spark sizes the partitions of a shuffle by their bytes.  Rows of a few ids are
packed to some bytes each, but take hundreds when a task joins, sorts and groups
them, so steps that hold nearly every row choose their number of tasks by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks ``rows`` needs; counting a stored table reads no column."""
    return 1 + rows.count() // ROWS_PER_TASK


def deal_out(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` in ``tasks`` partitions by ``keys``; tables dealt alike are joined and grouped by key as they lie."""
    return rows.repartition(tasks, *keys)
