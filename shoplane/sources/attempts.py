"""Steps that survive an interruption: an attempt writes a new folder, and a marker names the one that was finished."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def finished_attempt(spark: SparkSession, step: str) -> str | None:
    """The folder that a finished attempt at ``step`` wrote, or null."""
    try:
        rows = spark.read.schema("attempt string").json(f"{step}/COMMITTED").limit(1).collect()
    except AnalysisException:
        return None
    return rows[0]["attempt"] if rows else None


def write_once(spark: SparkSession, step: str, write: Callable[[str], object]) -> str:
    """The folder of the finished attempt; if there is none, ``write`` fills a new one. Half-written folders are never read."""
    attempt = finished_attempt(spark, step)
    if attempt is None:
        attempt = f"{step}/attempt-{uuid.uuid4().hex}"
        write(attempt)
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").json(f"{step}/COMMITTED")
    return attempt
