"""Catalog feeds: read uploaded CSV files as numbered lines and split lines into fields.

A feed line is one headerless CSV record ``categories,name,price``.  Fields are
split by a Java regular expression in the JVM: a field that starts with a
double quote runs to its closing quote (a doubled quote inside stands for one
quote and commas inside are text); any other field runs to the next comma.  A
line that does not follow this grammar (an unterminated quote, or text after a
closing quote) is malformed and gets no fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.session import checkpoint

_QUOTED = r'"(?:[^"]|"")*+"'
_PLAIN = r'[^,"][^,]*+'
# One field: quoted, plain or empty, starting at the line start or after a comma.
FIELD_PATTERN = rf"(?<=^|,)({_QUOTED}|{_PLAIN}|)(?=,|$)"
# A whole well-formed line: fields separated by commas.
LINE_PATTERN = rf"^(?:{_QUOTED}|{_PLAIN}|)(?:,(?:{_QUOTED}|{_PLAIN}|))*+$"


def _unquote(field: F.Column) -> F.Column:
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def split_fields(line: F.Column) -> F.Column:
    """Array of the line's fields as text, or null for a malformed line; an empty line has none."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.rlike(LINE_PATTERN), F.transform(raw, _unquote))
    )


def parse_feed_lines(feed_line: DataFrame) -> DataFrame:
    """One row per distinct (feed_id, line_no): field count and the first three fields as text."""
    # A line delivered twice is an identical row: whole-row distinct drops it with a hash aggregate.
    lines = feed_line.distinct()
    fields = split_fields(F.col("line"))
    return lines.select(
        "feed_id",
        "line_no",
        "received_at",
        F.when(fields.isNotNull(), F.size(fields)).cast("int").alias("n_fields"),
        F.get(fields, 0).alias("categories"),
        F.get(fields, 1).alias("name"),
        F.get(fields, 2).alias("price"),
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded feed files as (feed_id, line_no, line, received_at), numbering lines from 0.

    Each file may be split over many tasks.  A row's position within its split
    comes from ``monotonically_increasing_id()``; the line counts of earlier
    splits of the same file give the split's offset.  Blank lines are kept.
    The feed id is the file name without its extension and ``received_at`` the
    file's modification time.
    """
    text = spark.read.text(path)
    # Files written by write_feed_files sit in feed_id=... folders; plain uploads are named by feed.
    feed_id = F.col("feed_id") if "feed_id" in text.columns else F.regexp_replace(
        F.col("_metadata.file_name"), r"\.[^.]*$", ""
    )
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        feed_id.cast("string").alias("_feed"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    raw = checkpoint(raw)
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks.select("_file", "_block", "_offset", "_first"), ["_file", "_block"])
    return numbered.select(
        F.col("_feed").alias("feed_id"),
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint").alias("line_no"),
        "line",
        F.col("_mtime").cast("timestamp_ntz").alias("received_at"),
    )


def write_feed_files(feed_line: DataFrame, path: str) -> str:
    """Write each feed's lines, in line order, as one text file per feed under ``path``."""
    (
        feed_line.repartition("feed_id")
        .sortWithinPartitions("feed_id", "line_no")
        .select("feed_id", "line")
        .write.mode("errorifexists")
        .partitionBy("feed_id")
        .text(path)
    )
    return path
