"""Publish reports as JSON documents and write tables into fresh folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import number_rows
from shoplane.session import new_run_dir


def document_from_array(array_col: Column, key: str) -> Column:
    """Compact JSON text ``{key: [...]}``; non-ASCII characters are written as they are."""
    return F.to_json(F.struct(array_col.alias(key)))


def sorted_entries(df: DataFrame, sort_cols: list[str], entry_cols: list[str]) -> Column:
    """Aggregate expression: all rows as an array of structs of ``entry_cols``, sorted by ``sort_cols``.

    The sort keys lead the struct so ``sort_array`` orders by them; they are dropped afterwards.
    """
    keyed = F.struct(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(sort_cols)],
        F.struct(*[F.col(c) for c in entry_cols]).alias("_v"),
    )
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"])


def report_document(df: DataFrame, key: str, sort_cols: list[str], entry_cols: list[str]) -> DataFrame:
    """One row holding the whole report as ``{key: [{entry}, ...]}`` in ``document``.

    A report document is a single value by definition; its size is bounded by the
    number of report rows (products or categories), not by the order volume.
    """
    return df.agg(document_from_array(sorted_entries(df, sort_cols, entry_cols), key).alias("document"))


def names_document(df: DataFrame, key: str, sort_cols: list[str], value_col: str) -> DataFrame:
    """One row holding ``{key: [value, ...]}`` with plain values in the given order."""
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(sort_cols)], F.col(value_col).alias("_v"))
    values = F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"])
    return df.agg(document_from_array(values, key).alias("document"))


def write_document(doc: DataFrame, path: str) -> str:
    """Write the one-row ``document`` column as a text file folder at ``path``."""
    doc.select("document").coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet into a new folder; an existing folder is never overwritten."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a table of its own and read back, so that the steps that use it do not compute it again."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, new_run_dir(df.sparkSession, name)))


def _json_value(c: Column) -> Column:
    """JSON text of one scalar value (strings quoted and escaped)."""
    wrapped = F.to_json(F.array(c))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def write_document_parts(
    df: DataFrame, key: str, sort_cols: list[str], path: str, entry_cols: list[str] | None = None, value_col: str | None = None
) -> str:
    """Publish ``{key: [...]}`` without building it in one row or one task.

    Entries are sorted by ``sort_cols`` (a total order) and numbered across
    range partitions; each becomes one line of a text file, the first line
    opening the document and the last one closing it.  Concatenating the part
    files in name order gives the JSON document with one entry per line (raw
    newlines appear only between entries).  Entries are objects of
    ``entry_cols``, or plain values of ``value_col``.
    """
    entry = F.to_json(F.struct(*[F.col(c) for c in entry_cols])) if entry_cols else _json_value(F.col(value_col))
    entries = df.select(*[F.col(c) for c in sort_cols], entry.alias("_json"))
    numbered = number_rows(entries, sort_cols, "_entry_no")
    total = entries.agg(F.count(F.lit(1))).scalar()
    opening = '{"' + key + '":['
    line = F.concat(
        F.when(F.col("_entry_no") == 1, F.lit(opening)).otherwise(F.lit(",")),
        F.col("_json"),
        F.when(F.col("_entry_no") == total, F.lit("]}")).otherwise(F.lit("")),
    )
    if df.limit(1).count() == 0:
        df.sparkSession.createDataFrame([(opening + "]}",)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(path)
        return path
    numbered.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path
