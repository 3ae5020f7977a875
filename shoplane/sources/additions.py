"""Tables that grow by additions: only new rows are written, and every earlier version stays readable.

A log lists the folders that each table consists of.  An addition first writes
its rows into folders of their own and then adds one file to the log, which
names the folders of all tables it touches: readers see an addition whole or
not at all, and folders that an interrupted one left behind are never read.
One writer at a time adds to a log.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane import schemas
from shoplane.sources.documents import write_table

LOG_SCHEMA = "version long, label string, table string, folder string"


def as_stored(rows: DataFrame, table: str, *more: str) -> DataFrame:
    """The columns of a stored table with their declared types, and ``more`` columns as they are."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[table].fields], *more)


@dataclass
class GrowingTables:
    """The tables whose log lies in ``folder``."""

    spark: SparkSession
    folder: str

    def log(self) -> list:
        """One row per version and table; small, as it grows with the number of additions."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/log").orderBy("version", "table").collect()
        except AnalysisException:
            return []

    def commit(self, additions: dict[str, dict[str, list[str]]]) -> int:
        """Make written folders part of their tables, one version for each label; returns the version of the last one.

        A label that is in the log already changes nothing.
        """
        versions = {row.label: row.version for row in self.log()}
        new = [label for label in additions if label not in versions]
        versions |= {label: number for number, label in enumerate(new, max(versions.values(), default=-1) + 1)}
        rows = [
            (versions[label], label, table, folder) for label in new for table, own in additions[label].items() for folder in own
        ]
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.folder}/log")
        return versions[[*additions][-1]]

    def start(self, stored: dict[str, list[str]]) -> GrowingTables:
        """Version 0: the tables as stored, which are read where they are."""
        self.commit({"stored": stored})
        return self

    def add(self, label: str, rows: dict[str, DataFrame]) -> int:
        """Write the new rows of each table and commit them together."""
        if any(row.label == label for row in self.log()):
            return self.commit({label: {}})
        target = self.new_folder()
        return self.commit({label: {name: [write_table(as_stored(df, name), f"{target}/{name}")] for name, df in rows.items()}})

    def new_folder(self) -> str:
        return f"{self.folder}/rows-{uuid.uuid4().hex}"

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of each table in a version, by default the newest."""
        found: dict[str, list[str]] = {}
        for row in self.log():
            if version is None or row.version <= version:
                found.setdefault(row.table, []).append(row.folder)
        return found

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[table]).parquet(*self.folders(version)[table])


@dataclass
class MonthlyTable:
    """A table stored by month in ``folder``: writing it again replaces its months, and one month is read alone.

    Every write has a folder of its own, and the log says which folder holds a month now.  Replaced
    folders are not removed, so readers that are still at work keep what they read.
    """

    spark: SparkSession
    folder: str

    def months(self) -> dict[str, str]:
        """The folder that holds each month (``2025-03``)."""
        latest = {row.table: row.folder for row in GrowingTables(self.spark, self.folder).log()}
        return {month: folder for month, folder in latest.items() if folder}

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, dated by their column ``month``, in place of all that the table holds."""
        log = GrowingTables(self.spark, self.folder)
        target = log.new_folder()
        part = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("none"))
        rows.withColumn("part", part).write.partitionBy("part").parquet(target)
        written = self.spark.read.schema("part string").parquet(target).distinct().collect()
        gone = dict.fromkeys(self.months(), [None])
        log.commit({target: gone | {row.part: [f"{target}/part={row.part}"] for row in written}})

    def read(self, schema: str, month: str | None = None) -> DataFrame:
        folders = [folder for own, folder in self.months().items() if month in (None, own)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
