"""Read request logs sent as JSON lines, keeping every field as text until validation.

Order requests, lifecycle requests and account requests arrive as JSON
objects whose fields may hold anything (``"x"``, ``true``, ``2.7``).  Reading
with text leaves keeps such values as they were sent, so the validators judge
them instead of the JSON reader nulling them; only the arrival fields
(``seq``, ``ts`` and a balance) are converted to the declared types, with
``try_cast`` so that a bad value becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane import schemas


def _text_leaves(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _text_leaves(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_text_leaves(dtype.elementType), True)
    return T.StringType()


def text_schema(name: str) -> T.StructType:
    """The declared schema of a request log with every leaf read as text."""
    return _text_leaves(schemas.TABLES[name])


def read_json_requests(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON lines of one request log, with arrival fields typed and every request field as sent."""
    raw = spark.read.schema(text_schema(name)).option("mode", "PERMISSIVE").json(path)
    declared = schemas.TABLES[name]
    columns = []
    for field in declared.fields:
        if isinstance(field.dataType, (T.StringType, T.ArrayType)):
            columns.append(F.col(field.name).alias(field.name))
        else:
            columns.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*columns)
