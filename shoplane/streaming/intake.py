"""Order requests as a stream: validate and place them, appending orders and lines exactly once.

Each micro-batch is validated against the catalog as stored, and its accepted
requests get dense ids that continue after the stored maximum and every id
written by earlier batches.  A batch's orders, lines and verdicts go into its
own ``batch_id`` folders, so a re-run batch overwrites them with the same ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplane import schemas
from shoplane.functions.ids import number_rows
from shoplane.operators import orders as ops
from shoplane.sources.tables import read_table, table_path
from shoplane.streaming.common import read_stream, run_dir, run_until_caught_up, write_batch

ORDERS = "orders"
LINES = "lines"
VERDICTS = "verdicts"
MAXIMA = "maxima"
MAXIMA_SCHEMA = StructType([StructField("max_order_id", LongType()), StructField("max_line_id", LongType())])


def written_before(spark: SparkSession, root: str, name: str, schema: StructType, before: int) -> DataFrame | None:
    """Rows that batches before ``before`` wrote under ``name``, or None before the first write."""
    path = f"{root}/{name}"
    try:
        written = spark.read.schema(StructType(schema.fields + [StructField("batch_id", LongType())])).option(
            "basePath", path
        ).parquet(path)
    except AnalysisException:
        return None
    return written.filter(F.col("batch_id") < before).drop("batch_id")


def order_intake_stream(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Place every request available in the stream; return one verdict per distinct seq."""
    root = run_dir(spark, "order_intake_stream", run)
    requests = read_stream(spark, source or table_path(base, "order_request"), schemas.ORDER_REQUEST, max_files_per_trigger)
    # The catalog is read once and cached for the lookups of every micro-batch.
    shop_product = read_table(spark, base, "shop_product").persist(StorageLevel.MEMORY_AND_DISK)
    # The stored maxima are read once; each batch records its own maxima in a one-row file, so a
    # batch never scans the stored orders or lines to find the next free ids.
    stored_max = (
        read_table(spark, base, "shop_order").agg(F.coalesce(F.max("order_id"), F.lit(0)).cast("bigint")).first()[0],
        read_table(spark, base, "order_line").agg(F.coalesce(F.max("line_id"), F.lit(0)).cast("bigint")).first()[0],
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        earlier = written_before(spark, root, MAXIMA, MAXIMA_SCHEMA, batch_id)
        order_start, line_start = stored_max
        if earlier is not None:
            row = earlier.agg(F.max("max_order_id"), F.max("max_line_id")).first()
            order_start = max(order_start, row[0] or 0)
            line_start = max(line_start, row[1] or 0)
        validated = ops.validate_orders(batch, shop_product).persist()
        placed = ops.place_orders(validated, start=order_start).persist()
        lines = ops.explode_order_lines(batch, placed)
        new_lines = number_rows(lines, ["order_id", "line_no"], "line_id", line_start).persist()
        write_batch(placed.drop("seq").withColumn("price", F.col("price").cast("double")), root, ORDERS, batch_id)
        write_batch(new_lines.select("line_id", "order_id", "product_id", "quantity"), root, LINES, batch_id)
        write_batch(ops.intake_verdicts(validated, placed), root, VERDICTS, batch_id)
        maxima = spark.createDataFrame(
            [(
                placed.agg(F.max("order_id")).first()[0] or order_start,
                new_lines.agg(F.max("line_id")).first()[0] or line_start,
            )],
            MAXIMA_SCHEMA,
        )
        write_batch(maxima, root, MAXIMA, batch_id)
        new_lines.unpersist()
        placed.unpersist()
        validated.unpersist()

    run_until_caught_up(requests.dropDuplicates(["seq"]), save, f"{root}/checkpoint")
    return (
        spark.read.schema("seq long, accepted boolean, error string, order_id long, batch_id long")
        .option("basePath", f"{root}/{VERDICTS}")
        .parquet(f"{root}/{VERDICTS}")
        .drop("batch_id")
    )
