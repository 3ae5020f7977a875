"""Live reports over the lifecycle request stream."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplane import schemas
from shoplane.functions.parsing import parse_integer
from shoplane.functions.time import hour_start
from shoplane.operators.lifecycle import ORDER_EVENT_REPLAY_SQL
from shoplane.operators.reports import PRODUCT_STATISTICS_SQL, product_units
from shoplane.sources.attempts import write_once
from shoplane.sources.tables import read_table, table_path
from shoplane.streaming.common import read_stream, run_dir, write_batch
from shoplane.streaming.intake import written_before
from shoplane.streaming.order_events import judge_new_requests

HOURLY = "hourly_counts"
MOVED = "moved_units"
UPDATES = "report_updates"
MOVED_SCHEMA = StructType([StructField("product_id", LongType()), StructField("moved", LongType())])
UPDATE_SCHEMA = StructType(
    [StructField("product_id", LongType()), StructField("sold", LongType()), StructField("waiting", LongType())]
)


def hourly_event_counts(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests per hour of request time and kind, updated as late rows arrive; a repeated seq counts once.

    The aggregation keeps every hour in its state (no watermark), so a request
    that arrives days late still updates its hour.  Each micro-batch writes the
    hours it changed; the current counts are the latest written value per hour.
    """
    root = run_dir(spark, "hourly_event_counts", run)
    events = read_stream(spark, source or table_path(base, "order_event"), schemas.ORDER_EVENT, max_files_per_trigger)
    counts = (
        events.dropDuplicates(["seq"])
        .groupBy(hour_start("ts").alias("window_start"), "kind")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, root, HOURLY, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = (
        spark.read.schema("window_start timestamp_ntz, kind string, events long, batch_id long")
        .option("basePath", f"{root}/{HOURLY}")
        .parquet(f"{root}/{HOURLY}")
    )
    return written.groupBy("window_start", "kind").agg(F.max_by("events", "batch_id").alias("events"))


def live_product_statistics(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-product sold and waiting units, kept current as lifecycle requests stream in.

    Only an accepted delivery changes these numbers: its order's units move
    from waiting to sold.  Each micro-batch writes the units it moved per
    product and the updated report rows of the products it touched (stored
    figures plus every move so far); the report is the stored figures
    overlaid with the latest update of each product.
    """
    root = run_dir(spark, "live_product_statistics", run)
    events = read_stream(spark, source or table_path(base, "order_event"), schemas.ORDER_EVENT, max_files_per_trigger)
    shop_order = read_table(spark, base, "shop_order")
    open_units = _open_order_units(spark, base, root).persist(StorageLevel.MEMORY_AND_DISK)
    stored = product_units(read_table(spark, base, "order_line"), shop_order).persist(StorageLevel.MEMORY_AND_DISK)

    def save(verdicts: DataFrame, batch_id: int) -> None:
        delivered = verdicts.filter(F.col("accepted") & (F.col("kind") == "deliver")).select(parse_integer("order_id").alias("order_id"))
        moved = (
            open_units.join(delivered, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("units").cast("bigint").alias("moved"))
        ).persist()
        write_batch(moved, root, MOVED, batch_id)
        earlier = written_before(spark, root, MOVED, MOVED_SCHEMA, batch_id)
        so_far = moved if earlier is None else moved.unionByName(earlier.join(moved.select("product_id"), "product_id", "left_semi"))
        totals = so_far.groupBy("product_id").agg(F.sum("moved").alias("_moved"))
        updated = stored.join(totals, "product_id").select(
            "product_id",
            (F.col("sold") + F.col("_moved")).cast("bigint").alias("sold"),
            (F.col("waiting") - F.col("_moved")).cast("bigint").alias("waiting"),
        )
        write_batch(updated, root, UPDATES, batch_id)
        moved.unpersist()

    judge_new_requests(spark, base, root, events, save)
    open_units.unpersist()
    stored.unpersist()
    return live_report(spark, base, root)


def _open_order_units(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Units per (order, product) of the orders not yet complete, prepared once per run.

    Only these orders can be delivered by the stream, so micro-batches look up
    deliveries here instead of in every order line.  The table is sorted by
    order id, so Parquet statistics let a lookup skip most of it.
    """
    open_orders = read_table(spark, base, "shop_order").filter(F.col("status") != "COMPLETE").select("order_id")
    units = (
        read_table(spark, base, "order_line")
        .join(open_orders, "order_id", "left_semi")
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    laid_out = units.repartitionByRange("order_id").sortWithinPartitions("order_id")
    path = write_once(spark, f"{root}/open_order_units", laid_out.write.parquet)
    return spark.read.schema("order_id long, product_id long, units long").parquet(path)


def live_report(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The product report as of the last committed micro-batch: stored figures overlaid with the latest updates."""
    stored = product_units(read_table(spark, base, "order_line"), read_table(spark, base, "shop_order"))
    try:
        updates = (
            spark.read.schema(StructType(UPDATE_SCHEMA.fields + [StructField("batch_id", LongType())]))
            .option("basePath", f"{root}/{UPDATES}")
            .parquet(f"{root}/{UPDATES}")
        )
    except AnalysisException:
        updates = None
    if updates is not None:
        latest = updates.groupBy("product_id").agg(F.max_by(F.struct("sold", "waiting"), "batch_id").alias("_u"))
        stored = stored.join(latest, "product_id", "left").select(
            "product_id",
            F.coalesce(F.col("_u.sold"), F.col("sold")).alias("sold"),
            F.coalesce(F.col("_u.waiting"), F.col("waiting")).alias("waiting"),
        )
    return (
        stored.join(read_table(spark, base, "shop_product").select("product_id", "name"), "product_id")
        .filter((F.col("sold") > 0) | (F.col("waiting") > 0))
        .select("product_id", "name", "sold", "waiting")
    )


# Expected-result SQL (DuckDB) for the final state of the two live reports.
HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, kind, CAST(count(DISTINCT seq) AS BIGINT) AS events
FROM order_event GROUP BY 1, 2
"""

LIVE_PRODUCT_STATISTICS_SQL = "WITH replayed AS (" + ORDER_EVENT_REPLAY_SQL + ") " + PRODUCT_STATISTICS_SQL.replace(
    "JOIN shop_order o", "JOIN replayed o"
)
