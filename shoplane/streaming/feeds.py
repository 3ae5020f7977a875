"""Catalog feeds as a stream: each uploaded file's feeds are judged and loaded whole, in the order files arrive.

The file source never splits a file over micro-batches, so a feed, which is
one upload, is always complete.  Each batch is judged and loaded with the
batch loader against the stored catalog plus every row earlier batches added,
and writes its new products, categories, links and feed verdicts into its own
``batch_id`` folders.  Within a batch feeds are ranked by file first, so that
the result does not depend on how files are grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplane import schemas
from shoplane.plans.feeds import compute_feed_load
from shoplane.sources.tables import ShopTables, table_path
from shoplane.streaming.common import read_stream, run_dir, run_until_caught_up, write_batch
from shoplane.streaming.intake import written_before

ADDED = {"shop_product": "products", "shop_category": "categories", "product_link": "links"}
VERDICTS = (
    StructType().add("feed_id", "string").add("accepted", "boolean").add("error", "string").add("products", "long")
)


def first_uploads(lines: DataFrame, judged: DataFrame | None) -> DataFrame:
    """Lines of feeds that were not ``judged`` yet, each feed from the first ``file`` that holds it.

    ``received_at`` becomes the feed's place among all: by file, then by the time the line gives.
    """
    if judged is not None:
        lines = lines.join(judged.select("feed_id"), "feed_id", "left_anti")
    first = lines.groupBy("feed_id").agg(F.min("file").alias("file"))
    return lines.join(first, ["feed_id", "file"]).select(
        "feed_id", "line_no", "line", F.struct("file", "received_at").alias("received_at")
    )


def catalog_feed_stream(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every feed available in the stream; return each feed's verdict and how many products it added.

    A feed that is delivered again in a later file was judged already and changes nothing.
    """
    root = run_dir(spark, "catalog_feed_stream", run)
    lines = read_stream(spark, source or table_path(base, "feed_line"), schemas.FEED_LINE, max_files_per_trigger)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file")
    stored = ShopTables(spark, base)

    def save(batch: DataFrame, batch_id: int) -> None:
        current = {}
        for table in ADDED:
            df = getattr(stored, table)
            earlier = written_before(spark, root, ADDED[table], schemas.TABLES[table], batch_id)
            current[table] = df if earlier is None else df.unionByName(earlier)
        judged = written_before(spark, root, "feeds", VERDICTS, batch_id)
        loaded = compute_feed_load(stored.replace(**current), first_uploads(batch, judged))
        write_batch(loaded["products"].withColumn("price", F.col("price").cast("double")), root, "products", batch_id)
        write_batch(loaded["categories"], root, "categories", batch_id)
        write_batch(loaded["links"], root, "links", batch_id)
        added = F.coalesce(F.col("last_product_id") - F.col("first_product_id") + 1, F.lit(0)).alias("products")
        write_batch(loaded["feeds"].select("feed_id", "accepted", "error", added), root, "feeds", batch_id)

    run_until_caught_up(lines.select("*", file), save, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/feeds").select(VERDICTS.names)
