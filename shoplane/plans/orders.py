"""Order intake jobs: validate requests, place orders and append them to the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane import schemas
from shoplane.operators import orders as ops
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.additions import GrowingTables, as_stored
from shoplane.sources.documents import write_table
from shoplane.sources.tables import ShopTables


def validate_orders(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.validate_orders(t.order_request, t.shop_product).select("seq", "error")


def _placed(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    validated = checkpoint(ops.validate_orders(t.order_request, t.shop_product))
    return validated, ops.place_orders(validated, t.shop_order)


def place_orders(spark: SparkSession, base: str) -> DataFrame:
    _, placed = _placed(ShopTables(spark, base))
    return placed.drop("seq")


def explode_order_lines(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    _, placed = _placed(t)
    return ops.explode_order_lines(t.order_request, placed)


def run_order_intake(t: ShopTables, job: str, root: str | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Validate, place and store: returns the verdicts and the folders of shop_order and order_line.

    Only the new orders and lines are written; the stored ones stay where they are.
    """
    spark = t.spark
    validated, placed = _placed(t)
    lines = ops.explode_order_lines(t.order_request, placed)
    verdicts = ops.intake_verdicts(validated, placed)
    root = root or new_run_dir(spark, job)
    write_table(verdicts, f"{root}/order_intake_verdicts.parquet")
    tables = GrowingTables(spark, root).start(t.folders("shop_order", "order_line"))
    tables.add("order intake", {"shop_order": placed, "order_line": ops.number_lines(t.order_line, lines)})
    return spark.read.parquet(f"{root}/order_intake_verdicts.parquet"), tables.folders()


def order_intake(spark: SparkSession, base: str) -> DataFrame:
    """Take every order request to stored orders; return one verdict per request."""
    verdicts, _ = run_order_intake(ShopTables(spark, base), "order_intake")
    return verdicts


def order_intake_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.intake_daily_counts(ops.validate_orders(t.order_request, t.shop_product))


def order_table_versions(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Add the accepted requests to the stored orders month by month; return what each version of the tables holds.

    With the folder of an earlier run, only months that it has not loaded are added.
    """
    tables = GrowingTables(spark, run or new_run_dir(spark, "order_table_versions"))
    t = ShopTables(spark, base)
    tables.start(t.folders("shop_order", "order_line"))
    t = t.replace(**tables.folders())
    loaded = [row.label for row in tables.log()]
    month = F.date_format("ts", "yyyy-MM")
    valid = ops.validate_orders(t.order_request, t.shop_product).filter(F.col("error").isNull() & ~month.isin(loaded))
    placed = checkpoint(ops.place_orders(checkpoint(valid), t.shop_order))
    lines = ops.number_lines(t.order_line, ops.explode_order_lines(t.order_request, placed))
    dated = placed.withColumn("part", F.date_format("created_at", "yyyy-MM"))
    target = tables.new_folder()
    parts = {
        "shop_order": as_stored(dated, "shop_order", "part"),
        "order_line": as_stored(lines.join(dated.select("order_id", "part"), "order_id"), "order_line", "part"),
    }
    added: dict[str, dict[str, list[str]]] = {}
    for name, rows in parts.items():
        # All months are written at once; each becomes part of the tables when it is committed.
        rows.write.partitionBy("part").parquet(f"{target}/{name}")
        for row in spark.read.schema("part string").parquet(f"{target}/{name}").distinct().collect():
            added.setdefault(row.part, {})[name] = [f"{target}/{name}/part={row.part}"]
    if added:
        tables.commit(dict(sorted(added.items())))
    return version_totals(tables)


def version_totals(tables: GrowingTables) -> DataFrame:
    """Per version: its month, the rows it added, and the orders, lines and value of the tables when it is read."""
    spark, log = tables.spark, tables.log()
    versions = spark.createDataFrame(sorted({(row.label, row.version) for row in log}), "label string, version long")
    counted = []
    # All months that were written together are counted in one scan.
    for table, folder in sorted({(row.table, row.folder.split("/part=")[0]) for row in log}):
        monthly = any(row.folder.startswith(f"{folder}/part=") for row in log)
        names = schemas.TABLES[table]
        rows = spark.read.schema(T.StructType([*names, T.StructField("part", T.StringType())]) if monthly else names).parquet(folder)
        value = F.sum("price") if table == "shop_order" else F.lit(None)
        counted.append(
            rows.groupBy(F.col("part") if monthly else F.lit("stored").alias("part"))
            .agg(F.count(F.lit(1)).alias("rows"), value.cast("double").alias("value"))
            .select(F.col("part").alias("label"), F.lit(table).alias("table"), "rows", "value")
        )
    orders, lines = (F.coalesce(F.sum(F.when(F.col("table") == t, F.col("rows"))), F.lit(0)) for t in ("shop_order", "order_line"))
    per_label = reduce(DataFrame.unionByName, counted).groupBy("label").agg(
        orders.alias("new_orders"), lines.alias("new_lines"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("new_value")
    )
    per_version = versions.join(per_label, "label", "left").fillna(0)
    # One row per version.
    so_far = Window.orderBy("version")
    is_first = F.col("version") == 0
    return per_version.select(
        F.col("version").cast("bigint").alias("version"),
        F.when(~is_first, F.to_date(F.concat("label", F.lit("-01")))).alias("month"),
        F.when(is_first, F.lit(0)).otherwise(F.col("new_orders")).cast("bigint").alias("added_orders"),
        F.when(is_first, F.lit(0)).otherwise(F.col("new_lines")).cast("bigint").alias("added_lines"),
        F.sum("new_orders").over(so_far).cast("bigint").alias("orders"),
        F.sum("new_lines").over(so_far).cast("bigint").alias("lines"),
        F.sum("new_value").over(so_far).alias("value"),
    )
