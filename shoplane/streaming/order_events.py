"""Judge lifecycle requests as they arrive, keeping each order's requests between micro-batches.

The state of the stream is, per order, the requests made for it so far.  A
micro-batch takes up the orders that its requests name and no others: it judges
their requests from the first one on by the rules of the batch job, against the
orders as stored when the stream first started, and reports those that are new.
The state so grows with the requests and not with the stored orders.

Requests are taken in the order of their micro-batch, of their log file, if they
have one, and of ``seq``.  One whose ``seq`` is below the highest one judged for
its order fails with ``Late event.`` and changes nothing, so the result does not
depend on how files are grouped into micro-batches.

Requests that cannot name a stored order (no id, a malformed one, or one beyond
the largest stored) are spread by ``seq`` instead of meeting at one id.  There
is no watermark or timeout: a repeated payment must still fail after delivery,
so the state is kept in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplane import schemas
from shoplane.functions.dealing import tasks_for
from shoplane.functions.ids import max_id
from shoplane.functions.parsing import normal_account, parse_integer
from shoplane.operators import lifecycle as rules
from shoplane.sources.attempts import write_once
from shoplane.sources.documents import write_table
from shoplane.sources.tables import read_table, table_path
from shoplane.streaming.common import batch_path, read_stream, run_dir, run_until_caught_up, write_batch

LATE = "Late event."


def requests_by_order(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Streaming state: all requests so far per order id, or per ``-seq`` for a request that can name no stored order.

    ``events`` may have a ``file_no``, the order in which their log files arrived.
    """
    if "file_no" not in events.columns:
        events = events.withColumn("file_no", F.lit(0).cast("long"))
    number = parse_integer("order_id")
    named = F.coalesce(number.between(1, max_id(stored, "order_id")), F.lit(False))
    request = F.struct("arrived", "file_no", "seq", "ts", "kind", "order_id", "account", "balance")
    return (
        events.withColumn("_oid", F.when(named, number).otherwise(-F.col("seq")))
        # Within a stream this is the recorded start of the micro-batch, also if the batch is run again.
        .withColumn("arrived", F.current_timestamp())
        .groupBy("_oid")
        .agg(F.collect_list(request).alias("requests"))
    )


def turn(last: int) -> WindowSpec:
    """An order's requests from its first one to that ``last`` places after each."""
    return Window.partitionBy("_oid").orderBy("arrived", "file_no", "seq").rowsBetween(Window.unboundedPreceding, last)


def requests_in_turn(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per request, from its first delivery, with its order; ``_late`` if a higher ``seq`` came before it for the same order."""
    state = rules.order_state(orders.withColumnRenamed("courier_account", "_courier"), "_courier")
    newest = F.array_max(F.transform("requests", lambda r: r["arrived"]))
    # Joined while an order is one row, and dealt out as the state is: neither is shuffled again.
    joined = batch.withColumn("_newest", newest).join(state, (F.col("_oid") > 0) & (F.col("_oid") == F.col("_order")), "left")
    requests = joined.select("_oid", "_newest", *state.columns, F.inline("requests"))
    deliveries = Window.partitionBy("_oid", "seq").orderBy("arrived", "file_no", *state.columns)
    return (
        requests.withColumn("_delivery", F.row_number().over(deliveries))
        .filter(F.col("_delivery") == 1)
        .withColumn("_late", F.coalesce(F.col("seq") < F.max("seq").over(turn(-1)), F.lit(False)))
        .select("*", *rules.request_checks())
    )


def judge_in_turn(requests: DataFrame) -> DataFrame:
    """Verdicts on the new requests; ``now`` is the order after the last request that changed it, and null on all others."""

    def take(rows: DataFrame, step: str, good: Column) -> DataFrame:
        """Mark the requests that are good for a step, and those that come after one."""
        rows = rows.withColumn(step, F.coalesce(~F.col("_late") & good, F.lit(False)))
        return rows.withColumn(f"{step}_before", F.coalesce(F.max(step).over(turn(-1)), F.lit(False)))

    rows = take(requests, "_pays", rules.may_pay())
    rows = take(rows, "_picks", rules.may_pick_up() & (F.col("_paid") | F.col("_pays_before")))
    rows = take(rows, "_delivers", rules.may_deliver() & ((F.col("_status") == "PENDING") | F.col("_picks_before")))
    steps = ("_pays", "_picks", "_delivers")
    error = (
        F.when(F.col("order_id").isNull(), F.lit(rules.MISSING_ID))
        .when(F.col("_order").isNotNull() & F.col("_late"), F.lit(LATE))
        .otherwise(rules.request_error(*[F.col(f"{step}_before") for step in steps]))
    )
    changes = reduce(or_, [F.col(step) & ~F.col(f"{step}_before") for step in steps])
    paid, picked, delivered = (F.col(step) | F.col(f"{step}_before") for step in steps)
    courier = F.first(F.when(F.col("_picks"), normal_account("account")), ignorenulls=True).over(turn(0))
    now = F.struct(
        (F.col("_paid") | paid).alias("paid"),
        F.when(delivered, F.lit("COMPLETE")).when(picked, F.lit("PENDING")).otherwise(F.col("_status")).alias("status"),
        F.when(picked, courier).otherwise(F.col("_courier")).alias("courier_account"),
    )
    return (
        rows.withColumns({"error": error, "_change": F.when(changes, F.col("seq")), "now": now})
        .withColumn("now", F.when(F.col("seq") == F.max("_change").over(turn(Window.unboundedFollowing)), F.col("now")))
        .filter(F.col("arrived") == F.col("_newest"))
        .select("seq", "file_no", "ts", "kind", "order_id", F.isnull("error").alias("accepted"), "error", "_oid", "now")
    )


def judge_new_requests(
    spark: SparkSession, base: str, root: str, events: DataFrame, handle: Callable[[DataFrame, int], None]
) -> None:
    """Judge what is new in the stream; ``handle`` gets each micro-batch's verdicts and number.

    It must read the verdicts only once, as reading them again would run the state operators again.
    """
    needed = [f for f in schemas.SHOP_ORDER if f.name not in ("created_at", "user_email")]
    orders = read_table(spark, base, "shop_order").select(*[f.name for f in needed])
    stored = spark.read.schema(StructType(needed)).parquet(write_once(spark, f"{root}/stored_orders", orders.write.parquet))

    def judge(batch: DataFrame, batch_id: int) -> None:
        handle(judge_in_turn(requests_in_turn(batch, stored)), batch_id)

    # A micro-batch runs in as many tasks as the state has, however large it is: a task gets a bounded number of orders.
    run_until_caught_up(requests_by_order(events, stored), judge, f"{root}/checkpoint", "update", tasks_for(stored))


VERDICTS = "verdicts"
ORDER_CHANGES = "order_changes"
VERDICT_SCHEMA = "seq long, file_no long, ts timestamp_ntz, kind string, order_id string, accepted boolean, error string"


def order_event_stream(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Judge every request available in the stream, resuming from ``run`` if given; return all verdicts."""
    root = judge_stream(spark, base, "order_event", run_dir(spark, "order_event_stream", run), source, max_files_per_trigger)
    return read_verdicts(spark, root).select("seq", "kind", "order_id", "accepted", "error")


def judge_stream(spark: SparkSession, base: str, table: str, root: str, source: str | None, max_files: int | None) -> str:
    """Judge what is new in the stream, then write the order table as it is now; returns the run folder."""
    events = read_stream(spark, source or table_path(base, table), schemas.TABLES[table], max_files)

    def save(verdicts: DataFrame, batch_id: int) -> None:
        write_batch(verdicts, root, VERDICTS, batch_id)
        written = spark.read.schema(verdicts.schema).parquet(batch_path(root, VERDICTS, batch_id))
        changed = written.filter("now is not null").select(F.col("_oid").alias("order_id"), "now.*")
        write_batch(changed, root, ORDER_CHANGES, batch_id)

    judge_new_requests(spark, base, root, events, save)
    store_orders(spark, base, root)
    return root


def store_orders(spark: SparkSession, base: str, root: str) -> str:
    """Write ``shop_order`` as it is after the last finished micro-batch of a run folder; returns the folder it is in.

    A run without new requests leaves the table it finds.
    """
    last = read_verdicts(spark, root).agg(F.max("batch_id")).first()[0]
    return write_once(
        spark,
        f"{root}/orders-{last}",
        lambda attempt: write_table(current_orders(spark, base, root), f"{attempt}/shop_order.parquet"),
    )


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    verdicts = f"{root}/{VERDICTS}"
    return spark.read.schema(f"{VERDICT_SCHEMA}, batch_id long").option("basePath", verdicts).parquet(verdicts)


def late_event_log(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Judge requests whose log files arrive out of order; those older than one already judged for their order fail.

    Files are taken as they arrive, which must be in the order of their ``file_no``.
    """
    root = judge_stream(spark, base, "order_event_file", run_dir(spark, "late_event_log", run), source, max_files_per_trigger)
    return read_verdicts(spark, root).select("seq", "file_no", "kind", "order_id", "accepted", "error")


def current_orders(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The stored orders overlaid with the latest written state of each changed order."""
    schema = "order_id long, paid boolean, status string, courier_account string, batch_id long"
    changes = spark.read.schema(schema).option("basePath", f"{root}/{ORDER_CHANGES}").parquet(f"{root}/{ORDER_CHANGES}")
    latest = changes.groupBy("order_id").agg(F.max_by(F.struct("paid", "status", "courier_account"), "batch_id").alias("_s"))
    stored = read_table(spark, base, "shop_order")
    return stored.join(latest, "order_id", "left").select(
        "order_id",
        "price",
        F.coalesce("_s.status", "status").alias("status"),
        "created_at",
        "user_email",
        "customer_account",
        F.coalesce("_s.paid", "paid").alias("paid"),
        F.when(F.col("_s").isNotNull(), F.col("_s.courier_account")).otherwise(F.col("courier_account")).alias("courier_account"),
    )
