"""Lifecycle jobs: judge the request log, replay it onto the orders and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import ledger
from shoplane.operators import lifecycle as ops
from shoplane.plans.catalog import write_tables
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.documents import write_table
from shoplane.sources.tables import ShopTables


def order_event_verdicts(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.judge_events(ops.distinct_events(t.order_event), t.shop_order)


def run_replay(t: ShopTables, job: str, root: str | None = None) -> DataFrame:
    """Write the verdicts and the updated orders to a new folder (or ``root``); return the updated orders."""
    events = ops.distinct_events(t.order_event)
    prepared = ops.lifecycle_steps(events, t.shop_order)
    root = root or new_run_dir(t.spark, job)
    write_table(ops.judge_events(events, t.shop_order, prepared), f"{root}/order_event_verdicts.parquet")
    replayed = ops.replay_orders(events, t.shop_order, prepared)
    return write_tables(t.spark, job, {"shop_order": replayed}, root)["shop_order"]


def order_event_replay(spark: SparkSession, base: str) -> DataFrame:
    """Bring the stored orders up to date with every accepted request; return the updated orders."""
    return run_replay(ShopTables(spark, base), "order_event_replay")


def _apply_one_kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    t = ShopTables(spark, base)
    events = ops.distinct_events(t.order_event, (kind,))
    prepared = ops.lifecycle_steps(events, t.shop_order)
    write_tables(spark, f"apply_{kind}", {"shop_order": ops.replay_orders(events, t.shop_order, prepared)})
    return ops.judge_events(events, t.shop_order, prepared)


def apply_payments(spark: SparkSession, base: str) -> DataFrame:
    """Judge payment requests alone and write the orders with their new paid flags."""
    return _apply_one_kind(spark, base, "pay")


def apply_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Judge courier pickups alone (paid as stored) and write the orders they move to PENDING."""
    return _apply_one_kind(spark, base, "pickup")


def apply_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Judge delivery confirmations alone and write the orders they complete."""
    return _apply_one_kind(spark, base, "deliver")


def event_verdict_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.event_verdict_summary(order_event_verdicts(spark, base))


def order_fulfilment_times(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.fulfilment_times(ops.distinct_events(t.order_event), t.shop_order)


def foreign_account_attempts(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.foreign_account_attempts(ops.distinct_events(t.order_event, ("pay", "deliver")), t.shop_order)


def order_status_changes(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    replayed = ops.replay_orders(ops.distinct_events(t.order_event), t.shop_order)
    return ops.order_status_changes(t.shop_order, replayed)


def courier_pickup_latency(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return ops.courier_pickup_latency(ops.distinct_events(t.order_event), t.shop_order)


def escrow_ledger(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the ledger of accepted payments and payouts, and beside it the check of its closing escrow balance."""
    t = ShopTables(spark, base)
    events = ops.distinct_events(t.order_event)
    prepared = ops.lifecycle_steps(events, t.shop_order)
    root = root or new_run_dir(spark, "escrow_ledger")
    entries = checkpoint(ledger.ledger_entries(prepared[1], t.shop_order))
    write_table(ledger.with_balances(entries, t.shop_order), f"{root}/ledger.parquet")
    written = spark.read.parquet(f"{root}/ledger.parquet")
    replayed = ops.replay_orders(events, t.shop_order, prepared)
    write_table(ledger.closing_check(written, t.shop_order, replayed), f"{root}/closing_check.parquet")
    return written
