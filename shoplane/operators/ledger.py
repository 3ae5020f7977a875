"""Payments and payouts as ledger entries: what each account paid or earned, and what is held for open orders.

A payment moves an order's value from the customer to ``escrow``; a delivery
moves it on to the owner and the courier.  Every payment and payout touches
``escrow``, so half of all entries belong to this one account: its running
balance is built from sums of blocks, not by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.parsing import normal_account
from shoplane.functions.sequences import DEFAULT_SPAN, running_total
from shoplane.operators.lifecycle import ALL_KINDS, ORDER_EVENT_REPLAY_SQL, STEPS_SQL
from shoplane.operators.reports import payout_amounts

ESCROW = "escrow"
OWNER = "owner"
UNKNOWN = "unknown"


def _value() -> Column:
    return F.floor("price").cast("bigint")


def held(shop_order: DataFrame) -> Column:
    """Value of the orders that are paid and not delivered, as a lazy scalar."""
    open_paid = shop_order.filter(F.col("paid") & (F.col("status") != "COMPLETE"))
    return open_paid.agg(F.coalesce(F.sum(_value()), F.lit(0)).cast("bigint")).scalar()


def ledger_entries(steps: DataFrame, shop_order: DataFrame) -> DataFrame:
    """One row per accepted payment or delivery and account, from the accepted steps of each order."""
    owner, courier = payout_amounts(F.col("_value"))
    orders = shop_order.select(
        "order_id", _value().alias("_value"), "customer_account", F.col("courier_account").alias("_stored_courier")
    )
    moved = steps.filter(F.col("P").isNotNull() | F.col("D").isNotNull()).join(orders, F.col("_order") == F.col("order_id"))
    carrier = F.when(F.col("K").isNotNull(), F.col("K_event.account")).otherwise(F.col("_stored_courier"))

    def entry(kind: str, step: str, account: Column, amount: Column) -> Column:
        return F.struct(
            F.col(step).alias("seq"),
            account.alias("account"),
            F.col(f"{step}_event.ts").alias("ts"),
            F.lit(kind).alias("kind"),
            "order_id",
            amount.cast("bigint").alias("amount"),
        )

    customer = F.coalesce(normal_account("customer_account"), F.lit(UNKNOWN))
    entries = F.array(
        entry("pay", "P", customer, -F.col("_value")),
        entry("pay", "P", F.lit(ESCROW), F.col("_value")),
        entry("deliver", "D", F.lit(ESCROW), -(owner + courier)),
        entry("deliver", "D", F.lit(OWNER), owner),
        entry("deliver", "D", F.coalesce(normal_account(carrier), F.lit(UNKNOWN)), courier),
    )
    return moved.select(F.explode(entries).alias("_e")).select("_e.*").filter(F.col("seq").isNotNull())


def with_balances(entries: DataFrame, shop_order: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add each account's ``balance`` after the entry; ``escrow`` opens with what is held for stored orders."""
    opening = F.when(F.col("account") == ESCROW, held(shop_order)).otherwise(F.lit(0))
    summed = running_total(entries, "account", "seq", "amount", "_sum", span)
    return summed.select(
        "seq", "account", "ts", "kind", "order_id", "amount", (F.col("_sum") + opening).cast("bigint").alias("balance")
    )


def closing_check(ledger: DataFrame, shop_order: DataFrame, replayed: DataFrame) -> DataFrame:
    """One row: the last balance of ``escrow``, and what the orders after the log say it must be.

    That is the value still held, and the remainders of deliveries in the log that were not paid out.
    """
    escrow = ledger.filter(F.col("account") == ESCROW)
    delivered = escrow.filter(F.col("kind") == "deliver").select("order_id", F.col("amount").alias("_paid_out"))
    remainders = delivered.join(shop_order.select("order_id", "price"), "order_id").agg(
        F.coalesce(F.sum(_value() + F.col("_paid_out")), F.lit(0)).cast("bigint")
    )
    closing = escrow.agg(F.max_by("balance", "seq")).scalar()
    return shop_order.sparkSession.range(1).select(
        F.coalesce(closing, held(shop_order)).alias("closing"), (held(replayed) + remainders.scalar()).alias("expected")
    )


ESCROW_LEDGER_SQL = "WITH " + STEPS_SQL.format(kinds=ALL_KINDS) + rf""",
r AS ({ORDER_EVENT_REPLAY_SQL}),
m AS (SELECT s.*, o.order_id, CAST(floor(o.price) AS BIGINT) AS v,
             '0x' || regexp_replace(lower(o.customer_account), '^0x', '') AS customer,
             coalesce('0x' || regexp_replace(lower(r.courier_account), '^0x', ''), 'unknown') AS courier
      FROM steps s JOIN shop_order o ON o.order_id = s.known JOIN r ON r.order_id = s.known),
entries AS (SELECT P AS seq, customer AS account, p_ts AS ts, 'pay' AS kind, order_id, -v AS amount FROM m WHERE P IS NOT NULL
      UNION ALL SELECT P, 'escrow', p_ts, 'pay', order_id, v FROM m WHERE P IS NOT NULL
      UNION ALL SELECT D, 'escrow', d_ts, 'deliver', order_id, -(v * 80 // 100 + v * 20 // 100) FROM m WHERE D IS NOT NULL
      UNION ALL SELECT D, 'owner', d_ts, 'deliver', order_id, v * 80 // 100 FROM m WHERE D IS NOT NULL
      UNION ALL SELECT D, courier, d_ts, 'deliver', order_id, v * 20 // 100 FROM m WHERE D IS NOT NULL)
SELECT seq, account, ts, kind, order_id, amount,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY seq) + CASE WHEN account = 'escrow' THEN (
         SELECT coalesce(sum(floor(price)), 0) FROM shop_order WHERE paid AND status <> 'COMPLETE') ELSE 0 END AS BIGINT) AS balance
FROM entries
"""
