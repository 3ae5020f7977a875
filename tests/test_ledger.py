"""The escrow ledger against expected-result SQL, its laws, and running balances over many blocks."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from shoplane.operators import ledger
from shoplane.plans import lifecycle


def test_ledger_matches_sql_and_its_laws(spark, base, duck):
    root = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "run")
    entries = lifecycle.escrow_ledger(spark, base, root)
    assert_same_rows(entries, duck, ledger.ESCROW_LEDGER_SQL)
    assert entries.groupBy("seq").agg(F.sum("amount").alias("rest")).filter("rest <> 0").count() == 0
    [check] = spark.read.parquet(f"{root}/closing_check.parquet").collect()
    assert check.closing == check.expected > 0


def test_balances_do_not_depend_on_the_size_of_blocks(spark, base):
    entries = lifecycle.escrow_ledger(spark, base)
    orders = spark.read.parquet(f"{base}/shop_order.parquet")
    # 100 seq values a block: the escrow account is summed in many of them.
    small = ledger.with_balances(entries.drop("balance"), orders, span=100)
    assert sorted(small.collect()) == sorted(entries.collect())


def test_a_log_without_payments_leaves_the_opening_balance(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_order.parquet")
    empty = spark.createDataFrame([], "seq long, account string, ts timestamp_ntz, kind string, order_id long, amount long")
    [check] = ledger.closing_check(ledger.with_balances(empty, orders), orders, orders).collect()
    held = sum(int(r.price) for r in orders.collect() if r.paid and r.status != "COMPLETE")
    assert check.closing == check.expected == held
