"""Lifecycle requests whose log files arrive out of order, against a sequential simulation."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from conftest import data_dir
from lifecycle_simulation import simulate

from shoplane.streaming import order_events


def stage_files(spark, base, groups, stage, first=0):
    """Write each group of log files as one file; their times tell the stream in which order they came."""
    rows = spark.read.parquet(f"{base}/order_event_file.parquet")
    for number, files in enumerate(groups, first):
        folder = os.path.join(tempfile.mkdtemp(prefix="late-part-"), "part")
        # Rows are shuffled on purpose: the order within a file must come from seq.
        rows.filter(rows.file_no.isin(*files)).repartition(5).coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        target = os.path.join(stage, f"part-{number:03}.parquet")
        shutil.copy(os.path.join(folder, name), target)
        os.utime(target, (1_700_000_000 + number * 60,) * 2)


def simulated(spark, base):
    """Verdicts with the file of each request's first delivery, and the orders afterwards."""
    orders = {r.order_id: r.asDict() for r in spark.read.parquet(f"{base}/shop_order.parquet").collect()}
    rows = sorted(spark.read.parquet(f"{base}/order_event_file.parquet").collect(), key=lambda r: (r.file_no, r.seq))
    verdicts, state = simulate([(r.seq, r.kind, r.order_id, r.account, r.balance) for r in rows], orders, as_given=True)
    files = {r.seq: r.file_no for r in reversed(rows)}
    return {seq: (files[seq], *verdict) for seq, verdict in verdicts.items()}, state


def as_dict(rows):
    found = rows.collect()
    verdicts = {r.seq: (r.file_no, r.kind, r.order_id, r.accepted, r.error) for r in found}
    assert len(found) == len(verdicts)
    return verdicts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_log_equals_a_sequential_simulation(spark, scale):
    base = data_dir(scale)
    found = order_events.late_event_log(spark, base)
    # Deliveries of one request are copies of each other; the odd table also breaks that.
    rows = spark.read.parquet(f"{base}/order_event_file.parquet").drop("file_no").distinct()
    clear = rows.groupBy("seq").count().filter("count = 1")
    verdicts = as_dict(found.join(clear, "seq", "left_semi"))
    want = simulated(spark, base)[0]
    assert verdicts == {r.seq: want[r.seq] for r in clear.collect()}


def test_result_does_not_depend_on_batches_or_a_restart(spark):
    base = data_dir("sf0.001")
    want, orders = simulated(spark, base)
    assert any(v[-1] == order_events.LATE for v in want.values())
    numbers = list(range(1, 41))
    stage, run = tempfile.mkdtemp(prefix="late-stage-"), os.path.join(tempfile.mkdtemp(prefix="late-run-"), "run")
    stage_files(spark, base, [numbers[:1], numbers[1:9]], stage)
    order_events.late_event_log(spark, base, run=run, source=stage, max_files_per_trigger=1)
    stage_files(spark, base, [numbers[9:30], numbers[30:]], stage, first=2)
    again = order_events.late_event_log(spark, base, run=run, source=stage, max_files_per_trigger=1)
    assert as_dict(again) == want
    # The order table is stored after each run, as the accepted requests left it.
    stored = [r for r in spark.read.parquet(f"{run}/orders-3/attempt-*/shop_order.parquet").collect()]
    assert {r.order_id: (r.status, r.paid, r.courier_account) for r in stored} == {
        i: (o["status"], o["paid"], o["courier_account"]) for i, o in orders.items()
    }


def test_nothing_is_late_in_seq_order(spark):
    base = data_dir("sf0.001")
    rows = spark.read.parquet(f"{base}/order_event_file.parquet")
    stage = tempfile.mkdtemp(prefix="late-sorted-")
    folder = os.path.join(tempfile.mkdtemp(prefix="late-part-"), "part")
    rows.drop("file_no").selectExpr("1L as file_no", "*").coalesce(1).write.parquet(folder)
    (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    shutil.copy(os.path.join(folder, name), stage)
    found = order_events.late_event_log(spark, base, source=stage)
    assert found.filter(found.error == order_events.LATE).count() == 0 and found.count() > 0
