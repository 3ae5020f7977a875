"""Streaming jobs: equal to the batch results, across restarts and however the input is cut."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows
from shoplane.plans import lifecycle
from shoplane.streaming import order_events


def _split_input(spark, base, table, parts, order_col="seq"):
    """Copy a table into ``parts`` files of consecutive rows, in arrival order."""
    folder = tempfile.mkdtemp(prefix=f"{table}-parts-")
    df = spark.read.parquet(f"{base}/{table}.parquet")
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.filter(F.col(order_col) <= edges[i + 1])
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stage(parts_folder, stage, index):
    """Drop part ``index`` into the stream's input folder as one flat Parquet file."""
    src_dir = os.path.join(parts_folder, f"part{index}")
    (name,) = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    target = os.path.join(stage, f"p{index}.parquet")
    shutil.copy(os.path.join(src_dir, name), target)
    # The file source takes new files in modification-time order; make arrival order explicit.
    stamp = 1_700_000_000 + index * 60
    os.utime(target, (stamp, stamp))


def test_event_stream_equals_batch_verdicts(spark, base):
    want = sorted(map(tuple, lifecycle.order_event_verdicts(spark, base).collect()))
    got = sorted(map(tuple, order_events.order_event_stream(spark, base).collect()))
    assert got == want


def test_event_stream_survives_restart_and_any_cut(spark, base):
    parts = _split_input(spark, base, "order_event", 4)
    stage = tempfile.mkdtemp(prefix="event-stage-")
    run = os.path.join(tempfile.mkdtemp(prefix="event-run-"), "run")
    for i in range(2):
        _stage(parts, stage, i)
    first = order_events.order_event_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).count()
    assert first > 0
    for i in range(2, 4):
        _stage(parts, stage, i)
    got = sorted(map(tuple, order_events.order_event_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).collect()))
    want = sorted(map(tuple, lifecycle.order_event_verdicts(spark, base).collect()))
    assert got == want
    replayed = {r.order_id: (r.status, r.paid, r.courier_account) for r in lifecycle.order_event_replay(spark, base).collect()}
    current = {r.order_id: (r.status, r.paid, r.courier_account) for r in order_events.current_orders(spark, base, run).collect()}
    assert current == replayed


def test_hourly_counts_equal_whole_table_counts(spark, base, duck):
    parts = _split_input(spark, base, "order_event", 3)
    stage = tempfile.mkdtemp(prefix="hourly-stage-")
    for i in range(3):
        _stage(parts, stage, i)
    from shoplane.streaming import reports

    hourly = reports.hourly_event_counts(spark, base, source=stage, max_files_per_trigger=1)
    assert_same_rows(hourly, duck, reports.HOURLY_EVENT_COUNTS_SQL)
    got = sorted(map(tuple, hourly.collect()))
    want = duck.execute(
        "SELECT date_trunc('hour', ts) AS h, kind, count(DISTINCT seq) FROM order_event GROUP BY 1, 2"
    ).fetchall()
    assert got == sorted((h, k, n) for h, k, n in want)


def test_live_product_statistics_equal_report_on_replayed_orders(spark, base, duck):
    from shoplane.operators.reports import product_statistics
    from shoplane.streaming import reports

    parts = _split_input(spark, base, "order_event", 3)
    stage = tempfile.mkdtemp(prefix="live-stage-")
    for i in range(3):
        _stage(parts, stage, i)
    live = reports.live_product_statistics(spark, base, source=stage, max_files_per_trigger=1)
    assert_same_rows(live, duck, reports.LIVE_PRODUCT_STATISTICS_SQL)
    got = sorted(map(tuple, live.collect()))
    replayed = lifecycle.order_event_replay(spark, base)
    lines = spark.read.parquet(f"{base}/order_line.parquet")
    products = spark.read.parquet(f"{base}/shop_product.parquet")
    want = sorted(map(tuple, product_statistics(lines, replayed, products).collect()))
    assert got == want


def test_order_intake_stream_matches_batch_intake(spark, base, duck):
    from shoplane.plans import orders
    from shoplane.streaming import intake

    parts = _split_input(spark, base, "order_request", 3)
    stage = tempfile.mkdtemp(prefix="intake-stage-")
    run = os.path.join(tempfile.mkdtemp(prefix="intake-run-"), "run")
    _stage(parts, stage, 0)
    intake.order_intake_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).count()
    for i in (1, 2):
        _stage(parts, stage, i)
    got = intake.order_intake_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).collect()
    want = {r.seq: (r.accepted, r.error) for r in orders.order_intake(spark, base).collect()}
    assert {r.seq: (r.accepted, r.error) for r in got} == want
    ids = [r.order_id for r in got if r.accepted]
    stored_max = duck.execute("SELECT max(order_id) FROM shop_order").fetchall()[0][0]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max
    assert all(r.order_id is None for r in got if not r.accepted)


def test_account_request_stream_matches_batch_processing(spark, base, duck):
    from shoplane.plans import users
    from shoplane.streaming import accounts

    parts = _split_input(spark, base, "account_request", 3)
    stage = tempfile.mkdtemp(prefix="accounts-stage-")
    run = os.path.join(tempfile.mkdtemp(prefix="accounts-run-"), "run")
    for i in range(2):
        _stage(parts, stage, i)
    accounts.account_request_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).count()
    _stage(parts, stage, 2)
    got = accounts.account_request_stream(spark, base, run=run, source=stage, max_files_per_trigger=1).collect()
    want = {r.seq: (r.action, r.email, r.accepted, r.error) for r in users.account_request_processing(spark, base).collect()}
    assert {r.seq: (r.action, r.email, r.accepted, r.error) for r in got} == want
    stored_max = duck.execute("SELECT max(user_id) FROM shop_user").fetchall()[0][0]
    new_ids = [r.user_id for r in got if r.accepted and r.action != "delete"]
    assert len(new_ids) == len(set(new_ids)) and all(i > stored_max for i in new_ids)
    emails = sorted(r.email.lower() for r in accounts.current_users(spark, base, run).collect())
    assert len(emails) == len(set(emails))


def test_catalog_feed_stream_equals_batch_load(spark, base):
    from shoplane.plans.feeds import catalog_feed_load
    from shoplane.streaming import feeds

    got = feeds.catalog_feed_stream(spark, base).collect()
    want = catalog_feed_load(spark, base).collect()
    added = {r.feed_id: r.last_product_id - r.first_product_id + 1 if r.accepted else 0 for r in want}
    assert sorted((r.feed_id, r.accepted, r.error) for r in got) == sorted((r.feed_id, r.accepted, r.error) for r in want)
    assert {r.feed_id: r.products for r in got} == added


def test_feed_stream_loads_each_file_whole_however_files_are_grouped(spark):
    from shoplane import schemas
    from shoplane.streaming import feeds

    # Made-up catalog and uploads. The second file's times are earlier, yet the first file's feeds go first.
    base, parts = tempfile.mkdtemp(prefix="feed-base-"), tempfile.mkdtemp(prefix="feed-parts-")
    for table, row in {"shop_product": (7, "Old", 1.0), "shop_category": (3, "Tools"), "product_link": (5, 7, 3)}.items():
        spark.createDataFrame([row], schemas.TABLES[table]).write.parquet(os.path.join(base, f"{table}.parquet"))
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    files = [
        [("b", 1, "Tools|New,Saw,2.5", late), ("b", 0, "tools,Axe,1", late), ("b", 0, "tools,Axe,1", late), ("a", 0, "Tools,Old,1", late)],
        [("c", 0, "new,axe,3", early), ("d", 0, "NEW,Drill,4", early), ("d", 1, "Fresh,Plane,4", early)],
        [("d", 0, "NEW,Drill,4", early), ("d", 1, "Fresh,Plane,4", early), ("e", 0, "Tools,Rasp,x", early), ("f", 0, "Fresh,Rasp,9", early)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.FEED_LINE).coalesce(1).write.parquet(os.path.join(parts, f"part{i}"))
    want = [
        ("a", False, "Product Old already exists.", 0),
        ("b", True, None, 2),
        ("c", False, "Product axe already exists.", 0),
        ("d", True, None, 2),
        ("e", False, "Incorrect price on line 0.", 0),
        ("f", True, None, 1),
    ]

    def rows(run, name):
        return sorted(tuple(r)[:-1] for r in spark.read.parquet(os.path.join(run, name)).collect())

    results = []
    for steps, most in (([3], None), ([1, 3], 1)):
        stage, run = tempfile.mkdtemp(prefix="feed-stage-"), os.path.join(tempfile.mkdtemp(prefix="feed-run-"), "run")
        done = 0
        for step in steps:
            for i in range(done, step):
                _stage(parts, stage, i)
            done = step
            verdicts = feeds.catalog_feed_stream(spark, base, run=run, source=stage, max_files_per_trigger=most)
        assert sorted(map(tuple, verdicts.collect())) == want
        results.append([rows(run, name) for name in ("products", "categories", "links")])
    assert results[0] == results[1]
    products, categories, links = results[0]
    assert products == [(8, "Axe", 1.0), (9, "Saw", 2.5), (10, "Drill", 4.0), (11, "Plane", 4.0), (12, "Rasp", 9.0)]
    assert categories == [(4, "New"), (5, "Fresh")]
    assert [link[1:] for link in links] == [(8, 3), (9, 3), (9, 4), (10, 4), (11, 5), (12, 5)]


def test_hourly_counts_survive_restart(spark, base, duck):
    from shoplane.streaming import reports

    parts = _split_input(spark, base, "order_event", 3)
    stage = tempfile.mkdtemp(prefix="hourly-restart-")
    run = os.path.join(tempfile.mkdtemp(prefix="hourly-run-"), "run")
    _stage(parts, stage, 0)
    reports.hourly_event_counts(spark, base, run=run, source=stage, max_files_per_trigger=1).count()
    for i in (1, 2):
        _stage(parts, stage, i)
    hourly = reports.hourly_event_counts(spark, base, run=run, source=stage, max_files_per_trigger=1)
    assert_same_rows(hourly, duck, reports.HOURLY_EVENT_COUNTS_SQL)


def test_lower_seq_in_a_later_batch_is_late(spark):
    from decimal import Decimal

    from shoplane import schemas

    # Made-up orders and requests: order 1 is paid in the first batch, then an older request arrives.
    base = tempfile.mkdtemp(prefix="late-base-")
    customer = "0x" + "a" * 40
    t0 = dt.datetime(2025, 1, 1)
    spark.createDataFrame(
        [(1, 10.0, "CREATED", t0, "c@x.example", customer, False, None)], schemas.SHOP_ORDER
    ).write.parquet(os.path.join(base, "shop_order.parquet"))
    stage = tempfile.mkdtemp(prefix="late-stage-")
    for i, rows in enumerate([[(10, "pay", "1", customer, Decimal("10"))], [(5, "pay", "1", customer, Decimal("10")), (10, "pay", "1", customer, Decimal("10"))]]):
        folder = os.path.join(tempfile.mkdtemp(prefix="late-part-"), "p")
        spark.createDataFrame([(s, t0, k, o, a, b) for s, k, o, a, b in rows], schemas.ORDER_EVENT).coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        target = os.path.join(stage, f"p{i}.parquet")
        shutil.copy(os.path.join(folder, name), target)
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    got = {r.seq: (r.accepted, r.error) for r in order_events.order_event_stream(spark, base, source=stage, max_files_per_trigger=1).collect()}
    assert got == {10: (True, None), 5: (False, "Late event.")}


def test_stream_runs_where_workers_cannot_import_the_package():
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from shoplane.session import build_session
from shoplane.streaming import order_events
spark = build_session("local[2]")
print(order_events.order_event_stream(spark, {small!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", code], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.strip().splitlines()[-1]) > 0


def test_event_stream_keeps_state_only_for_requested_orders(spark):
    from decimal import Decimal

    from shoplane import schemas
    from shoplane.streaming.common import ROCKS_DB, STATE_STORE

    # Made-up shop of 50 orders; requests name two of them, and one names none.
    base, run = tempfile.mkdtemp(prefix="state-base-"), os.path.join(tempfile.mkdtemp(prefix="state-run-"), "run")
    customer, t0 = "0x" + "b" * 40, dt.datetime(2025, 1, 1)
    orders = [(i, 10.0, "CREATED", t0, "c@x.example", customer, False, None) for i in range(1, 51)]
    spark.createDataFrame(orders, schemas.SHOP_ORDER).write.parquet(os.path.join(base, "shop_order.parquet"))
    requests = [(i, t0, "pay", name, customer, Decimal("10")) for i, name in enumerate(["3", "7", " 7", None], 1)]
    spark.createDataFrame(requests, schemas.ORDER_EVENT).write.parquet(os.path.join(base, "order_event.parquet"))
    found = order_events.order_event_stream(spark, base, run=run).collect()
    assert {r.seq: r.error for r in found} == {1: None, 2: None, 3: "Transfer already complete.", 4: "Missing order id."}
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        keys = [r.key[0] for r in spark.read.format("statestore").load(os.path.join(run, "checkpoint")).collect()]
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    assert sorted(keys) == [-4, 3, 7]


def test_event_stream_has_more_tasks_for_more_orders(spark, base, monkeypatch):
    from shoplane.functions import dealing

    run = os.path.join(tempfile.mkdtemp(prefix="tasks-run-"), "run")
    orders = spark.read.parquet(f"{base}/shop_order.parquet").count()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", orders // 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = sorted(map(tuple, order_events.order_event_stream(spark, base, run=run).collect()))
    assert len([n for n in os.listdir(os.path.join(run, "checkpoint", "state", "0")) if n.isdigit()]) >= 11 > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert got == sorted(map(tuple, lifecycle.order_event_verdicts(spark, base).collect()))


def test_micro_batch_of_events_is_judged_with_one_join(spark, base):
    from shoplane import schemas

    orders = spark.read.schema(schemas.SHOP_ORDER).parquet(f"{base}/shop_order.parquet")
    events = spark.read.schema(schemas.ORDER_EVENT).parquet(f"{base}/order_event.parquet")
    judged = order_events.judge_in_turn(order_events.requests_in_turn(order_events.requests_by_order(events, orders), orders))
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    want = sorted(map(tuple, lifecycle.order_event_verdicts(spark, base).collect()))
    assert sorted(map(tuple, judged.select("seq", "kind", "order_id", "accepted", "error").collect())) == want


def test_account_requests_of_an_email_are_judged_in_turn_without_python(spark):
    from shoplane import schemas
    from shoplane.streaming import accounts

    # Made-up requests, one of them sent twice; user 7 is stored.
    t0 = dt.datetime(2025, 1, 1)
    register, delete = ("register_customer", "Ann", "Lee"), ("delete", None, None)
    sent = [(1, register, "a@x.example"), (2, delete, "A@x.example"), (3, delete, "a@x.example"), (4, register, "a@X.example"),
            (4, register, "a@X.example"), (5, register, "a@x.example"), (6, delete, "a@x.example"), (7, register, "nobody"), (8, delete, None)]
    rows = [(seq, t0, *what, email, "long enough") for seq, what, email in sent]
    requests = spark.createDataFrame(rows, schemas.ACCOUNT_REQUEST)
    stored = spark.createDataFrame([("a@x.example", 7)], "_email string, _stored_id long")
    judged = accounts.judge_in_turn(accounts.requests_by_email(requests), stored, F.lit(100))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert {r.seq: (r.error, r.user_id) for r in judged.collect()} == {
        1: ("Email already exists.", None),
        2: (None, 7),
        3: ("Unknown user.", None),
        4: (None, 104),
        5: ("Email already exists.", None),
        6: (None, 104),
        7: ("Invalid email.", None),
        8: ("Unknown user.", None),
    }
    assert judged.count() == 8
