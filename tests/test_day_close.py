"""End-of-day run: chained steps equal the steps run by hand, and a rerun applies nothing twice."""

from __future__ import annotations

import os
import tempfile

from shoplane.operators import reports as report_ops
from shoplane.plans import day_close
from shoplane.plans.feeds import run_feed_load
from shoplane.plans.lifecycle import run_replay
from shoplane.plans.orders import run_order_intake
from shoplane.sources.attempts import finished_attempt
from shoplane.sources.tables import ShopTables


def test_day_close_equals_manual_chain_and_resumes(spark, base):
    run = os.path.join(tempfile.mkdtemp(prefix="close-"), "run")
    first = sorted(map(tuple, day_close.shop_day_close(spark, base, run).collect()))
    t = ShopTables(spark, base)
    _, catalog = run_feed_load(t, "manual")
    t = t.replace(**catalog)
    _, placed = run_order_intake(t, "manual")
    t = t.replace(**placed)
    t = t.replace(shop_order=run_replay(t, "manual"))
    want = sorted(map(tuple, report_ops.category_statistics(t.shop_category, t.product_link, t.order_line, t.shop_order).collect()))
    assert first == want
    committed = {step: finished_attempt(spark, f"{run}/{step}") for step in day_close.STEPS}
    again = sorted(map(tuple, day_close.shop_day_close(spark, base, run).collect()))
    assert again == first
    assert {step: finished_attempt(spark, f"{run}/{step}") for step in day_close.STEPS} == committed


def test_category_ranking_is_computed_once(spark, base):
    assert day_close.shop_day_close(spark, base).inputFiles() == []
