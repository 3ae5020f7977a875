"""Estimates checked against exact counts within their stated error."""

from __future__ import annotations

import math
import re

from shoplane.plans import estimates


def test_distinct_buyers_within_five_percent(spark, base, duck):
    got = {r.product_id: r.buyers_estimate for r in estimates.approx_distinct_buyers_per_product(spark, base).collect()}
    exact = dict(
        duck.execute(
            "SELECT product_id, count(DISTINCT lower(user_email)) FROM order_line JOIN shop_order USING (order_id) GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_price_quantiles_within_rank_error(spark, base, duck):
    for row in estimates.approx_order_price_quantiles(spark, base).collect():
        prices = sorted(p for (p,) in duck.execute("SELECT price FROM shop_order WHERE status = ?", [row.status]).fetchall())
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in prices
            frac = sum(1 for p in prices if p <= v) / len(prices)
            assert q - 0.01 <= frac <= q + 0.01


def test_heavy_hitters_bounds(spark, base, duck):
    got = {r.product_id: r.lines_estimate for r in estimates.heavy_hitter_products(spark, base).collect()}
    total = duck.execute("SELECT count(*) FROM order_line").fetchall()[0][0]
    counts = dict(duck.execute("SELECT product_id, count(*) FROM order_line GROUP BY 1").fetchall())
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.005 * total
        if n < 0.005 * total:
            assert pid not in got


def test_stratified_sample_size_and_repeatability(spark, base, duck):
    sample = estimates.stratified_order_sample(spark, base)
    again = estimates.stratified_order_sample(spark, base)
    assert sorted(r.order_id for r in sample.collect()) == sorted(r.order_id for r in again.collect())
    kept = dict(sample.groupBy("status").count().collect())
    for status, n in duck.execute("SELECT status, count(*) FROM shop_order GROUP BY 1").fetchall():
        k = kept.get(status, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_buyers_are_dealt_out_before_they_are_grouped(spark, base, monkeypatch):
    monkeypatch.setattr("shoplane.functions.dealing.ROWS_PER_TASK", 5_000)
    plan = estimates.approx_distinct_buyers_per_product(spark, base)._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(product_id#\d+L, buyer#\d+L, 11\), REPARTITION_BY_NUM", plan)
    assert dealt and "Aggregate" not in plan[dealt.start() :]
