"""End-of-day run: load feeds, place order requests, apply lifecycle requests, publish the category report.

Each step reads the tables the step before wrote.  A step writes into a fresh
attempt folder and then records that folder in its commit marker; a rerun with
the same run folder skips every committed step and reads its tables back, so
no step is applied twice and an interrupted step starts over cleanly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import reports as report_ops
from shoplane.plans.feeds import run_feed_load
from shoplane.plans.lifecycle import run_replay
from shoplane.plans.orders import run_order_intake
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.additions import GrowingTables
from shoplane.sources.attempts import write_once
from shoplane.sources.documents import write_document_parts
from shoplane.sources.tables import ShopTables

STEPS = ("catalog", "orders", "lifecycle")


def _grown(spark: SparkSession, root: str, step: str, run: Callable[[str], object]) -> dict[str, list[str]]:
    """The folders of the tables that a step added rows to; the step runs unless it was finished before."""
    return GrowingTables(spark, write_once(spark, f"{root}/{step}", run)).folders()


def shop_day_close(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Run the three steps (resuming a run folder if given) and return the category report rows."""
    root = run or new_run_dir(spark, "shop_day_close")
    t = ShopTables(spark, base)
    catalog = _grown(spark, root, "catalog", lambda attempt: run_feed_load(t, "shop_day_close", root=attempt))
    t = t.replace(**catalog)
    placed = _grown(spark, root, "orders", lambda attempt: run_order_intake(t, "shop_day_close", root=attempt))
    t = t.replace(**placed)
    updated = write_once(spark, f"{root}/lifecycle", lambda attempt: run_replay(t, "shop_day_close", root=attempt))
    t = t.replace(shop_order=[f"{updated}/shop_order.parquet"])
    # Materialised, as publishing the report reads the ranking several times.
    ranked = checkpoint(report_ops.category_statistics(t.shop_category, t.product_link, t.order_line, t.shop_order))
    write_once(
        spark,
        f"{root}/category_report",
        lambda attempt: write_document_parts(ranked, "statistics", ["position"], attempt, value_col="name"),
    )
    return ranked
