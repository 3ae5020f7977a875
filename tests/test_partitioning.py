"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from conftest import rows_of
from shoplane.plans import feeds, lifecycle, orders, reports, users


@pytest.mark.parametrize(
    "job",
    [
        reports.product_statistics,
        reports.category_statistics,
        lifecycle.order_event_verdicts,
        orders.place_orders,
        feeds.catalog_feed_load,
        users.account_request_processing,
    ],
    ids=lambda f: f.__name__,
)
def test_same_result_for_any_partition_count(spark, base, job):
    results = []
    for partitions in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of(job(spark, base)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
