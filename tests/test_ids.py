"""Dense ordered ids: contiguous, in order, for empty inputs and many partitions."""

from __future__ import annotations

import random

import pytest

from shoplane.functions.ids import number_rows


@pytest.mark.parametrize("partitions", ["1", "4", "33"])
def test_ids_follow_the_order_densely(spark, partitions):
    rng = random.Random(3)
    keys = rng.sample(range(10**12), 500)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, g long").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = number_rows(df, ["g", "k"], "rid", 100).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sorted((r.rid, r.g, r.k) for r in rows)
    assert [r[0] for r in got] == list(range(101, 101 + len(keys)))
    assert [(r[1], r[2]) for r in got] == sorted((k % 7, k) for k in keys)


def test_ids_of_an_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"], "rid", 5).count() == 0
