"""Blocked per-key lag and last-value helpers equal the plain window versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplane.functions.sequences import last_before_in_key, previous_in_key


def test_blocked_helpers_equal_plain_windows(spark):
    rng = random.Random(5)
    # One hot key holds most rows; gaps in seq leave some blocks empty.
    rows = []
    for seq in rng.sample(range(1, 400), 200):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", None])
        value = rng.choice([None, 1, 2, 3])
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    w = Window.partitionBy("k").orderBy("seq")
    want_prev = {r.seq: r.p for r in df.select("seq", F.lag("v").over(w).alias("p")).collect()}
    want_last = {
        r.seq: r.p
        for r in df.select("seq", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p")).collect()
    }
    for span in (3, 17, 1000):
        got_prev = {r.seq: r.p for r in previous_in_key(df, "k", "seq", "v", "p", span).collect()}
        got_last = {r.seq: r.p for r in last_before_in_key(df, "k", "seq", "v", "p", span).collect()}
        assert got_prev == want_prev
        assert got_last == want_last
