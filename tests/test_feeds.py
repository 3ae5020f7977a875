"""Catalog feeds: parsing, per-line rules, feed verdicts and sequential loading."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from conftest import assert_same_rows
from feed_simulation import load_all, parse
from shoplane import schemas
from shoplane.operators import feeds as ops
from shoplane.plans import feeds
from shoplane.sources.feeds import parse_feed_lines, read_feed_files, write_feed_files


def test_parsing_matches_python_csv(spark, base, duck):
    got = {(r.feed_id, r.line_no): (r.n_fields, r.categories, r.name, r.price) for r in feeds.read_catalog_feed(spark, base).collect()}
    want = {}
    for feed_id, line_no, line in duck.execute("SELECT feed_id, line_no, line FROM feed_line").fetchall():
        f = parse(line)
        want[(feed_id, line_no)] = (
            None if f is None else len(f),
            *[(f[i] if f is not None and len(f) > i else None) for i in range(3)],
        )
    assert got == want


def test_odd_lines(spark):
    # Deliberately malformed feed lines, made up for the test.
    rows = ["a,b,", "", ",", '"x,y",z', '"a""b",c,"d', 'ab"c,d', '"ab"c,d', '" lead",Name,  1.5 ']
    df = spark.createDataFrame(
        [("f", i, line, dt.datetime(2025, 1, 1)) for i, line in enumerate(rows)], schemas.FEED_LINE
    )
    got = {r.line_no: (r.n_fields, r.categories, r.name, r.price) for r in parse_feed_lines(df).collect()}
    assert got == {
        0: (3, "a", "b", ""),
        1: (0, None, None, None),
        2: (2, "", "", None),
        3: (2, "x,y", "z", None),
        4: (None, None, None, None),
        5: (2, 'ab"c', "d", None),
        6: (None, None, None, None),
        7: (3, " lead", "Name", "  1.5 "),
    }


def test_validation_matches_expected_sql(spark, base, duck):
    assert_same_rows(feeds.validate_catalog_feed(spark, base), duck, ops.VALIDATE_CATALOG_FEED_SQL)
    assert_same_rows(feeds.catalog_feed_verdicts(spark, base), duck, ops.CATALOG_FEED_VERDICTS_SQL)
    assert_same_rows(feeds.feed_error_summary(spark, base), duck, ops.FEED_ERROR_SUMMARY_SQL)


def test_prices_and_rules(spark):
    # Made-up feed lines with bad prices and taken names.
    lines = ["K,A,0", "K,B,nan", "K,C,0.004", "K,D,1_000", "K,E,1e2", "K,e,3", "K,Old,2", "K,F, 2.675 ", "K,G", "K,H,inf"]
    df = spark.createDataFrame([("f", i, s, dt.datetime(2025, 1, 1)) for i, s in enumerate(lines)], schemas.FEED_LINE)
    catalog = spark.createDataFrame([(1, "OLD", 1.0)], schemas.SHOP_PRODUCT)
    got = {r.line_no: (r.price, r.error) for r in ops.validate_lines(df, catalog).collect()}
    assert got == {
        0: (None, "Incorrect price on line 0."),
        1: (None, "Incorrect price on line 1."),
        2: (None, "Incorrect price on line 2."),
        3: (None, "Incorrect price on line 3."),
        4: (Decimal("100.00"), None),
        5: (Decimal("3.00"), "Product e already exists."),
        6: (Decimal("2.00"), "Product Old already exists."),
        7: (Decimal("2.68"), None),
        8: (None, "Incorrect number of values on line 8."),
        9: (None, "Incorrect price on line 9."),
    }


@pytest.fixture(scope="module")
def sequential_load(duck):
    feeds_in = {}
    for feed_id, line_no, line, received in duck.execute(
        "SELECT DISTINCT feed_id, line_no, line, received_at FROM feed_line"
    ).fetchall():
        entry = feeds_in.setdefault(feed_id, [received, []])
        entry[0] = min(entry[0], received)
        entry[1].append((line_no, line))
    products = duck.execute("SELECT product_id, name FROM shop_product").fetchall()
    categories = duck.execute("SELECT category_id, name FROM shop_category").fetchall()
    links = duck.execute("SELECT link_id FROM product_link").fetchall()
    return load_all(feeds_in, products, categories, links)


def test_feed_load_matches_sequential_loading(spark, base, sequential_load):
    verdicts, new_products, new_categories, new_links = sequential_load
    got = {r.feed_id: (r.accepted, r.error, r.first_product_id, r.last_product_id) for r in feeds.catalog_feed_load(spark, base).collect()}
    assert got == verdicts
    stored = {r.product_id for r in spark.read.parquet(f"{base}/shop_product.parquet").collect()}
    loaded = {(r.product_id, r.name, r.price) for r in feeds.load_products(spark, base).collect() if r.product_id not in stored}
    assert loaded == set(new_products)
    stored_c = {r.category_id for r in spark.read.parquet(f"{base}/shop_category.parquet").collect()}
    cats = {(r.category_id, r.name) for r in feeds.upsert_categories(spark, base).collect() if r.category_id not in stored_c}
    assert cats == set(new_categories)
    assert {tuple(r) for r in feeds.link_categories(spark, base).collect()} == set(new_links)


def test_chained_feeds_reject_names_loaded_earlier(spark):
    # Made-up feeds that share names across uploads.
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        ("a", 0, "K,Alpha,1", t0),
        ("b", 0, "K,ALPHA,1", t0 + dt.timedelta(hours=1)),
        ("b", 1, "K,Beta,1", t0 + dt.timedelta(hours=1)),
        ("c", 0, "K,beta,1", t0 + dt.timedelta(hours=2)),
        ("d", 0, "K|k|New|NEW,Gamma,1", t0 + dt.timedelta(hours=3)),
        ("d", 1, "kitchen,Delta,1", t0 + dt.timedelta(hours=3)),
    ]
    lines = spark.createDataFrame(rows, schemas.FEED_LINE)
    product = spark.createDataFrame([(10, "Old", 1.0)], schemas.SHOP_PRODUCT)
    category = spark.createDataFrame([(5, "Kitchen"), (3, "KITCHEN")], schemas.SHOP_CATEGORY)
    link = spark.createDataFrame([(7, 10, 5)], schemas.PRODUCT_LINK)
    validated = ops.validate_lines(lines, product)
    settled = ops.settle_feeds(validated)
    loaded = ops.load_feeds(validated, settled, product, category, link)
    got = {r.feed_id: (r.accepted, r.error, r.first_product_id, r.last_product_id) for r in loaded["feeds"].collect()}
    assert got == {
        "a": (True, None, 11, 11),
        "b": (False, "Product ALPHA already exists.", None, None),
        "c": (True, None, 12, 12),
        "d": (True, None, 13, 14),
    }
    assert sorted(tuple(r) for r in loaded["categories"].collect()) == [(6, "K"), (7, "New")]
    assert sorted(tuple(r) for r in loaded["links"].collect()) == [
        (8, 11, 6), (9, 12, 6), (10, 13, 6), (11, 13, 7), (12, 14, 3)
    ]


def test_feed_files_round_trip_over_many_splits(spark, base):
    lines = spark.read.parquet(f"{base}/feed_line.parquet").dropDuplicates(["feed_id", "line_no"])
    folder = os.path.join(tempfile.mkdtemp(prefix="feeds-"), "uploads")
    write_feed_files(lines, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_feed_files(spark, folder).select("feed_id", "line_no", "line")
        got = sorted(map(tuple, back.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(map(tuple, lines.select("feed_id", "line_no", "line").collect()))


def test_feeds_uploaded_as_files_load_like_the_feed_table(spark, base):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{base}/feed_line.parquet").dropDuplicates(["feed_id", "line_no"])
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-files-"), "uploads")
    write_feed_files(lines, folder)
    arrival = {
        r.feed_id: r.t
        for r in lines.groupBy("feed_id").agg(F.min("received_at").alias("t")).collect()
    }
    # Each uploaded file carries its feed's arrival time as its modification time.
    for entry in os.listdir(folder):
        if entry.startswith("feed_id="):
            feed = entry.split("=", 1)[1]
            stamp = arrival[feed].replace(tzinfo=dt.timezone.utc).timestamp()
            for name in os.listdir(os.path.join(folder, entry)):
                os.utime(os.path.join(folder, entry, name), (stamp, stamp))
    got = sorted(map(tuple, feeds.load_feed_files(spark, base, folder).collect()))
    want = sorted(map(tuple, feeds.catalog_feed_load(spark, base).collect()))
    assert got == want
