"""Sources and sinks: JSON request logs, written tables and report documents round-trip exactly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from shoplane import schemas
from shoplane.sources.documents import report_document, write_document, write_table
from shoplane.sources.requests import read_json_requests
from shoplane.sources.tables import read_table


@pytest.mark.parametrize("name", ["order_request", "order_event", "account_request"])
def test_json_requests_round_trip(spark, base, name):
    df = read_table(spark, base, name)
    folder = os.path.join(tempfile.mkdtemp(prefix="json-"), name)
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    back = read_json_requests(spark, folder, name)
    assert back.schema == schemas.TABLES[name]
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_json_request_values_stay_text(spark):
    folder = tempfile.mkdtemp(prefix="json-odd-")
    # Made-up request bodies with values of the wrong JSON type.
    lines = [
        '{"seq": 1, "ts": "2025-01-01T00:00:00", "user_email": "a@b.example", "requests": [{"id": 5, "quantity": true}], "address": "0x1"}',
        '{"seq": 2, "ts": "2025-01-01T00:00:01", "user_email": "a@b.example", "requests": [{"id": "x", "quantity": 2.7}]}',
        '{"seq": 3, "ts": "2025-01-01T00:00:02", "user_email": "a@b.example"}',
    ]
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write("\n".join(lines))
    rows = {r.seq: r for r in read_json_requests(spark, folder, "order_request").collect()}
    assert [(i.id, i.quantity) for i in rows[1].requests] == [("5", "true")]
    assert [(i.id, i.quantity) for i in rows[2].requests] == [("x", "2.7")]
    assert rows[2].address is None and rows[3].requests is None


def test_table_and_document_round_trip(spark, base):
    df = read_table(spark, base, "shop_product")
    root = tempfile.mkdtemp(prefix="sink-")
    write_table(df, os.path.join(root, "shop_product.parquet"))
    back = spark.read.schema(schemas.SHOP_PRODUCT).parquet(os.path.join(root, "shop_product.parquet"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        write_table(df, os.path.join(root, "shop_product.parquet"))
    doc = report_document(df, "products", ["product_id"], ["product_id", "name"])
    write_document(doc, os.path.join(root, "doc"))
    (text,) = [open(os.path.join(root, "doc", f), encoding="utf-8").read() for f in os.listdir(os.path.join(root, "doc")) if f.startswith("part-")]
    parsed = json.loads(text)
    assert [e["product_id"] for e in parsed["products"]] == sorted(r.product_id for r in df.collect())


def _concatenated(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts)
    json.loads(text)
    return text.replace("\n", "")


@pytest.mark.parametrize("partitions", [1, 7])
def test_document_parts_equal_the_one_row_document(spark, base, partitions):
    from shoplane.plans import reports
    from shoplane.sources.documents import names_document, write_document_parts

    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        stats = reports.product_statistics(spark, base)
        root = tempfile.mkdtemp(prefix="parts-")
        write_document_parts(stats, "statistics", ["name"], os.path.join(root, "p"), entry_cols=["name", "sold", "waiting"])
        one_row = report_document(stats, "statistics", ["name"], ["name", "sold", "waiting"]).first()["document"]
        assert _concatenated(os.path.join(root, "p")) == one_row
        ranked = reports.category_statistics(spark, base)
        write_document_parts(ranked, "statistics", ["position"], os.path.join(root, "c"), value_col="name")
        names = names_document(ranked, "statistics", ["position"], "name").first()["document"]
        assert _concatenated(os.path.join(root, "c")) == names
        empty = stats.limit(0)
        write_document_parts(empty, "statistics", ["name"], os.path.join(root, "e"), entry_cols=["name"])
        assert _concatenated(os.path.join(root, "e")) == '{"statistics":[]}'
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_command_line_runs_a_job(spark, base):
    from shoplane.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["plans.reports.order_status_funnel", base, out])
    assert spark.read.parquet(out).count() > 0
