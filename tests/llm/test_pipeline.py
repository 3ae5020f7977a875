from __future__ import annotations

import corpus_pipeline
from conftest import data_dir
from samples import SCHEMA


def test_each_stage_keeps_the_columns_and_the_last_one_packs(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= rows
        docs, rows = after, after.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").toPandas()
    assert set(packed.doc_id) <= {r.doc_id for r in docs.collect()}
    assert packed.groupby("bin_id").length.sum().le(2048).all()


def test_whole_run_on_odd_rows(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = [(r.doc_id, r.text) for r in docs.filter("lang = 'en' and doc_id < 40").collect()]
    odd = [*texts, *texts[:3], (10_001, None), (10_002, ""), (None, "\n"), *((20_000 + i, t) for i, t in texts)]
    made = spark.createDataFrame([(i, t, None, None, *[None] * 9) for i, t in odd], SCHEMA)
    made.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "some")).collect()}
    assert found and found <= {i for i, _ in texts}
    made.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
