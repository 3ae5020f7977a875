from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F
from samples import SCHEMA

from shoplane.llm import languages


def test_held_out_documents_and_mixtures_are_told_apart(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").withColumn("key", F.lit("x"))
    held_out = F.col("doc_id") % 3 == 1
    profiles = languages.learn(docs.filter(~held_out))
    found = languages.identify(docs.filter(held_out), profiles).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97
    long = docs.filter(held_out & (F.length("text") > 3000)).groupBy("lang").agg(F.min("text").alias("text")).collect()
    by = {r.lang: r.text[:3000] for r in long}
    mixed = [(0, by["en"] + by["de"], ""), (1, by["fr"][:1000] + by["es"], ""), (2, by["de"], ""), (3, None, ""), (4, "12 !", ""), (5, "é", "")]
    shares = {r.doc_id: r for r in languages.identify(spark.createDataFrame(mixed, "doc_id long, text string, key string"), profiles).collect()}
    assert set(shares[0].shares) == {"en", "de"} and 0.4 < shares[0].shares["en"] < 0.6
    assert shares[1].language == "es" and 0.15 < shares[1].shares["fr"] < 0.35
    assert set(shares[2].shares) == {"de"}
    assert [(shares[i].language, shares[i].score) for i in (3, 4)] == [("und", 0.0)] * 2
    assert shares[5].language in profiles.languages


def test_nothing_learned_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    profiles = languages.learn(docs)
    assert languages.identify(docs, profiles).first()[:3] == (1, "und", 0.0)
    assert languages.identify(spark.createDataFrame([], SCHEMA), profiles).count() == 0
