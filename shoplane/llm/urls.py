"""URL filters: allow and block rules, and a logistic regression for the rest.

Rules name a host, with all its subdomains, and the start of a path, such as
``example.org/news/``; the longest rule that fits decides.  All other URLs are
judged by a logistic regression on hashed character n-grams of host and path,
trained from the table of labelled URLs beside this file.
"""

from __future__ import annotations

import csv
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Well-known sites and made-up ones (under .example) of many subjects, with made-up paths.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        found = F.when(inside & path.startswith("/" + start), F.lit(rule)).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``label`` (1: unwanted) of ``LABELLED_URLS``."""
    with LABELLED_URLS.open(encoding="utf-8", newline="") as file:
        rows = [(row["url"], float(row["unwanted"])) for row in csv.DictReader(file)]
    host, path = parts(F.col("url"))
    return spark.createDataFrame(rows, "url string, label double").select(host.alias("host"), path.alias("path"), "label")


def _characters(urls: DataFrame) -> DataFrame:
    bounded = {name: F.split(F.concat(F.lit("^"), F.coalesce(F.col(name), F.lit("")), F.lit("$")), "") for name in ("host", "path")}
    return urls.withColumns({f"_{name}": value for name, value in bounded.items()})


def train(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4), buckets: int = 1 << 15, rounds: int = 20) -> PipelineModel:
    """Fit the regression on ``host``, ``path`` and ``label``; the model's size does not depend on the data."""
    stages, features = [], []
    for part in ("_host", "_path"):
        for size in sizes:
            grams, counts = f"{part}_{size}", f"{part}_{size}_counts"
            stages += [
                NGram(n=size, inputCol=part, outputCol=grams),
                HashingTF(numFeatures=buckets, binary=True, inputCol=grams, outputCol=counts),
            ]
            features.append(counts)
    stages += [
        VectorAssembler(inputCols=features, outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            probabilityCol="_odds",
            rawPredictionCol="_raw",
            predictionCol="_class",
            regParam=0.01,
            maxIter=rounds,
        ),
    ]
    return Pipeline(stages=stages).fit(_characters(labelled).coalesce(1))


def judge(
    pages: DataFrame, rules: dict[str, str], model: PipelineModel, least: float = 0.8, url: str = "url", key: str = "page_id"
) -> DataFrame:
    """Per row ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the odds of being unwanted.

    Where no rule fits, a score of ``least`` or more blocks the URL.
    A URL without host and path has no n-grams of interest and is judged like
    any other; repeated rows give repeated results; other columns are not read.
    """
    host, path = parts(F.col(url))
    split = pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"))
    ruled = _characters(split.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)))
    decided = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.create_map().cast("map<string,string>")
    scored = model.transform(ruled).withColumn("score", vector_to_array("_odds")[1])
    learned = F.when(F.col("score") >= least, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("_key").alias(key), "host", "path", "rule", F.coalesce(F.try_element_at(decided, "rule"), learned).alias("verdict"), "score"
    )
