"""The operators applied to the ``documents``, ``pages`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import alignment, bpe, languages, licenses, manifest, packing, personal, quality, simhash, substrings, urls, vectors, warc
from shoplane.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The byte-level tokenizer of ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of words, symbols and repeats per document, and whether it is good enough to keep."""
    return quality.judge(read(spark, base, "documents")).select("row.doc_id", "*").drop("row")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return urls.judge(read(spark, base, "pages"), URL_RULES, urls.train(urls.labelled_urls(spark)))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into WARC archives, read these back and list the page records."""
    folder = new_run_dir(spark, "archives")
    pages = read(spark, base, "pages")
    warc.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder).filter("gap_bytes is null").select(
        F.col("page").try_cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"),
    )


def token_digests(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens and digests of ids and text."""
    known = tokenizer(spark, folder)
    encoded = read(spark, base, "documents").select("doc_id", known.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(known.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-copies."""
    groups = simhash.group_copies(read(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers or like identifiers."""
    found = personal.find_personal_data(read(spark, base, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal.spelled(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        personal.spelled(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words left of every document after passages of 20 words or more that stand earlier are removed."""
    return substrings.remove_repeats(read(spark, base, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them; the rest is held out to measure accuracy."""
    documents = read(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = languages.identify(documents, languages.learn(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "shares")


def training_sequences(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens without two copies or near-copies of a text in one."""
    documents = read(spark, base, "documents")
    lengths = packing.token_lengths(documents, tokenizer(spark, folder)).withColumnRenamed("cluster", "mark")
    return packing.pack(lengths.join(simhash.group_texts(documents), "mark"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links between near-equal vectors of one label, and one vector to keep of each group."""
    return vectors.link_vectors(read(spark, base, "embeddings"))


def token_alignment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary match in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    both = alignment.Tokenizers(spark, os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    return alignment.align(read(spark, base, "documents"), both)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses that every document names or quotes; the score is the share of its words in the longest such wording."""
    found = licenses.find_licenses(read(spark, base, "documents"), LICENSE_PHRASES)

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(c)["label"] for c in columns]))), ",")

    lengths = F.transform(F.concat("phrases", "licenses"), lambda m: m["end"] - m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["start"]).alias("first_word"),
        F.array_max(F.col("phrases")["start"]).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(lengths) / F.col("n_words"), F.lit(0.0)).alias("score"),
        "licenses",
    )


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, checked on texts of which a third lost their capitals."""
    documents = read(spark, base, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = manifest.row_hash(*others, F.col("text"))
    found = F.when(altered, manifest.row_hash(*others, lowered)).otherwise(leaf)
    return manifest.prove(manifest.Manifest(documents, leaf, found)).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )
