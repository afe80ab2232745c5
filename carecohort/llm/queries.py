"""Jobs over a folder of tables: each applies one operator to its whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality), each as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm import (
    clustering,
    decontaminate,
    embedding_dedup,
    html_text,
    language_id,
    lm_score,
    mixing,
    packing,
    paragraph_dedup,
    quality,
    secret_scan,
    simhash,
)
from carecohort.llm.samples import bucket


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that repeats, with its passage and whether it is the occurrence to keep."""
    return paragraph_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in a training sequence."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind) for kind, _, _ in secret_scan.KINDS),
        F.sha2(secret_scan.joined(F.col("base")), 256).alias("base_sha256"),
        secret_scan.joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of links and near-duplicate group."""
    return embedding_dedup.link_embeddings(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(bucket("doc_id", 5) == 0, F.lit(False))
    network = language_id.fit(docs.where(~held_out), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; the labels of a third of the documents are held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(bucket("doc_id", 3) == 1, F.lit(False))
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit(docs, labels, "doc_id", "text", "quality")
    found = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that lie inside benchmark passages, and the items these come from."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to the documents labelled good than to all documents."""
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return lm_score.score_documents(_table(spark, tables_dir, "documents"), good, tokenizer_file()).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 16 and its distance to the centroid."""
    return clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
