"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with the columns they came with; the last returns token pieces with their
places in training sequences. ``run`` writes every stage's result as Parquet
below the session's shared folder and hands the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.config import new_run_dir
from carecohort.llm import decontaminate, language_id, packing, secret_scan, simhash
from carecohort.llm.queries import tokenizer_file

#: Documents whose likeliest language has a smaller probability are in no known language.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the table names; texts without letters go."""
    network = language_id.fit(docs, "doc_id", "text", "lang")
    found = language_id.language(F.col("text"), network)
    return docs.where((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, radius=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark window occurs."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths brought up to date."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
