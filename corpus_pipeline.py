"""Prepare a document collection for training a language model.

``STAGES`` lists the steps in order. Each takes the documents that the last
one kept and returns documents with the same columns; the last returns packed
training sequences. ``run`` applies them all to the ``documents`` table of a
folder, writing every step's result to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import benchmark_leaks, jaccard_join, packing, secret_scan, toxicity
from larder.llm.work import stored

#: Probability from which a document counts as toxic here; higher than for a report, as it is dropped.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a model learnt from the ``labels`` table finds harmless."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by near-duplicate texts."""
    groups = jaccard_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no item of the ``benchmark`` table, unchanged or re-parameterised."""
    found = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents and blank out the secrets in their texts."""
    found = secret_scan.redact(secret_scan.find_secrets(docs))
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, similar documents side by side."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
