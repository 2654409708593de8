"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    benchmark_leaks,
    html_text,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    secret_scan,
    sequence_fill,
    substring_dedup,
    toxicity,
    vector_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct 3-word shingles and its group of texts at least 90 % alike."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), width=3, similarity="0.9")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, the places of certain licence phrases and all licence labels."""
    found = license_scan.find_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("certain", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of secrets of the main kinds, a digest of their places, and all places."""
    base = ("assign", "access", "hex")
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(said(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        said(F.col("secrets")).alias("spans"))


def _fold(parts: int) -> Column:
    """Number of a document's fold, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is toxic, by a model that never learnt from fold 2 of 4."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language by models that never learnt from fold 0 of 5."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold(5) != 0))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of 2048 tokens and a checksum of its tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in one of few sequences of at most 4096 tokens and a checksum of its tokens."""
    pieces = sequence_fill.token_pieces(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return sequence_fill.fill_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size=4096)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its links at cosine 0.98 within its label and its group of near copies."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document and benchmark item that stands in it, with the share found and whether it is unchanged."""
    found = benchmark_leaks.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"),
                                       _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its main text and how many characters that has."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.fit(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes covered by 400-byte passages that stand elsewhere too, and a digest of the rest."""
    found = substring_dedup.repeated_passages(_table(spark, folder, "documents"))
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
