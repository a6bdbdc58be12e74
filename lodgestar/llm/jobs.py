"""Corpus jobs: each takes a session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm import (importance, language_model, line_dedup, minhash_dedup, mixing, near_dedup, packing,
                           quality_classifier, quality_rules, secret_scan, vector_search)
from lodgestar.llm.tables import read_table, staged


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = near_dedup.near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.col("lang").alias("stratum"))
    measured = staged(quality_rules.measure(docs), "quality-measures")
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, root, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "stratum", *quality_rules.RULES)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without passages that an earlier document holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select(
        "doc.doc_id", F.col("clean_text").alias("text"), "removed_lines", "removed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    placed = mixing.placed_documents(docs)
    return mixing.taken_words(placed, mixing.mixed_spans(placed)).select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_sequences(docs, default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts per kind and a digest of the basic kinds."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{rule.kind}')")).cast("bigint").alias(f"n_{rule.kind}")
              for rule in secret_scan.RULES[:secret_scan.BASE_RULES]]
    base = F.filter("secrets", lambda s: s["place"] < secret_scan.BASE_RULES)
    return found.select("doc.doc_id", *counts,
                        F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
                        secret_scan.joined_spans(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by whole-number inner product."""
    vectors = staged(vector_search.whole_vectors(read_table(spark, root, "embeddings")), "whole-vectors")
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being of good quality; a quarter of the labels is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_classifier.score_documents(docs, read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.coalesce(~held_out, F.lit(True)).alias("learned"))
    scored = language_model.score_texts(docs, default_tokenizer())
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = importance.resampled(docs, read_table(spark, root, "benchmark"), share=10)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def documents_sharing_shingles(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents with 80% equal shingles that each document belongs to, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return minhash_dedup.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
