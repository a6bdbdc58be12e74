"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it left, as a session, a
DataFrame and the folder of the tables, and its result is written to the shared
folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgestar.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from lodgestar.llm.jobs import default_tokenizer
from lodgestar.llm.tables import read_table, staged, with_new_text


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the certified quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that an earlier document holds."""
    return with_new_text(line_dedup.remove_repeated_passages(docs), "clean_text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_document_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources until they meet their target weights."""
    return mixing.mixed_documents(docs, mixing.mixed_spans(mixing.placed_documents(docs)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1024 tokens."""
    return packing.pack_sequences(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
