"""Prepare the documents table for training: each stage works on what the last one kept.

``run(spark, data_dir)`` returns the packed pieces of the documents that remain after
dropping texts in no language or an unwanted one, exact copies and near copies, and mixing
the sources.

Null and blank texts are dropped by the first stage; repeated rows are copies; documents of
any length are packed whole; an empty table gives no pieces; further columns are carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import exact_dedup, language_id, mixing, packing, simhash
from postlens.sources.workspace import materialize


# Languages to prepare; None takes every one that the labelled documents teach.
LANGUAGES: tuple[str, ...] | None = None


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_languages(docs, LANGUAGES)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
