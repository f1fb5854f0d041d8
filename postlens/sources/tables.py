"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import apply_job_conf
from postlens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    apply_job_conf(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def read_training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_posts")


def read_topic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_requests")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")
