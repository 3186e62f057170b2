"""Readers for the input tables of the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectormill.sources.tables import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read full-text documents with their declared language and source."""
    return read_table(spark, f"{sf_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read conversations, with one row per turn."""
    return read_table(spark, f"{sf_dir}/conversations.parquet", CONVERSATIONS_SCHEMA)


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read (vec_id, embedding) rows, preserving the stored single or double precision."""
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
