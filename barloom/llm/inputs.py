"""Readers for the corpus input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.texts import limit_arrow_batch_bytes
from barloom.sources.files import escape_glob
from barloom.sources.inputs import ensure_min_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return limit_arrow_batch_bytes(spark).read.parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table as (doc_id, label)."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", label_col)
        .toDF("doc_id", "label")
    )
