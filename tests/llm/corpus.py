"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Covers null, empty and blank values, unusual whitespace, multi-byte characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "no break space \x1c\x85 \x00 É İ ẞ",
    "🙂 漢字 é 🙂 漢字 é",
    "x" * 100_000,
    " ".join(f"w{i % 9973}" for i in range(300_000)),
]

_SYLLABLES = "ba do fen gi hal jo ku lem mi nor pa qui ros su tel ve".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(random: Random, num_words: int) -> str:
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of doc_id, text and optionally lang and source."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, lit("clash")))


def run_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        table: pa.Table = connection.sql(sql).to_arrow_table()
    return sorted(tuple(row.values()) for row in table.to_pylist())
