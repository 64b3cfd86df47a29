"""Shared classifier utilities: bounded sampling of labelled texts, and feature hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from barloom.llm.texts import sanitize_text
from barloom.scaling.scratch import stage

# 2^64 divided by the golden ratio, the usual multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for a classifier's training sample. Only this sample is collected to the driver."""

    max_rows: int = 6_000
    max_bytes: int = 32 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts from ``docs`` (doc_id, text) and their ``labels`` (doc_id, label), sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored, and rows are deduplicated. An id with both labels gets
    label 1. A text that would take the sample over ``max_bytes`` is skipped, not truncated.
    """
    valid_labels = labels.select(
        "doc_id", col("label").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = stage(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        matched_labels, "doc_id", bounds.max_rows, matched_labels.count()
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = stage(
        texts.select(
            xxhash64("doc_id", "text").alias("draw"),
            sanitize_text("text").alias("text"),
            "label",
        ).distinct()
    )
    remaining_bytes = bounds.max_bytes
    selected_hashes = []
    for row_hash, size in (
        sample.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(bounds.max_rows)
        .collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_hashes.append(row_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    table = (
        sample.join(broadcast(selected_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return table["text"].combine_chunks(), table["label"].to_numpy()


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, in hash order. Keys must be distinct.

    Rows are pre-filtered by a loose threshold. Otherwise every partition would send ``sample_size`` rows to one task.
    """
    threshold = (
        min(2**64 * (2 * sample_size + 100) // max(total_rows, 1), 2**64 - 1) - 2**63
    )
    return (
        df.filter(xxhash64(key) <= threshold)
        .orderBy(xxhash64(key), key)
        .limit(sample_size)
    )


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence with the hash of its next element."""
    mixed = prefix_hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + next_hashes


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2 ** bits`` buckets."""
    return ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bits)).astype(np.int32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
