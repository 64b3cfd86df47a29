"""Utilities for processing texts as Arrow arrays within a Spark task and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession) -> SparkSession:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    return spark


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def per_text(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to batches of sanitized text as an Arrow UDF. Other columns stay in the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_by_bytes(texts)])

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each to bound memory use. Individual texts are never split."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)]))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the zero-based indices and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, in order.

    ``owners`` holds the index of each word's source text, and ``texts`` is the number of texts in the batch.
    """

    values: pa.Array
    owners: np.ndarray
    texts: int

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        words_per_text = pc.ascii_split_whitespace(texts)
        values = words_per_text.flatten()
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        return Words(
            values.filter(is_nonempty),
            pc.list_parent_indices(words_per_text).to_numpy()[is_nonempty],
            len(texts),
        )

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its per-word ``weights`` if given."""
        return np.bincount(self.owners, weights, self.texts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)
