"""Filter out documents that fail rule-based checks or are statistical outliers for their language and source.

The text is scanned once; all later steps use only a few numeric features per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sqrt, struct, to_json

from barloom.llm.robust_distance import (
    ConcentrationSettings,
    chi_square_quantile,
    fit_estimates,
    with_distances,
)
from barloom.llm.texts import Words, get_bytes_and_offsets, dictionary_encode, per_text
from barloom.scaling.scratch import stage

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_REPEAT_WINDOW = 5

# Feature name -> (SQL expression that makes the statistic roughly normal, standard deviation floor).
# Differences below the floor are treated as noise.
_COORDINATES = {
    "log_words": ("ln(greatest(n_words, 1))", 0.7),
    "log_word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.12),
    "symbol_angle": ("asin(sqrt(n_symbols / greatest(word_chars, 1)))", 0.04),
    "capital_angle": ("asin(sqrt(n_capitals / greatest(word_chars, 1)))", 0.08),
    "dup_line_angle": ("asin(sqrt(n_dup_lines / greatest(n_lines, 1)))", 0.15),
    "repeat_angle": ("asin(sqrt(n_repeat_words / greatest(n_words, 1)))", 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``false_alarms`` is the outlier test's false positive rate on normally distributed data."""

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-5
    concentration: ConcentrationSettings = ConcentrationSettings()


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All counts are 0 for null text.

    In order, the fields count: words; code points in words; the characters ``#*$%&|<>``; non-blank lines that
    duplicate an earlier line; words covered by a repeated 5-gram; non-blank lines; and the letters A to Z.
    """
    return per_text(
        _compute_text_counts,
        text,
        f"struct<{','.join(f'{name}:long' for name in COUNT_FIELDS)}>",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, ``base_failed``, ``kept`` and ``distance`` per row of ``docs`` (doc_id, text, lang, source).

    A document is kept if it passes the rule-based checks and is not an outlier by robust Mahalanobis distance among
    the passing documents with the same language and source. The distance is null if none in that cohort pass.

    A null language or source is treated as a regular grouping value. Null and empty texts fail. Duplicate rows are
    each counted and get the same result. Other columns are ignored.
    """
    cohort = to_json(struct("lang", "source")).alias("cohort")
    counts_df = docs.select(
        "doc_id", cohort, text_counts("text").alias("counts")
    ).select("doc_id", "cohort", "counts.*")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    feature_columns = {
        name: expr(formula) for name, (formula, _) in _COORDINATES.items()
    }
    features_df = stage(counts_df).withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            **feature_columns,
        }
    )
    stddev_floors = {name: floor for name, (_, floor) in _COORDINATES.items()}
    estimates_df = fit_estimates(
        features_df.filter("NOT base_failed"), stddev_floors, rules.concentration
    )
    is_inlier = col("distance2") <= chi_square_quantile(
        1 - rules.false_alarms, len(stddev_floors)
    )
    return with_distances(features_df, estimates_df, stddev_floors).select(
        "doc_id",
        *COUNT_FIELDS[:5],
        "base_failed",
        (~col("base_failed") & is_inlier).alias("kept"),
        sqrt("distance2").alias("distance"),
        *COUNT_FIELDS[5:],
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = _split_nonblank_lines(texts)
    data, offsets = get_bytes_and_offsets(texts)

    def count_characters(characters: bytes) -> np.ndarray:
        is_target_byte = np.isin(np.arange(256), list(characters))
        return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))

    line_ids = _assign_window_ids(lines, 1)[1]
    distinct_line_counts = np.bincount(
        lines.owners[np.unique(line_ids, return_index=True)[1]], minlength=len(texts)
    )
    starts, window_ids = _assign_window_ids(words, _REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.owners), bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    counts = [
        words.totals(),
        words.totals(pc.utf8_length(words.values).to_numpy()),
        count_characters(b"#*$%&|<>"),
        lines.totals() - distinct_line_counts,
        words.totals(is_repeated),
        lines.totals(),
        count_characters(bytes(range(ord("A"), ord("Z") + 1))),
    ]
    return pa.StructArray.from_arrays(
        [count.astype(np.int64) for count in counts], COUNT_FIELDS
    )


def _split_nonblank_lines(texts: pa.Array) -> Words:
    """Split texts into non-blank lines, returned as a ``Words`` with one value per line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return Words(
        lines.filter(is_nonblank),
        pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank],
        len(texts),
    )


def _assign_window_ids(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start index and id. Windows share an id exactly when they are equal and in the same text."""
    codes = dictionary_encode(words.values)[0]
    starts = words.window_starts(width)
    keys = np.column_stack(
        [
            words.owners[starts].astype(np.int32),
            *(codes[starts + i] for i in range(width)),
        ]
    )
    windows = pa.Array.from_buffers(
        pa.binary(4 * (width + 1)), len(starts), [None, pa.py_buffer(keys.ravel())]
    )
    return starts, dictionary_encode(windows)[0]
