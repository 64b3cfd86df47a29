from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from barloom.llm.quality_rules import apply_quality_rules, text_counts
from barloom.llm.robust_distance import (
    chi_square_quantile,
    fit_estimates,
    with_distances,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

POINT_SCHEMA = "id int, cohort string, x double, y double"
NO_FLOORS = {"x": 1e-6, "y": 1e-6}


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "é#", "\n", "\n", "\r\n", " ", "<|"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(600)),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(text_counts())
        .collect()
    )
    assert [counts[:5] for (counts,) in rows] == [
        reference_counts(text or "") for text in texts
    ]


def test_estimates_are_robust_to_20_percent_outliers_per_cohort(strained):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    # These are multivariate outliers: neither coordinate is extreme on its own.
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2400),
            rng.normal([2, -2], 0.1, (600, 2)),
        ]
    )
    shifts = {"a": 0, "b": 50}
    rows = [
        (n, cohort, *map(float, point + shifts[cohort]))
        for cohort in shifts
        for n, point in enumerate(samples)
    ]
    points = make_df(strained(1000), POINT_SCHEMA, rows)
    estimates = fit_estimates(points, NO_FLOORS)
    for estimate, shift in zip(
        estimates.orderBy("cohort").collect(), (0, 50), strict=True
    ):
        whitening = np.reshape(estimate.whitening, (2, 2))
        assert estimate.center == pytest.approx([shift, shift], abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, abs=0.15
        )
    outliers = with_distances(points, estimates, NO_FLOORS).filter(
        f"distance2 > {chi_square_quantile(1 - 1e-5, 2)}"
    )
    assert collect_sorted(outliers, "id") == [
        (point_id,) for point_id in range(2400, 3000) for _ in "ab"
    ]


def test_outliers_match_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(1)
    samples = np.vstack([rng.uniform(-1, 1, (9, 2)), rng.normal([9, -9], 0.5, (3, 2))])
    best_subset = samples[
        list(
            min(
                combinations(range(12), 9),
                key=lambda ids: np.linalg.det(np.cov(samples[list(ids)].T)),
            )
        )
    ]
    points = make_df(
        spark,
        POINT_SCHEMA,
        [
            (point_id, "only", *map(float, point))
            for point_id, point in enumerate(samples)
        ],
    )
    estimates = fit_estimates(points, NO_FLOORS)
    assert estimates.first().center == pytest.approx(best_subset.mean(axis=0))
    assert collect_sorted(
        with_distances(points, estimates, NO_FLOORS).filter("distance2 > 20"), "id"
    ) == [(9,), (10,), (11,)]


def test_outliers_are_detected_per_language_and_source(spark):
    rng = Random(0)

    def make_table_text() -> str:
        return " | ".join(generate_text(rng, 50).split())

    rows = [
        (i, generate_text(rng, rng.randint(30, 600)), "en", "books") for i in range(60)
    ]
    rows += [(100 + i, make_table_text(), "en", None) for i in range(30)]
    rows += [
        (200, make_table_text(), "en", "books"),
        (201, make_table_text(), "de", "books"),
        (202, "one two three four five " * 4),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert collect_sorted(result_df.filter("NOT kept"), "doc_id", "base_failed") == [
        (200, False),
        (202, True),
    ]


def test_quality_rules_return_a_result_for_every_edge_case_row(spark):
    valid_row = (None, generate_text(Random(0), 40), "en", "x")
    rows = [*enumerate(EDGE_CASE_TEXTS), valid_row, valid_row]
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "cohort", "kept")
    expected = [(doc_id, True, False) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (None, False, True)
    ] * 2
    assert (
        collect_sorted(apply_quality_rules(docs), "doc_id", "base_failed", "kept")
        == expected
    )
    assert collect_sorted(apply_quality_rules(documents(spark, []))) == []
