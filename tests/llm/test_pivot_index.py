from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import pivot_index
from barloom.llm.pivot_index import IndexSettings, PivotIndex, quantize, search_annuli
from tests.builders import collect_sorted
from tests.llm.corpus import with_conflicting_columns

TINY_TILES = IndexSettings(
    sample_rows=50, min_pivots=5, max_pivots=5, tile_rows=30, annulus_rows=4
)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_search(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search_all(df, k: int, settings: IndexSettings = IndexSettings()) -> list[tuple]:
    vectors = quantize(df)
    return collect_sorted(PivotIndex.build(vectors, settings).search(vectors, k))


@pytest.mark.parametrize("settings", [IndexSettings(), TINY_TILES])
def test_search_matches_brute_force_with_varying_norms_and_ties(spark, settings):
    rng = np.random.default_rng(0)
    clustered = rng.normal(0, 1, (6, 8))[rng.integers(0, 6, 200)] + rng.normal(
        0, 0.1, (200, 8)
    )
    scaled = clustered * rng.uniform(0.3, 2, (200, 1))
    duplicates = np.tile(clustered[0] * 2, (100, 1))
    vectors = np.vstack([scaled, duplicates, np.zeros((3, 8))])
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors.tolist()))
    assert search_all(embeddings(spark, rows), 5, settings) == brute_force_search(
        rows, 5
    )


def test_search_skips_invalid_vectors_pads_short_ones_and_keeps_large_scores_exact(
    spark,
):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [5e6 + 1 / 256, 1.0, 2.0]),
        (5, [5e6 + 3 / 256, -1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e300]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [9.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        embeddings(spark, rows), "vector", "score", "pivot", "scaled"
    )
    assert search_all(df, 9) == brute_force_search(valid_rows, 9)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_results_without_candidates(spark, rows):
    assert search_all(embeddings(spark, rows), 5) == []


def test_search_prunes_distant_annuli():
    angles = np.linspace(0, np.pi, 4000)
    circle = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int32
    )
    keys = {
        "distance": np.linalg.norm(circle - circle[0], axis=1),
        "norm2": np.square(circle, dtype=float).sum(axis=1),
    }
    candidates = pa.table({"vec_id": np.arange(4000), "vector": list(circle), **keys})
    query = candidates.slice(1000, 1).append_column("bar", pa.array([-(2**62)]))
    with patch.object(
        pivot_index, "inner_products", wraps=pivot_index.inner_products
    ) as inner_products_spy:
        results = search_annuli(query, candidates, 3, 40)
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(-(circle @ circle[1000]), kind="stable")
        if vec_id != 1000
    ]
    assert results["vec_id"].to_pylist() == ranked_ids[:3]
    assert inner_products_spy.call_count <= 4


def test_search_prunes_low_norm_vectors_once_score_threshold_is_set():
    line = np.column_stack([np.arange(1, 4001), np.zeros(4000)]).astype(np.int32)
    keys = {
        "distance": line[:, 0].astype(float),
        "norm2": np.square(line[:, 0], dtype=float),
    }
    candidates = pa.table({"vec_id": np.arange(4000), "vector": list(line), **keys})
    query = candidates.slice(9, 1).append_column("bar", pa.array([-(2**62)]))
    with patch.object(
        pivot_index, "inner_products", wraps=pivot_index.inner_products
    ) as inner_products_spy:
        assert search_annuli(query, candidates, 3, 100)["vec_id"].to_pylist() == [
            3999,
            3998,
            3997,
        ]
    assert inner_products_spy.call_count == 1


def test_search_limits_candidates_among_duplicate_vectors(spark, stored_frames):
    rows = [
        (vec_id, [1.0, 1.0] if vec_id % 3 else [vec_id / 200, -1.0])
        for vec_id in range(300)
    ]
    assert search_all(embeddings(spark, rows), 2) == brute_force_search(rows, 2)
    indexed_df, candidates_df = (df for df in stored_frames if "norm2" in df.columns)
    assert indexed_df.count() == 300
    assert collect_sorted(
        candidates_df.filter("vector = array(256, 256)"), "vec_id"
    ) == [(1,), (2,), (4,)]
