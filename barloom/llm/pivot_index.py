"""Exact top-k inner-product search using a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance", 2005). By
the triangle inequality, the distance between a query and a vector is at least the difference of their pivot
distances. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this lower bound gives an upper bound on the score.

A query first probes its nearest (home) pivot to get a score threshold, then probes only the pivots whose upper
bound reaches it. Within a pivot, it scans annuli in descending order of upper bound and stops at the first below
the threshold. Tasks process tiles with a bounded number of vectors and queries, so only the pivots are broadcast.

Bounds cannot distinguish duplicate vectors. However, ties are broken by the smaller id, so only the first k + 1
duplicates can appear in results, allowing for one being the query itself. The rest are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, transform

from barloom.functions import to_agg_columns
from barloom.llm.training import sample_by_hash
from barloom.scaling.numbering import top_per_key
from barloom.scaling.scratch import stage

_NO_SCORE = -(2**63) + 1
_TILE_KEYS = ["pivot", "vector_slice", "query_slice"]
_ENTRY_SCHEMA = (
    "vec_id long, vector array<int>, pivot long, distance double, norm2 double"
)
_PROBE_SCHEMA = "vec_id long, vector array<int>, bar long, pivot long, distance double"


@dataclass(frozen=True)
class IndexSettings:
    """Performance settings that do not affect results. Pivots are fitted on at most ``sample_rows`` vectors."""

    sample_rows: int = 16_384
    min_pivots: int = 16
    max_pivots: int = 1024
    tile_rows: int = 16_384
    annulus_rows: int = 256


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embeddings`` (vec_id, embedding) to (vec_id, vector), mapping each x to floor(scale * x).

    Rows are dropped if the id or embedding is null, a component is null or not finite, or the scaled norm is at
    least 2^31, where scores could overflow. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled")
    )
    valid_rows = rows.filter(
        "vec_id IS NOT NULL AND aggregate(scaled, 0D, (total, x) -> total + x * x) < pow(2, 62)"
    )
    return valid_rows.groupBy("vec_id").agg(
        *to_agg_columns(vector="min(transform(scaled, x -> int(floor(x))))")
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of ``pivots`` and staged ``entries``: each vector with its pivot, pivot distance and squared norm."""

    entries: DataFrame
    pivots: np.ndarray
    settings: IndexSettings

    @staticmethod
    def build(
        vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PivotIndex:
        """Build an index over ``vectors``, as returned by ``quantize``. Shorter vectors are treated as zero-padded."""
        vectors = stage(vectors.select("vec_id", "vector"))
        num_rows, num_dims = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        sample = sample_by_hash(
            vectors, "vec_id", settings.sample_rows, num_rows
        ).toArrow()["vector"]
        num_pivots = min(
            max(settings.min_pivots, 4 * num_rows // settings.tile_rows),
            settings.max_pivots,
        )
        pivots = _fit_pivots(
            _to_padded_matrix(sample, num_dims).astype(float), num_pivots
        )
        return PivotIndex(
            stage(
                vectors.mapInArrow(
                    partial(_assign_pivots, pivots=pivots), _ENTRY_SCHEMA
                )
            ),
            pivots,
            settings,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top matches per query by inner product: query_id, rank (1-based), vec_id and score.

        Queries use the output schema of ``quantize``. A query never matches its own id. Ties go to the smaller id.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = queries.select("vec_id", "vector")
        candidates = _Candidates.of(self, k)
        select_top_k = partial(
            top_per_key,
            keys=["query_id"],
            order="score DESC, vec_id",
            limit=k,
            place="rank",
        )
        home_matches = stage(
            select_top_k(
                candidates.visit(queries.withColumn("bar", lit(_NO_SCORE)), home=True)
            )
        )
        thresholds = home_matches.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "bar", coalesce("bar", lit(_NO_SCORE))
        )
        matches = home_matches.drop("rank").unionByName(
            candidates.visit(stage(bounded_queries), home=False)
        )
        return select_top_k(matches).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Candidates:
    """Top-``k`` candidate entries, with per-pivot statistics: row count, min and max distance, max squared norm."""

    k: int
    entries: DataFrame
    pivots: np.ndarray
    extents: np.ndarray
    settings: IndexSettings

    @staticmethod
    def of(index: PivotIndex, k: int) -> _Candidates:
        entries = stage(
            top_per_key(index.entries, ["vector"], "vec_id", k + 1, "copy").drop("copy")
        )
        agg_cols = to_agg_columns(
            size="count(*)",
            inner="min(distance)",
            outer="max(distance)",
            norm2="max(norm2)",
        )
        extents = np.zeros((len(index.pivots), 4))
        for pivot, *extent in entries.groupBy("pivot").agg(*agg_cols).collect():
            extents[pivot] = extent
        return _Candidates(k, entries, index.pivots, extents, index.settings)

    def visit(self, queries: DataFrame, home: bool) -> DataFrame:
        """Probe each query's nearest pivot if ``home``, otherwise all others that may reach its threshold (``bar``)."""
        k = self.k
        tile_rows = self.settings.tile_rows
        annulus_rows = self.settings.annulus_rows
        probes = queries.mapInArrow(
            partial(
                _route_queries, pivots=self.pivots, extents=self.extents, home=home
            ),
            _PROBE_SCHEMA,
        )
        slice_counts = [
            (
                pivot,
                -(-int(self.extents[pivot, 0]) // tile_rows),
                -(-num_probes // tile_rows),
            )
            for pivot, num_probes in probes.groupBy("pivot").count().collect()
        ]
        spark = queries.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            min(sum(a * b for _, a, b in slice_counts), 100_000),
        )

        def group_by_tile(df: DataFrame, side: str, other_side: str):
            slices = broadcast(
                spark.createDataFrame(
                    slice_counts, "pivot long, vector_slices long, query_slices long"
                )
            )
            replicated = df.join(slices, "pivot").selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), {side}_slices) AS {side}_slice",
                f"explode(sequence(0L, {other_side}_slices - 1)) AS {other_side}_slice",
            )
            return replicated.repartition(num_partitions, *_TILE_KEYS).groupBy(
                *_TILE_KEYS
            )

        def search_tile(tile_queries: pa.Table, members: pa.Table) -> pa.Table:
            return search_annuli(tile_queries, members, k, annulus_rows)

        tiles = group_by_tile(probes, "query", "vector").cogroup(
            group_by_tile(self.entries, "vector", "query")
        )
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def search_annuli(
    queries: pa.Table, members: pa.Table, k: int, annulus_rows: int
) -> pa.Table:
    """Return each query's top ``k`` matches among one pivot's ``members`` that meet its score threshold (``bar``)."""
    members = members.sort_by("distance")
    ids = members["vec_id"].to_numpy()
    radii = members["distance"].to_numpy()
    vectors = _to_padded_matrix(members["vector"])
    query_ids, thresholds, query_radii = (
        queries[name].to_numpy()[:, None] for name in ("vec_id", "bar", "distance")
    )
    query_vecs = _to_padded_matrix(queries["vector"], vectors.shape[1])
    offsets = np.arange(0, len(ids), annulus_rows)
    norm2 = _squared_norms(query_vecs)[:, None]
    max_norm2 = np.maximum.reduceat(members["norm2"].to_numpy(), offsets)
    # Matrix multiplication is much faster with doubles, and is exact as long as no sum can exceed 2^53.
    dtype = (
        float
        if norm2.max(initial=0) * max_norm2.max(initial=0) < 2.0**104
        else np.int64
    )
    query_vecs = query_vecs[:, : vectors.shape[1]].astype(dtype)
    vectors = vectors.astype(dtype)

    upper_bounds = _score_upper_bound(
        norm2,
        query_radii,
        radii[offsets],
        np.maximum.reduceat(radii, offsets),
        max_norm2,
    )
    best_scores = np.full((len(query_vecs), k), _NO_SCORE)
    best_ids = np.zeros((len(query_vecs), k), np.int64)
    for annuli in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(query_vecs)), annuli] >= np.maximum(
            thresholds[:, 0], best_scores[:, -1]
        )
        if not is_active.any():
            break
        for annulus in np.unique(annuli[is_active]):
            query_idx = np.flatnonzero(is_active & (annuli == annulus))
            annulus_slice = slice(offsets[annulus], offsets[annulus] + annulus_rows)
            scores = inner_products(query_vecs[query_idx], vectors[annulus_slice])
            is_candidate = (
                scores >= np.maximum(thresholds[query_idx], best_scores[query_idx, -1:])
            ) & (ids[annulus_slice] != query_ids[query_idx])
            improved = is_candidate.any(axis=1)
            query_idx = query_idx[improved]
            scores = np.where(is_candidate[improved], scores[improved], _NO_SCORE)
            all_scores = np.hstack([best_scores[query_idx], scores])
            all_ids = np.hstack(
                [best_ids[query_idx], np.broadcast_to(ids[annulus_slice], scores.shape)]
            )
            top_k_idx = (
                np.arange(len(query_idx))[:, None],
                np.lexsort((all_ids, -all_scores))[:, :k],
            )
            best_scores[query_idx], best_ids[query_idx] = (
                all_scores[top_k_idx],
                all_ids[top_k_idx],
            )
    rows, ranks = np.nonzero(best_scores != _NO_SCORE)
    matches = {
        "query_id": query_ids[rows, 0],
        "vec_id": best_ids[rows, ranks],
        "score": best_scores[rows, ranks],
    }
    return pa.table(matches)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the inner product of every query with every vector."""
    return (queries @ vectors.T).astype(np.int64)


def _score_upper_bound(
    norm2: np.ndarray,
    distance: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norm2: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a query's score in an annulus, with ample margin for rounding error in the distances.

    When the norms differ widely, their product (Cauchy-Schwarz) is the tighter bound.
    """
    min_distance = np.maximum(0, np.maximum(inner - distance, distance - outer))
    bound = np.minimum(
        (norm2 + max_norm2 - min_distance**2) / 2, np.sqrt(norm2 * max_norm2)
    )
    return bound + 1e-5 * (norm2 + max_norm2 + distance**2 + outer**2)


def _assign_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rows, vectors, distances in _iter_pivot_distances(batches, pivots):
        keys = {
            "pivot": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
            "norm2": _squared_norms(vectors),
        }
        yield pa.record_batch(
            {"vec_id": rows["vec_id"], "vector": rows["vector"], **keys}
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    extents: np.ndarray,
    home: bool,
) -> Iterator[pa.RecordBatch]:
    sizes, inner, outer, max_norm2 = extents.T
    for rows, vectors, distances in _iter_pivot_distances(batches, pivots):
        is_home = np.arange(len(pivots)) == distances.argmin(axis=1)[:, None]
        upper_bounds = _score_upper_bound(
            _squared_norms(vectors)[:, None], distances, inner, outer, max_norm2
        )
        query_idx, pivot_idx = np.nonzero(
            (is_home == home)
            & (sizes > 0)
            & (upper_bounds >= rows["bar"].to_numpy()[:, None])
        )
        probes = rows.take(query_idx).append_column("pivot", pa.array(pivot_idx))
        yield probes.append_column(
            "distance", pa.array(distances[query_idx, pivot_idx])
        )


def _iter_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, vectors, distances to all pivots) in chunks small enough to replicate once per pivot."""
    chunk_size = max(1, (1 << 22) // pivots.size)
    for rows in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        vectors = _to_padded_matrix(rows["vector"], pivots.shape[1]).astype(float)
        yield rows, vectors, _distances(vectors, pivots)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Integer pivots avoid rounding error, so tasks agree on distances."""
    pivots = (
        np.unique(sample[:num_pivots], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(5):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0).round()
    return pivots


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_dists = (
        _squared_norms(vectors)[:, None]
        - 2 * vectors[:, : pivots.shape[1]] @ pivots.T
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
