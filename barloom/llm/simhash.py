"""Near-duplicate detection with SimHash fingerprints and a Gray-order index.

Only distinct fingerprints are searched, so exact duplicates share one entry. Fingerprints are bucketed into cells,
the top-level nodes of the index. The bits are split into ``max_distance + 1`` blocks, so any two fingerprints within
that Hamming distance match on at least one block and share its cell. Oversized cells are split again on their
remaining bits, which also preserves every match. Spark sorts each cell by Gray rank, and a task searches it with a
``GrayIndex``. Tasks emit a spanning forest instead of all pairs, and the forests are merged into connected
components across the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)

from barloom.llm.gray_index import GrayIndex, gray_rank
from barloom.llm.texts import Words, hash_strings, per_text
from barloom.scaling.components import connected_components
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import stage

_CELL_KEYS = ["mask", "pattern"]
_QUERY_BATCH_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints match within Hamming distance ``max_distance``. ``cell_rows`` affects memory use, not results."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    cell_rows: int = 65_536

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < 64
            or self.cell_rows < 2**self.max_distance
        ):
            raise ValueError(
                "need shingle_words >= 1, 0 <= max_distance < 64 and cell_rows >= 2 ** max_distance"
            )


def fingerprint(
    text: Column | str = "text", settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the word shingles.

    Only A to Z are lowercased. A text shorter than the shingle size is a single shingle. Null or blank text gives 0.
    """
    return per_text(partial(_compute_fingerprints, settings=settings), text, "long")


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    The component_id is the smallest doc_id in the connected component, or null if all its ids are null. Rows with
    duplicate or null ids each get their own output row. Null and blank texts are grouped together as a regular
    component. Other columns are ignored.
    """
    fingerprints_df = stage(
        docs.select("doc_id", fingerprint("text", settings).alias("fingerprint"))
    )
    representatives_df = _find_representatives(
        fingerprints_df.withColumnRenamed("doc_id", "member"), settings
    )
    return lookup_join(fingerprints_df, representatives_df, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS digest)"
    )
    fingerprints_df = stage(
        docs.select(
            row_key.alias("member"), fingerprint("text", settings).alias("fingerprint")
        )
    )
    # A flat join key lets the deduplication and the join share a single shuffle of the texts.
    representative_keys_df = (
        _find_representatives(fingerprints_df, settings)
        .filter("member = leader")
        .select(to_json("member").alias("key"))
    )
    deduplicated_df = docs.select(
        to_json(row_key).alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated_df.join(representative_keys_df, "key", "left_semi").select(
        "row.*"
    )


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (a, b) that form the same connected components as the full set of near-duplicate pairs.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    entries_df = _partition_into_cells(fingerprints_df, settings).repartition(
        *_CELL_KEYS
    )
    sorted_df = entries_df.sortWithinPartitions(*_CELL_KEYS, "rank").drop("rank")
    return sorted_df.mapInArrow(
        partial(_spanning_links, max_distance=settings.max_distance), "a long, b long"
    )


def _find_representatives(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each fingerprint's smallest ``member`` and, as ``leader``, the smallest member of its component."""
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges_df = stage(link_fingerprints(distinct_df, settings))
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = stage(distinct_df.join(components_df, "fingerprint"))
    representatives_df = stage(
        members_df.groupBy("component").agg(F.min("member").alias("leader"))
    )
    assignments_df = lookup_join(members_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return stage(
        distinct_df.join(assignments_df, "fingerprint", "left").withColumn(
            "leader", coalesce("leader", "member")
        )
    )


def _partition_into_cells(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return one row per fingerprint and cell, with its Gray rank. Cells are split until none exceeds ``cell_rows``.

    This terminates after a few splits, since a cell with n unmasked bits holds at most 2^n distinct fingerprints.
    """
    pending_df, masks, completed_dfs = (
        fingerprints_df.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        refined_masks_json = lit(
            json.dumps(
                {mask: _refine_mask(mask, settings.max_distance + 1) for mask in masks}
            )
        )
        child_masks = from_json(refined_masks_json, "map<string,array<long>>")[
            col("mask").cast("string")
        ]
        entries_df = pending_df.select(
            "fingerprint", explode(child_masks).alias("mask")
        )
        entries_df = entries_df.withColumn("pattern", expr("fingerprint & mask"))
        oversized_df = stage(
            entries_df.groupBy(*_CELL_KEYS)
            .count()
            .filter(col("count") > settings.cell_rows)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            flagged_df = stage(lookup_join(entries_df, oversized_df, _CELL_KEYS))
            entries_df = flagged_df.filter("count IS NULL")
            pending_df = flagged_df.filter("count IS NOT NULL")
        completed_dfs.append(entries_df.select(*_CELL_KEYS, "fingerprint"))
    return reduce(DataFrame.union, completed_dfs).withColumn(
        "rank", gray_rank(col("fingerprint"))
    )


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the signed mask's unset bits into ``num_blocks`` disjoint blocks and return the mask extended by each."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch's complete cells. The last cell is buffered, as it may continue in the next batch."""
    buffered = np.empty((0, 3), np.int64)
    for batch in batches:
        entries = np.concatenate(
            [buffered, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        is_complete = (entries[:, :2] != entries[-1:, :2]).any(axis=1)
        yield _search_cells(entries[is_complete], max_distance)
        buffered = entries[~is_complete]
    yield _search_cells(buffered, max_distance)


def _search_cells(entries: np.ndarray, max_distance: int) -> pa.RecordBatch:
    cell_ids = np.cumsum(
        (np.diff(entries[:, :2], axis=0, prepend=entries[:1, :2]) != 0).any(axis=1)
    )
    fingerprints = entries[:, 2]
    cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
    bits = fingerprints.astype(np.uint64)
    index = GrayIndex(bits)
    roots = np.arange(len(fingerprints))
    for batch_start in range(0, len(fingerprints), _QUERY_BATCH_SIZE):
        query_rows = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(fingerprints))
        )
        queries, matches = index.search(
            bits[query_rows], query_rows + 1, cell_ends[query_rows], max_distance
        )
        roots = _union_sets(roots, query_rows[queries], matches)
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to each pair. On input and output, ``roots`` maps every element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for text_indices, shingles in _iter_shingles(
        Words.of(pc.ascii_lower(texts)), settings.shingle_words
    ):
        hash_bytes = (
            hash_strings(shingles, settings.seed)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bits = np.unpackbits(hash_bytes, axis=1, bitorder="little")
        for text_index, start, count in zip(
            *np.unique(text_indices, return_index=True, return_counts=True)
        ):
            votes[text_index] += (
                2 * bits[start : start + count].sum(axis=0, dtype=np.int32) - count
            )
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _iter_shingles(words: Words, width: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (text indices, shingles) in batches of bounded size."""
    space = pa.scalar(" ", words.values.type)
    starts = words.window_starts(width)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_starts = starts[offset : offset + _SHINGLE_BATCH_SIZE]
        columns = [
            words.values.take(batch_starts + position) for position in range(width)
        ]
        yield words.owners[batch_starts], pc.binary_join_element_wise(*columns, space)
    in_short_text = words.totals()[words.owners] < width
    text_indices, word_counts = np.unique(
        words.owners[in_short_text], return_counts=True
    )
    word_lists = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(word_counts)), words.values.filter(in_short_text)
    )
    yield text_indices, pc.binary_join(word_lists, space)
