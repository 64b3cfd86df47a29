"""A hierarchical index over 64-bit fingerprints for Hamming-distance range queries.

Fingerprints that are adjacent in Gray order differ in few bits, so a run of them shares a masked bit pattern,
which is factored into a parent node. A search accumulates the Hamming distance from the root down, counting each
bit once, and prunes a subtree as soon as it exceeds the threshold (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, call_function, lit

_FANOUT = 4


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in the reflected Gray code, minus 2^63 so that it sorts as a signed long."""
    shifts = array(*map(lit, (1, 2, 4, 8, 16, 32)))
    rank = aggregate(
        shifts,
        fingerprint,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(lit(-(1 << 63)))


class GrayIndex:
    """Tree index over unsigned fingerprints in input order. Results are exact in any order; Gray order prunes best."""

    def __init__(self, fingerprints: np.ndarray):
        # Per level, root first: each node's bit pattern and a mask of the bits it fixes that its parent does not.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.visits = 0
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            offsets = np.arange(0, len(ones), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(ones, offsets)
            shared_zeros = np.bitwise_and.reduceat(zeros, offsets)
            parent_masks = np.repeat(shared_ones | shared_zeros, _FANOUT)[: len(ones)]
            self._levels.insert(0, (ones, (ones | zeros) & ~parent_masks))
            ones, zeros = shared_ones, shared_zeros
        self._levels.insert(0, (ones, ones | zeros))

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (query indices, positions). Each query searches its own range [start, end)."""
        query_idx = np.flatnonzero(starts < ends)
        nodes = np.zeros(len(query_idx), np.int64)
        distances = np.zeros(len(query_idx), np.uint8)
        for depth, (patterns, masks) in enumerate(self._levels):
            if depth:
                query_idx = np.repeat(query_idx, _FANOUT)
                distances = np.repeat(distances, _FANOUT)
                nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            leaves_per_node = _FANOUT ** (len(self._levels) - 1 - depth)
            overlaps = (nodes * leaves_per_node < ends[query_idx]) & (
                (nodes + 1) * leaves_per_node > starts[query_idx]
            )
            query_idx = query_idx[overlaps]
            nodes = nodes[overlaps]
            distances = distances[overlaps]
            self.visits += len(nodes)
            distances = distances + np.bitwise_count(
                (queries[query_idx] ^ patterns[nodes]) & masks[nodes]
            )
            within_distance = distances <= max_distance
            query_idx = query_idx[within_distance]
            nodes = nodes[within_distance]
            distances = distances[within_distance]
        return query_idx, nodes
