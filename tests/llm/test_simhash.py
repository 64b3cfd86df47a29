from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.llm.gray_index import GrayIndex, gray_rank
from barloom.llm.simhash import (
    SimHashSettings,
    _partition_into_cells,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def is_within_hamming_distance(left: int, right: int, max_distance: int = 2) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints() -> list[int]:
    """Return fingerprints that form a dense cluster, a long chain, and isolated points."""
    rng = Random(0)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(500)
    ]
    for _ in range(100):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([2, 2, 2, 3])))
        )
    return sorted(
        {
            to_signed_int64(bits)
            for bits in [*cluster, *chain, *(rng.getrandbits(64) for _ in range(200))]
        }
    )


def test_near_duplicate_groups_match_brute_force(strained):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "two words", *["copied " * 9] * 150]
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "edited"
            texts.append(" ".join(words))
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    component_ids = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ],
    )
    docs = with_conflicting_columns(
        documents(strained(50), enumerate(texts)),
        "fingerprint",
        "component_id",
        "member",
    )
    assert collect_sorted(group_near_duplicates(docs)) == [
        (i, fingerprints[i], component_ids[i]) for i in ids
    ]
    assert any(
        not is_within_hamming_distance(fingerprints[i], fingerprints[component_ids[i]])
        for i in ids
    )


@pytest.mark.parametrize(
    "distance, cell_rows", [(2, 65_536), (2, 40), (3, 200), (0, 1)]
)
def test_splitting_oversized_cells_preserves_connected_components(
    spark, distance, cell_rows
):
    values = make_clustered_fingerprints()
    settings = SimHashSettings(max_distance=distance, cell_rows=cell_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    fingerprints = make_df(
        session, "fingerprint bigint", [(value,) for value in values]
    )
    edges = collect_sorted(link_fingerprints(fingerprints, settings))
    reference_edges = [
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_components(values, edges) == reference_components(
        values, reference_edges
    )
    cell_sizes = (
        _partition_into_cells(fingerprints, settings).groupBy("mask", "pattern").count()
    )
    assert cell_sizes.agg(F.max("count")).first()[0] <= cell_rows


def test_adjacent_values_in_gray_order_differ_by_one_bit(spark):
    df = make_df(
        spark,
        "bits bigint",
        [(to_signed_int64(high_bits << 58),) for high_bits in range(64)],
    )
    ordered = [row.bits for row in df.orderBy(gray_rank(col("bits"))).collect()]
    assert ordered == [to_signed_int64((rank ^ rank >> 1) << 58) for rank in range(64)]


def test_gray_index_finds_all_matches_and_prunes_most_nodes():
    ranks = np.sort(np.random.default_rng(0).integers(0, 2**64, 50_001, np.uint64))
    values = ranks ^ ranks >> 1
    queries = values[::500] ^ np.uint64(1 << 63 | 1)
    index = GrayIndex(values)
    query_indices, match_indices = index.search(
        queries, np.zeros(101, int), np.full(101, len(values)), 2
    )
    assert (query_indices.tolist(), match_indices.tolist()) == (
        list(range(101)),
        list(range(0, 50_001, 500)),
    )
    assert index.visits < 0.05 * len(queries) * len(values)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "a b c"),
        (2, "A  B C"),
        (2, "A  B C"),
        (None, "a b c"),
        (2, "other text"),
        (None, "alone"),
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, " ")]), "member", "row", "leader"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (2, "A  B C"),
        (2, "other text"),
        (8, None),
        (None, "alone"),
    ]
    assert (
        collect_sorted(
            group_near_duplicates(docs).filter("doc_id IS NULL"), "component_id"
        )
        == [(2,)] * 2 + [(None,)] * 2
    )


def test_deduplication_shuffles_texts_once_and_avoids_cross_joins(
    strained, stored_frames, capsys
):
    drop_near_duplicates(
        documents(strained(1000), [(1, "a b c"), (2, "a b c")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == len(["texts", "keepers"])
    for df in stored_frames:
        df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(group_near_duplicates(documents(spark, []))) == []
    assert collect_sorted(drop_near_duplicates(documents(spark, []))) == []
