from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from barloom.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from barloom.llm.mixing import MixSettings, apply_mix, assign_cyclic_weights, plan_mix
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
    )


@pytest.mark.parametrize(
    "sizes", [np.arange(60) ** 2, np.full(60, 7), np.zeros(60, int)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    random = np.random.default_rng(0)
    balancing_vars = np.column_stack([sizes, np.ones(60, int)])
    inclusion_probs = random.random(60)
    results = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, random) for _ in range(1500)]
    )
    assert results @ balancing_vars == pytest.approx(
        np.tile(inclusion_probs @ balancing_vars, (1500, 1))
    )
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert results.min() >= 0 and results.max() <= 1
    assert results.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_sample_meets_token_target_despite_very_long_document():
    random = np.random.default_rng(0)
    sizes = np.append(20_000, random.lognormal(5, 1, 500).astype(int))
    balancing_vars = np.column_stack([sizes, np.ones(501, int)])
    for _ in range(30):
        sampled_tokens = (
            run_landing_phase(
                run_flight_phase(np.full(501, 0.5), balancing_vars, random),
                balancing_vars,
                random,
            )
            @ sizes
        )
        assert sampled_tokens == pytest.approx(sizes.sum() / 2, rel=0.01)


def test_landing_phase_selects_rounding_closest_to_token_target():
    balancing_vars = np.array([[100, 1], [40, 1], [30, 1], [9, 1], [5, 1]])
    assert run_landing_phase(
        np.array([0.4, 0.4, 0.4, 0.4, 1.0]), balancing_vars, np.random.default_rng(0)
    ).tolist() == [0, 1, 1, 0, 1]


def test_targets_are_capped_at_three_times_source_size_and_excess_is_redistributed(
    spark,
):
    # The weights allocate 1/7, 2/7, 3/7 and 1/7 to B, a, é and null. Source a is capped first; its excess caps é too.
    docs = make_sized_documents(spark, {"a": [10], "é": [110], None: [300], "B": [280]})
    assert collect_sorted(assign_cyclic_weights(docs)) == [
        ("B", 1),
        ("a", 2),
        ("é", 3),
        (None, 1),
    ]
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    targets = collect_sorted(plan, "source", "source_size", "target")
    assert targets == [
        ("B", 280, 170),
        ("a", 10, 30),
        ("é", 110, 330),
        (None, 300, 170),
    ]
    assert collect_sorted(plan.where("source IN ('a', 'é')"), "copies") == [(3,), (3,)]


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, strained
):
    random = Random(0)
    doc_counts = {"a": 1500, "b": 400, "c": 500}
    sizes = {
        name: [int(random.lognormvariate(3, 1)) for _ in range(count)]
        for name, count in doc_counts.items()
    }
    settings = MixSettings(block_documents=100)
    plans = []
    for session, num_partitions in ((spark, 1), (strained(300), 7)):
        docs = make_sized_documents(session, sizes).repartition(num_partitions)
        plans.append(plan_mix(docs, assign_cyclic_weights(docs), settings))
    assert collect_sorted(plans[0]) == collect_sorted(plans[1])
    for source, source_plan in plans[0].toPandas().groupby("source"):
        target = source_plan.target.max()
        rate = source_plan.target.max() / sum(sizes[source])
        assert abs(source_plan.taken.sum() - target) <= max(sizes[source]) / 2
        assert abs(source_plan.copies.sum() - rate * len(source_plan)) < LANDING_UNITS
        assert set(source_plan.copies) == {int(rate), int(rate) + 1}


def test_mix_contains_planned_number_of_copies_of_each_row(spark):
    rows = [(doc_id, text, "en", "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        *[(None, "a b", None, None)] * 2,
        (20, "c", "en", "unweighed"),
        (21, None, "en", "empty"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "copies", "document", "row", "weight"
    )
    weights = make_df(
        spark,
        WEIGHT_SCHEMA,
        [
            ("odd", 1.0),
            (None, 1.0),
            (None, None),
            ("empty", 1.0),
            ("unweighed", np.nan),
        ],
    )
    plan = plan_mix(docs, weights)
    sizes = collect_sorted(plan.where("source = 'odd'"), "doc_id", "size")
    assert sizes == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    copy_counts = dict(collect_sorted(plan, "doc_id", "copies"))
    assert (copy_counts[None], copy_counts[20], copy_counts[21]) == (3, 0, 0)
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert Counter(collect_sorted(mixed)) == Counter(
        row for row in collect_sorted(docs) for _ in range(copy_counts[row[0]])
    )


def test_empty_corpus_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted(apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))))
        == []
    )
