"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 1.4 times its size, every document is included once, and a second time with probability
0.4. The cube method samples those extra copies so that the source's word and document counts match their expected
values, avoiding the variance of independent draws. It runs on hash-partitioned blocks of bounded size, however
large a source is. The few undecided documents from many blocks are then merged into a new block, until one block
per source remains and goes through the landing phase.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from barloom.functions import to_agg_columns
from barloom.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from barloom.llm.texts import word_count
from barloom.scaling.joins import lookup_join
from barloom.scaling.numbering import number_rows
from barloom.scaling.scratch import stage


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_repeats`` copies per document."""

    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_documents: int = 2048

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_repeats < 1
            or self.block_documents < 2 * LANDING_UNITS
        ):
            raise ValueError(
                f"need budget >= 0, max_repeats >= 1 and block_documents >= {2 * LANDING_UNITS}"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight) rows, repeating ``cycle`` over the sources in code-point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered, _ = number_rows(sources, "place", start=0)
    weight = array(*(lit(float(value)) for value in cycle))[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many ``copies`` of each document in ``docs`` (doc_id, source, text) to include in the mix.

    Sizes are word counts unless ``size`` is given. The budget is allocated to sources in proportion to ``weights``
    (source, weight). Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed to the other sources. Returns doc_id, source, size, source_size, target, copies and taken. Each
    source's sampled size differs from its target by at most about half its longest document. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated as its own group. Sources with a missing, null or non-positive weight get no copies,
    and a source with several weights uses the highest. Null text has size 0. Rows with the same id and source,
    including nulls, are treated as one document and their sizes are summed. Other columns are ignored.
    """
    size = word_count("text") if size is None else size
    doc_sizes = docs.select("doc_id", "source", greatest(size, lit(0)).alias("size"))
    units = stage(
        doc_sizes.groupBy("doc_id", "source").agg(
            *to_agg_columns(size="sum(size)", listed="count(*)")
        )
    )
    units = units.withColumn("stratum", struct("source"))
    source_targets = stage(_compute_source_targets(units, weights, settings))
    sampling_rate = "IF(source_size > 0, target / source_size, 0D)"
    candidates = lookup_join(units, source_targets, ["stratum"]).selectExpr(
        "doc_id",
        "source",
        "size",
        "listed",
        "source_size",
        "target",
        f"floor({sampling_rate}) AS certain",
        f"{sampling_rate} - floor({sampling_rate}) AS chance",
        f"pmod(xxhash64(doc_id, {int(settings.seed)}), blocks) AS block",
        "blocks",
    )
    max_blocks = source_targets.selectExpr("coalesce(max(blocks), 1)").first()[0]
    sampled = _draw_balanced_sample(candidates, max_blocks, settings).withColumn(
        "copies", expr("certain + bigint(chance)")
    )
    return sampled.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, according to ``copies`` in the plan.

    Rows are hash-partitioned at any input size, so every partition holds all sources regardless of the input layout.
    """
    join_key = struct("doc_id", "source").alias("document")
    copy_counts = stage(
        plan.filter("copies > 0").select(join_key, col("copies").cast("int"))
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    selected_docs = lookup_join(
        keyed_docs, copy_counts.hint("merge"), ["document"], "inner", small=False
    )
    return selected_docs.select(inline(array_repeat("row", col("copies"))))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, block count and target, redistributing excess until no new source hits its cap."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    max_weights = valid_weights.groupBy(struct("source").alias("stratum")).agg(
        *to_agg_columns(weight="double(max(weight))")
    )
    num_blocks_expr = f"ceil(count(*) / {int(settings.block_documents)})"
    totals = units.groupBy("stratum").agg(
        *to_agg_columns(source_size="sum(size)", blocks=num_blocks_expr)
    )
    sources = stage(totals.join(max_weights, "stratum", "left").fillna({"weight": 0.0}))
    weight = col("weight")
    cap = col("source_size") * float(settings.max_repeats)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(settings.budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        num_capped, uncapped_budget, uncapped_weight = sources.agg(
            count_if(is_capped), remaining_budget, F.sum(when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = uncapped_budget / uncapped_weight
        prev_num_capped = num_capped


def _draw_balanced_sample(
    candidates: DataFrame, max_blocks: int, settings: MixSettings
) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 with the cube method."""
    seed = settings.seed
    fan_in = settings.block_documents // LANDING_UNITS

    def sample_block(units: pa.Table) -> pa.Table:
        units = units.sort_by("doc_id")
        source, block_id, num_blocks = (
            units[name][0].as_py() for name in ("source", "block", "blocks")
        )
        rng = np.random.default_rng(
            [seed % 2**64, zlib.crc32(repr(source).encode()), block_id, num_blocks]
        )
        balancing_vars = np.column_stack(
            [units["size"].to_numpy(), units["listed"].to_numpy()]
        )
        probabilities = run_flight_phase(
            units["chance"].to_numpy(), balancing_vars, rng
        )
        probabilities = (
            run_landing_phase(probabilities, balancing_vars, rng)
            if num_blocks == 1
            else probabilities
        )
        return units.set_column(
            units.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    sampled = stage(
        candidates.groupBy("source", "block").applyInArrow(
            sample_block, candidates.schema
        )
    )
    if max_blocks == 1:
        return sampled
    is_undecided = expr("chance > 0 AND chance < 1")
    merged_block_cols = {
        "block": expr(f"block DIV {fan_in}"),
        "blocks": ceil(col("blocks") / fan_in),
    }
    resolved = _draw_balanced_sample(
        sampled.filter(is_undecided).withColumns(merged_block_cols),
        -(-max_blocks // fan_in),
        settings,
    )
    return sampled.filter(~is_undecided).unionByName(resolved)
