"""Distributed row numbering and top-N selection that avoid moving all rows to a single task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barloom.functions import to_agg_columns, to_column_map
from barloom.scaling.scratch import stage

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize rows with a partition ID (``_part``) and a row ID (``_serial``) that is consecutive per partition.

    Rows that already have ``_serial`` are returned unchanged.
    """
    if "_serial" in rows.columns:
        return rows
    return stage(
        rows.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )


def number_rows(
    rows: DataFrame, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Assign sequential IDs in partition order and return the rows with the number of IDs allocated.

    Rows are numbered within each partition, then shifted by a per-partition offset. They are materialized so that
    IDs stay stable across repeated reads and task retries. Input from ``materialize_with_row_ids`` is not
    materialized again, and any rows filtered out since then leave gaps in the sequence.
    """
    materialized_df = materialize_with_row_ids(rows)
    id_range_aggs = to_agg_columns(
        lowest="min(_serial)", size="max(_serial) - min(_serial) + 1"
    )
    partition_stats = (
        materialized_df.groupBy("_part").agg(*id_range_aggs).toArrow().sort_by("_part")
    )
    sizes = partition_stats["size"].to_numpy()
    offsets = pa.table(
        {
            "_part": partition_stats["_part"],
            "_shift": start
            + sizes.cumsum()
            - sizes
            - partition_stats["lowest"].to_numpy(),
        }
    )
    joined_df = materialized_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_part"
    )
    return joined_df.withColumn(output_col, expr("_serial + _shift")).drop(
        "_part", "_serial", "_shift"
    ), int(sizes.sum())


def top_per_key(
    rows: DataFrame, keys: list[str], order: str, limit: int, place: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in the column named by ``place``.

    Spark applies the limit before the shuffle, so each task emits at most ``limit`` rows for a hot key. This
    optimization only applies up to the session's window group limit threshold, which is raised here if needed.
    """
    if limit > int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        rows.sparkSession.conf.set(_WINDOW_GROUP_LIMIT_SETTING, min(limit, 2**31 - 1))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return rows.withColumns(to_column_map(**{place: rank_expr})).filter(
        f"{place} <= {int(limit)}"
    )


def first_per_key(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")
