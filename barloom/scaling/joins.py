"""Skew-aware equi-joins that check table size before broadcasting and salt hot keys."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from barloom.functions import to_column_map
from barloom.scaling.hot_keys import (
    HotKeys,
    find_hot_keys,
    count_rows_per_key,
    select_hot_keys,
    salt_expr,
)
from barloom.scaling.scratch import checkpoint

_TILE_COLUMNS = ["_left_tile", "_right_tile"]


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the table and compare it with the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    row_size_expr = " + ".join(
        ["16L", *(_byte_size_expr(field.name, field.dataType) for field in df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0] <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the broadcast threshold. Intended for joins without key skew."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    A small lookup table is broadcast to avoid a shuffle. Otherwise hot keys are salted across several tasks and
    the matching lookup rows are replicated to each. ``lookup_df`` is read more than once, so it should be
    materialized or checkpointed. Pass a previous ``fits_broadcast`` result as ``small`` to skip the size check.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    bucket_counts = {"left": f"ceil(_hot._rows / {hot_keys.piece_rows})", "right": "1L"}
    left = _salt_and_replicate(df, hot_keys, bucket_counts, "left", salt_expr(df))
    right = _salt_and_replicate(lookup_df, hot_keys, bucket_counts, "right", "0L")
    return left.join(right, [*keys, *_TILE_COLUMNS], how).drop(*_TILE_COLUMNS)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    repartition_by: list[str] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join whose output may be much larger than its input.

    Adaptive query execution only sees input sizes, so it would leave a high-fan-out key in one task. This join
    splits each hot key's cross product into roughly square tiles, each sized for one task. If the right side is
    small, it is broadcast instead and the left is repartitioned on ``repartition_by`` (all columns by default).
    Both sides are read more than once, so they should be materialized or checkpointed.
    """
    spark = left.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if fits_broadcast(right):
        return left.repartition(num_partitions, *(repartition_by or left.columns)).join(
            broadcast(right), keys
        )
    key_counts_df = count_rows_per_key(left, keys, "_left_rows").join(
        count_rows_per_key(right, keys, "_right_rows"), keys
    )
    hot_keys = select_hot_keys(
        checkpoint(
            key_counts_df.withColumns(
                to_column_map(_rows="double(_left_rows) * _right_rows")
            )
        )
    )
    if not hot_keys:
        return left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys), keys
        )
    num_partitions = max(num_partitions, hot_keys.tasks)
    num_tiles = f"ceil(_hot._rows / {hot_keys.task_rows})"
    left_buckets = f"least({num_tiles}, ceil(sqrt({num_tiles} * (_hot._left_rows / _hot._right_rows))))"
    bucket_counts = {
        "left": left_buckets,
        "right": f"ceil({num_tiles} / {left_buckets})",
    }
    left = _salt_and_replicate(
        left, hot_keys, bucket_counts, "left", salt_expr(left, left.columns)
    ).repartition(num_partitions, *keys, *_TILE_COLUMNS)
    right = _salt_and_replicate(
        right, hot_keys, bucket_counts, "right", salt_expr(right, right.columns)
    ).repartition(num_partitions, *keys, *_TILE_COLUMNS)
    return left.join(right.hint("merge"), [*keys, *_TILE_COLUMNS]).drop(*_TILE_COLUMNS)


def _salt_and_replicate(
    df: DataFrame,
    hot_keys: HotKeys,
    bucket_counts: dict[str, str],
    side: str,
    row_salt: str,
) -> DataFrame:
    """Assign each row to one salt bucket on its own ``side`` and replicate it across the other side's buckets.

    ``bucket_counts`` maps each side to a SQL expression for its number of buckets.
    """
    other_side = "right" if side == "left" else "left"
    return hot_keys.mark(df).selectExpr(
        *df.columns,
        f"coalesce(pmod({row_salt}, {bucket_counts[side]}), 0) AS _{side}_tile",
        f"explode(sequence(0L, coalesce({bucket_counts[other_side]}, 1) - 1)) AS _{other_side}_tile",
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_expr(f"{value_expr}.{f.name}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_expr = _byte_size_expr("element", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (total, element) -> total + {element_size_expr}), 8)"
    return "8"
