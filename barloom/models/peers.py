"""Find the tickers whose recent returns are most correlated, without comparing all pairs.

Centred and scaled to unit length, a return series is a vector whose dot product with another is their
correlation. Sorting the vectors by their random-hyperplane LSH signatures puts correlated ones close
together (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Spark sorts the tickers
by several such signatures and splits each ordering into equal-sized blocks, and a ticker's top peers are chosen
from all blocks that contain it. Blocks stay small even when thousands of series are identical, and every reported
correlation is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pandas_udf, posexplode

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.numbers import is_finite
from barloom.scaling.numbering import number_rows, top_per_key
from barloom.scaling.scratch import checkpoint

WINDOW_DAYS = 30
MIN_DAYS = 25

_BLOCK_TICKERS = 512
_SIGNATURE_BITS = 32


def find_nearest_peers(candles: DataFrame, num_peers: int) -> DataFrame:
    """Return the ``num_peers`` most correlated peers of each ticker that traded on most of the latest days."""
    # The market's latest days are a subset of the per-ticker latest days.
    recent_candles = top_per_key(
        candles, ["ticker"], "trade_day DESC", WINDOW_DAYS, "age"
    )
    returns = checkpoint(
        recent_candles.selectExpr(
            "ticker", "unix_date(trade_day) AS day", "daily_return"
        )
    )
    days = [
        day
        for (day,) in returns.select("day")
        .distinct()
        .orderBy(desc("day"))
        .limit(WINDOW_DAYS)
        .collect()
    ]
    pivot_exprs = ", ".join(f"sum(IF(day = {day}, daily_return, 0D))" for day in days)
    series = (
        returns.where(col("day").isin(days))
        .groupBy("ticker")
        .agg(
            *to_agg_columns(
                days="count(*)", series=f"CAST(array({pivot_exprs}) AS array<double>)"
            )
        )
        .where(f"days >= {MIN_DAYS}")
    )
    return find_most_correlated(series, num_peers)


def find_most_correlated(series: DataFrame, num_peers: int) -> DataFrame:
    """Return each ``ticker``'s top peers by its ``series``, a fixed-length array. Constant series are excluded."""
    vectors = checkpoint(_unit_vectors(series))
    num_tickers = max(vectors.count(), 1)
    # Blocks are at least half full, so every member has enough candidate peers.
    num_blocks = math.ceil(num_tickers / max(_BLOCK_TICKERS, 2 * (num_peers + 1)))
    # Enough for 99% of the tickers to come within 0.1 of their best peers even in pure noise, the worst case.
    num_orderings = 1 + math.ceil(math.log2(num_blocks))

    signatures = vectors.select(
        "*",
        posexplode(_lsh_signatures("vector", num_orderings)).alias(
            "order_no", "signature"
        ),
    )
    ordered, _ = number_rows(
        signatures.orderBy("order_no", "signature", "ticker"), "position", start=0
    )
    block_members = ordered.selectExpr(
        f"position * {num_blocks} DIV {num_tickers} AS block", "ticker", "vector"
    )
    candidates = _top_peers_per_block(block_members, num_peers)
    unique_pairs = (
        candidates.repartition("ticker")
        .groupBy("ticker", "peer")
        .agg(F.max("correlation").alias("correlation"))
    )
    ranked = top_per_key(
        unique_pairs, ["ticker"], "correlation DESC, peer", num_peers, "place"
    )
    return ranked.select("ticker", "place", "peer", "correlation")


def _unit_vectors(series: DataFrame) -> DataFrame:
    return (
        series.where("array_min(series) < array_max(series)")
        .withColumns(
            to_column_map(
                mean="aggregate(series, 0D, (total, x) -> total + x) / size(series)"
            )
        )
        .withColumns(
            to_column_map(
                norm="aggregate(series, 0D, (norm, x) -> hypot(norm, x - mean))"
            )
        )
        .where(is_finite("norm"))
        .selectExpr(
            "ticker",
            "transform(series, x -> (x - mean) / norm) AS vector",
            "mean",
            "norm",
        )
    )


def _lsh_signatures(vector_column: str, num_orderings: int) -> Column:
    """Compute one LSH signature per ordering: an integer with one sign bit per random hyperplane."""

    # Nested functions are pickled by value, so this package need not be installed on the executors.
    @pandas_udf("array<bigint>")
    def compute_signatures(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors)
        hyperplanes = np.random.default_rng(seed=0).normal(
            size=(matrix.shape[1], num_orderings, _SIGNATURE_BITS)
        )
        sign_bits = np.tensordot(matrix, hyperplanes, axes=1) > 0
        return pd.Series(list(sign_bits @ (1 << np.arange(_SIGNATURE_BITS))))

    return compute_signatures(vector_column)


def _top_peers_per_block(block_members: DataFrame, num_peers: int) -> DataFrame:
    """Return each ticker's top peers within its ``block``, using one matrix product per block."""

    def select_top_peers(block: pd.DataFrame) -> pd.DataFrame:
        tickers = block["ticker"].to_numpy()
        matrix = np.stack(block["vector"])
        correlations = matrix @ matrix.T
        np.fill_diagonal(correlations, -np.inf)
        k = min(num_peers, len(block) - 1)
        top_indices = np.argpartition(-correlations, k, axis=1)[:, :k]
        return pd.DataFrame(
            {
                "ticker": tickers.repeat(k),
                "peer": tickers[top_indices].ravel(),
                "correlation": np.take_along_axis(
                    correlations, top_indices, axis=1
                ).ravel(),
            }
        )

    return block_members.groupBy("block").applyInPandas(
        select_top_peers, "ticker string, peer string, correlation double"
    )
