"""Infer each ticker's sector from the similarity of its returns to sector returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, desc, lit, when

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.numbers import clamp, finite, to_fixed_point
from barloom.functions.text import is_known_label
from barloom.models.fitted import FitResult
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint

MIN_DAYS = 30


def infer_sectors(candles: DataFrame, tile_size: int = 512) -> FitResult:
    """Assign each ticker the sector whose market-adjusted daily returns are most similar to its own.

    Scoring is leave-one-out: a ticker is always excluded from the sector it is compared with. Returns are
    fixed-point integers, so subtracting them from a total is exact and every prediction is out of sample. Each task
    compares about ``tile_size`` tickers with at most about as many sectors, which bounds memory without affecting
    the result.
    """
    returns = checkpoint(_market_adjusted_returns(candles))
    labels = checkpoint(returns.select("ticker", "known_sector").distinct())
    counts = (
        labels.selectExpr(
            "count(*) AS ticker", "count(DISTINCT known_sector) AS sector"
        )
        .first()
        .asDict()
    )
    per_tile = _best_sector_per_tile(
        returns, {key: max(-(-count // tile_size), 1) for key, count in counts.items()}
    )
    best_sectors = per_tile.groupBy("ticker").agg(
        *to_agg_columns(closest="max(struct(evidence, sector)).sector")
    )
    tickers = checkpoint(labels.join(best_sectors, "ticker", "left"))
    prediction = coalesce("closest", _leave_one_out_mode(tickers))
    predictions = tickers.select(
        "ticker", "known_sector", prediction.alias("predicted_sector")
    )
    metrics = to_agg_columns(
        held_out_tickers="count(known_sector)",
        accuracy="avg(int(known_sector = predicted_sector))",
    )
    return FitResult(predictions, predictions.agg(*metrics).first().asDict())


def _best_sector_per_tile(returns: DataFrame, num_blocks: dict[str, int]) -> DataFrame:
    """Return each ticker's top-scoring sector per sector block. Each series is shuffled once per block, not per pair."""

    def score_tile(tickers: pd.DataFrame, sectors: pd.DataFrame) -> pd.DataFrame:
        if tickers.empty or sectors.empty:
            return pd.DataFrame()
        sector_pivot = sectors.pivot(
            index="sector", columns="day", values=["total", "members"]
        ).sort_index(ascending=False)
        totals, member_counts = (
            sector_pivot[name].fillna(0).to_numpy(float)
            for name in ("total", "members")
        )
        ticker_pivot = tickers.pivot(
            index="ticker", columns="day", values="move"
        ).reindex(columns=sector_pivot["total"].columns)
        ticker_returns = ticker_pivot.fillna(0).to_numpy(float)
        traded_mask = ticker_pivot.notna().to_numpy(float)
        scaled_totals = totals / np.sqrt(np.maximum(member_counts, 1))
        products = ticker_returns @ scaled_totals.T
        squares = traded_mask @ np.square(scaled_totals).T

        sector_idx = sector_pivot.index.get_indexer(
            tickers.groupby("ticker")["known_sector"]
            .first()
            .reindex(ticker_pivot.index)
        )
        ticker_idx = np.flatnonzero(sector_idx >= 0)
        sector_idx = sector_idx[sector_idx >= 0]
        scaled_peer_totals = (
            traded_mask[ticker_idx]
            * (totals[sector_idx] - ticker_returns[ticker_idx])
            / np.sqrt(np.maximum(member_counts[sector_idx] - 1, 1))
        )
        products[ticker_idx, sector_idx], squares[ticker_idx, sector_idx] = (
            ticker_returns[ticker_idx] * scaled_peer_totals
        ).sum(axis=1), np.square(scaled_peer_totals).sum(axis=1)

        # Divide the dot product by its standard error, so matches with few overlapping days carry less weight.
        scores = np.divide(
            products,
            np.sqrt(squares),
            out=np.full_like(products, -np.inf),
            where=squares > 0,
        ).round(3)
        matches = {
            "ticker": ticker_pivot.index,
            "sector": sector_pivot.index[scores.argmax(axis=1)],
            "evidence": scores.max(axis=1),
        }
        return pd.DataFrame(matches)[np.isfinite(matches["evidence"])]

    def group_by_tile(df: DataFrame, key: str, other_key: str) -> GroupedData:
        tile_keys = ["ticker_block", "sector_block"]
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64({key}), {num_blocks[key]}) AS {key}_block",
            f"explode(sequence(0L, {num_blocks[other_key] - 1})) AS {other_key}_block",
        )
        return replicated.repartition(
            min(num_blocks[key] * num_blocks[other_key], 100_000), *tile_keys
        ).groupBy(*tile_keys)

    daily_returns = returns.selectExpr(
        "ticker", "known_sector", "unix_date(trade_day) AS day", "move"
    )
    labelled = daily_returns.where("known_sector IS NOT NULL").withColumnRenamed(
        "known_sector", "sector"
    )
    sector_totals = checkpoint(
        labelled.groupBy("sector", "day").agg(
            *to_agg_columns(total="sum(move)", members="count(*)")
        )
    )
    tiles = group_by_tile(daily_returns, "ticker", "sector").cogroup(
        group_by_tile(sector_totals, "sector", "ticker")
    )
    return tiles.applyInPandas(
        score_tile, "ticker string, sector string, evidence double"
    )


def _market_adjusted_returns(candles: DataFrame) -> DataFrame:
    """Standardise daily returns per ticker and subtract the daily market mean. Labels do not affect the returns."""
    ticker_aggs = {
        "days": "count(*)",
        "label": "max_by(sector, trade_day)",
        "mean": "avg(daily_return)",
        "spread": "stddev_pop(daily_return)",
    }
    z_score = clamp(
        finite("try_divide(daily_return - mean, spread)", otherwise="0D"), -3, 3
    )
    standardised = checkpoint(
        candles.selectExpr(
            "*",
            *(
                f"{expr} OVER (PARTITION BY ticker) AS {name}"
                for name, expr in ticker_aggs.items()
            ),
        )
        .where(f"days >= {MIN_DAYS}")
        .selectExpr(
            "ticker",
            "trade_day",
            f"IF({is_known_label('label')}, label, NULL) AS known_sector",
            f"{to_fixed_point(z_score)} AS move",
        )
    )
    market_means = checkpoint(
        standardised.groupBy("trade_day").agg(*to_agg_columns(market="rint(avg(move))"))
    )
    return (
        lookup_join(standardised, market_means, ["trade_day"])
        .withColumns(to_column_map(move="move - market"))
        .drop("market")
    )


def _leave_one_out_mode(tickers: DataFrame) -> Column:
    """Return the most common sector among all other tickers.

    This is the fallback for a ticker that shares no trading day with a labelled ticker.
    """
    sector_sizes = (
        tickers.where("known_sector IS NOT NULL").groupBy("known_sector").count()
    )
    top_sectors = sector_sizes.orderBy(desc("count"), "known_sector").limit(2).collect()
    (first, first_size), (second, second_size) = [*top_sectors, (None, 0), (None, 0)][
        :2
    ]
    first_remains_mode = first_size > 1 and (
        second is None or (1 - first_size, first) < (-second_size, second)
    )
    mode_excluding_self = lit(first if first_remains_mode else second).cast("string")
    return when(col("known_sector") == lit(first), mode_excluding_self).otherwise(
        lit(first)
    )
