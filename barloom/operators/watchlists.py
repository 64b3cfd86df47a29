"""Portfolio risk and return correlations for requested ticker lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.numbers import to_fixed_point
from barloom.operators.bar_metrics import with_daily_return
from barloom.operators.cleaning import clean_quotes
from barloom.operators.extraction import join_quotes_in_range, with_date_ranges
from barloom.operators.requests import explode_requested_symbols, parse_symbol_lists
from barloom.operators.risk import with_risk_metrics
from barloom.scaling.components import connected_components
from barloom.scaling.joins import fan_out_join, lookup_join
from barloom.scaling.scratch import checkpoint, stage
from barloom.scaling.series import IS_LAST, LENGTH, Series

MIN_COMMON_DAYS = 20

# A task holds the daily returns of about two blocks of tickers in memory at a time.
_BLOCK_TICKERS = 512

# Target workload per task, measured in ticker pairs or in daily returns across its tiles.
_PAIRS_PER_TASK = 500_000
_RETURNS_PER_TASK = 5_000_000


def compute_portfolio_risk(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Compute return and risk for an equal-weighted portfolio of each request's tickers over its period."""

    def compute_daily_returns(quotes: DataFrame) -> DataFrame:
        return (
            with_daily_return(clean_quotes(quotes))
            .groupBy("symbol", "trade_date")
            .agg(
                *to_agg_columns(units=to_fixed_point("max_by(daily_return, quote_id)"))
            )
            .withColumns(
                to_column_map(
                    quoted_before="lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date)"
                )
            )
        )

    # Count each ticker on its first quoted day in the date range to avoid a distinct count.
    portfolio_returns = (
        join_quotes_in_range(
            with_date_ranges(explode_requested_symbols(requests), history),
            history,
            compute_daily_returns,
        )
        .groupBy("request_id", "trade_date")
        .agg(
            *to_agg_columns(
                daily_return="avg(units) / 1e4",
                joined="count_if((quoted_before >= first_date) IS NOT TRUE)",
            )
        )
    )
    series = Series.bounded(portfolio_returns, ["request_id"], ["trade_date"])
    return (
        with_risk_metrics(series.with_totals(tickers="sum(joined)"), rounded=False)
        .rows.filter(IS_LAST)
        .selectExpr(
            "request_id",
            "tickers",
            f"{LENGTH} AS days",
            "cumulative_return - 1 AS total_return",
            "max_drawdown",
            "sharpe_ratio",
            "value_at_risk_5",
        )
    )


def compute_pair_correlations(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute the correlation of daily returns for each pair of tickers that were requested together.

    Pairs are grouped into tiles by ticker list, so the cost scales with the requests instead of quadratically with
    all tickers. A ticker's history is shuffled once to each tile that needs it, regardless of its number of pairs
    there, and only one row per pair is returned.
    """
    points_expr = "collect_list(struct(unix_date(trade_day) AS day, daily_return))"
    points_by_ticker = candles.groupBy("ticker").agg(
        *to_agg_columns(points=points_expr, days="count(*)")
    )
    # Two primitive arrays take 12 bytes per day in a shuffled row, versus 32 for an array of structs.
    return_arrays = points_by_ticker.selectExpr(
        "ticker", "days", "points.day AS trade_days", "points.daily_return AS returns"
    )
    histories = stage(return_arrays.filter(f"days >= {MIN_COMMON_DAYS}"))
    ticker_blocks = checkpoint(
        _assign_ticker_blocks(requests, histories.select("ticker", "days"))
    )
    task_fraction_expr = (
        f"list_size / {2 * _PAIRS_PER_TASK} + days * blocks / {_RETURNS_PER_TASK}"
    )
    size_estimates = ticker_blocks.selectExpr(
        f"ceil(count(*) / {_BLOCK_TICKERS})", f"ceil(sum({task_fraction_expr}))"
    ).first()
    num_shared_tiles, num_partitions = (
        max(count or 0, candles.sparkSession.sparkContext.defaultParallelism)
        for count in size_estimates
    )
    pairs = stage(_build_requested_pairs(ticker_blocks, num_shared_tiles))
    tile_tickers = pairs.selectExpr(
        "tile AS needed_in", "explode(array(shorter, longer)) AS ticker"
    ).distinct()
    schema = "shorter string, longer string, requests bigint, common_days bigint, correlation double"
    return (
        pairs.repartition(num_partitions, "tile")
        .groupBy("tile")
        .cogroup(
            tile_tickers.join(histories, "ticker")
            .repartition(num_partitions, "needed_in")
            .groupBy("needed_in")
        )
        .applyInArrow(_make_tile_correlator(), schema)
        .filter(f"common_days >= {MIN_COMMON_DAYS} AND NOT isnan(correlation)")
        .withColumns(
            to_column_map(
                ticker_a="least(shorter, longer)", ticker_b="greatest(shorter, longer)"
            )
        )
        .select("ticker_a", "ticker_b", "requests", "common_days", "correlation")
    )


def find_correlated_groups(correlations: DataFrame, threshold: float) -> DataFrame:
    """Group tickers into connected components, using correlations of at least ``threshold`` as edges."""
    edge_condition = f"correlation >= {float(threshold)}D"
    pairs = stage(
        correlations.selectExpr(
            "ticker_a AS a", "ticker_b AS b", f"{edge_condition} AS linked"
        )
    )
    members = checkpoint(
        pairs.selectExpr("explode(array(a, b)) AS node", "linked")
        .groupBy("node")
        .agg(*to_agg_columns(links="count_if(linked)"))
        .join(connected_components(pairs.filter("linked")), "node", "left")
        .selectExpr("node AS ticker", "coalesce(component, node) AS component", "links")
    )
    groups = members.groupBy("component").agg(
        *to_agg_columns(group_ticker="min(ticker)", group_size="count(*)")
    )
    return lookup_join(members, checkpoint(groups), ["component"]).select(
        "ticker", "group_ticker", "group_size", "links"
    )


def _make_tile_correlator() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile Arrow UDF. Nested functions are pickled by value, so executors do not need this package."""

    def normalize_rows(returns: np.ndarray, common_mask: np.ndarray) -> np.ndarray:
        """Mean-center each row over its common days and scale it to unit norm. Constant rows become NaN."""
        row_min = returns.min(axis=1, keepdims=True, where=common_mask, initial=np.inf)
        scaled = np.where(common_mask, returns - row_min, 0)
        scaled /= scaled.max(axis=1, keepdims=True)
        deviations = np.where(
            common_mask,
            scaled
            - scaled.sum(axis=1, keepdims=True)
            / common_mask.sum(axis=1, keepdims=True),
            0,
        )
        return deviations / np.linalg.norm(deviations, axis=1, keepdims=True)

    def correlate_tile(pairs: pa.Table, histories: pa.Table) -> pa.Table:
        days, returns = (
            pc.list_flatten(histories[name]).to_numpy()
            for name in ("trade_days", "returns")
        )
        unique_days, column_indices = np.unique(days, return_inverse=True)
        returns_matrix = np.full((len(histories), len(unique_days)), np.nan)
        returns_matrix[
            np.repeat(np.arange(len(histories)), histories["days"].to_numpy()),
            column_indices,
        ] = returns
        shorter_indices, longer_indices = (
            pc.index_in(pairs[side], histories["ticker"]).to_numpy()
            for side in ("shorter", "longer")
        )
        common_days = np.zeros(len(pairs), np.int64)
        correlations = np.zeros(len(pairs))
        for ticker_index in np.unique(shorter_indices):
            pair_indices = np.flatnonzero(shorter_indices == ticker_index)
            day_indices = np.flatnonzero(~np.isnan(returns_matrix[ticker_index]))
            other_returns = returns_matrix[
                np.ix_(longer_indices[pair_indices], day_indices)
            ]
            ticker_returns = np.broadcast_to(
                returns_matrix[ticker_index, day_indices], other_returns.shape
            )
            common_mask = ~np.isnan(other_returns)
            common_days[pair_indices] = common_mask.sum(axis=1)
            with np.errstate(invalid="ignore"):
                correlations[pair_indices] = (
                    (
                        normalize_rows(ticker_returns, common_mask)
                        * normalize_rows(other_returns, common_mask)
                    )
                    .sum(axis=1)
                    .clip(-1, 1)
                )
        pair_columns = {name: pairs[name] for name in ("shorter", "longer", "requests")}
        return pa.table(
            {**pair_columns, "common_days": common_days, "correlation": correlations}
        )

    return correlate_tile


def _assign_ticker_blocks(
    requests: DataFrame, eligible_tickers: DataFrame
) -> DataFrame:
    """Return one row per distinct list and ticker with enough history, hashed to one of the list's ``blocks``."""
    ticker_lists = (
        parse_symbol_lists(requests)
        .selectExpr("request_id", "sort_array(symbols) AS symbols")
        .groupBy("symbols")
        .agg(*to_agg_columns(list_id="min(request_id)", requests="count(*)"))
        .withColumns(
            to_column_map(
                list_size="size(symbols)",
                blocks=f"ceil(size(symbols) / {_BLOCK_TICKERS})",
            )
        )
        .filter("list_size > 1")
    )
    list_members = ticker_lists.selectExpr(
        "* EXCEPT (symbols)", "explode(symbols) AS ticker"
    )
    return lookup_join(list_members, eligible_tickers, ["ticker"], "inner").withColumns(
        to_column_map(block="pmod(xxhash64(ticker), blocks)")
    )


def _build_requested_pairs(listed: DataFrame, num_shared_tiles: int) -> DataFrame:
    """Build the pairs to correlate, ``shorter`` history first, with their ``requests`` count and ``tile``.

    A single-block list is hashed to one shared tile. A longer list gets one tile per pair of blocks, which spreads
    it over many tasks. A pair that appears in several lists is deduplicated and assigned to the first list's tile.
    """
    tile_expr = f"IF(blocks = 1, pmod(xxhash64(list_id), {num_shared_tiles}), xxhash64(list_id, block, other_block))"
    return (
        fan_out_join(
            listed.selectExpr(
                "list_id", "requests", "blocks", "ticker AS shorter", "days", "block"
            ),
            listed.selectExpr(
                "list_id",
                "ticker AS longer",
                "days AS other_days",
                "block AS other_block",
            ),
            ["list_id"],
        )
        .filter("days < other_days OR (days = other_days AND shorter < longer)")
        .groupBy("shorter", "longer")
        .agg(
            *to_agg_columns(
                requests="sum(requests)", tile=f"min_by({tile_expr}, list_id)"
            )
        )
    )
