"""Correlation cost scales with the watchlists, not quadratically with all tickers. All tickers are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from barloom.operators import watchlists
from barloom.plans import market
from tests.builders import NOON, bar, write_input_tables, with_record_ids
from tests.comparison import assert_matches_definition

TICKERS = ["".join(letters) for letters in product("ABCDEFGH", "ABCDE")]


def write_watchlist_tables(folder, ticker_lists: list[list[str]]) -> str:
    """Write inputs where tickers with the same first letter have correlated returns and each has missing days."""
    rng = np.random.default_rng(0)
    returns = rng.integers(-30, 30, size=(8, 36)).repeat(5, axis=0) + rng.integers(
        -9, 9, size=(40, 36)
    )
    traded_indices = zip(*np.nonzero(rng.random(returns.shape) < 0.8))
    records = [
        bar(TICKERS[i], int(offset), 100.0 + returns[i, offset], 100.0)
        for i, offset in traded_indices
    ]
    requests = [
        (request_id, NOON, ",".join(tickers))
        for request_id, tickers in enumerate(ticker_lists)
    ]
    return write_input_tables(
        folder, raw_bars=with_record_ids(records), load_requests=requests
    )


def test_short_watchlists_across_many_ticker_blocks_use_few_partitions(
    spark, tmp_path, monkeypatch, stored_frames
):
    monkeypatch.setattr(watchlists, "_BLOCK_TICKERS", 4)
    ticker_lists = [TICKERS[start : start + 3] for start in range(0, len(TICKERS), 2)]
    data_dir = write_watchlist_tables(tmp_path, ticker_lists)
    assert_matches_definition(
        market.correlation_groups(spark, data_dir).toArrow(),
        "correlation_groups",
        data_dir,
    )
    (edges,) = [df for df in stored_frames if "linked" in df.columns]
    assert edges.rdd.getNumPartitions() <= len(ticker_lists)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pairs_are_deduplicated_across_long_repeated_and_overlapping_watchlists(
    spark, strained, tmp_path, monkeypatch, broadcasts
):
    monkeypatch.setattr(watchlists, "_BLOCK_TICKERS", 8)
    ticker_lists = [
        TICKERS[:2],
        TICKERS[:30],
        TICKERS[:30],
        TICKERS[10:],
        [*TICKERS[8:13], "NONE"],
        TICKERS[:1],
        [],
    ]
    data_dir = write_watchlist_tables(tmp_path, ticker_lists)
    result = market.watchlist_correlations(
        spark if broadcasts else strained(160), data_dir
    ).toArrow()
    assert result.num_rows > 400
    assert_matches_definition(result, "watchlist_correlations", data_dir)


def test_watchlist_shuffles_each_history_once_as_primitive_arrays(
    spark, tmp_path, stored_frames
):
    market.watchlist_correlations(spark, write_watchlist_tables(tmp_path, [TICKERS]))
    (pairs,) = [df for df in stored_frames if "tile" in df.columns]
    assert pairs.selectExpr(
        "tile", "explode(array(shorter, longer))"
    ).distinct().count() == len(TICKERS)
    array_types = [
        dtype
        for df in stored_frames
        for _, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    assert array_types == ["array<int>", "array<double>"]
