"""Test the feed, market, warehouse and scheduler reports against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from barloom.errors import MissingTableError
from barloom.plans import dashboard, feed, market, scheduler, star
from tests.builders import (
    NOON,
    bar,
    write_input_tables,
    day,
    with_record_ids,
    collect_sorted,
)


def make_quote(
    quote_id: int,
    symbol: str,
    offset: int,
    close: float = 10.0,
    dividend: float | None = None,
) -> tuple:
    return quote_id, symbol, day(offset), close, close, close, close, 1, dividend


def minutes_after_noon(minutes: int):
    return NOON + timedelta(minutes=minutes)


def test_reject_summary_lists_all_rules_and_counts_first_violation_only(
    spark, tmp_path
):
    records = with_record_ids([bar(), bar("A.B", volume=-1), bar(volume=-1), bar(None)])
    summary = feed.clean_reject_summary(
        spark, write_input_tables(tmp_path, raw_bars=records)
    )
    assert summary.count() == 7
    assert collect_sorted(summary.filter("records > 0")) == [
        ("bad_ticker", 2, 0.5, 2),
        ("bad_volume", 1, 0.25, 3),
    ]


def test_lateness_counts_records_exceeding_each_day_threshold(spark, tmp_path):
    arrival_offset = (NOON.date() - day(0)).days
    records = with_record_ids(
        [
            *(bar(offset=arrival_offset - delay) for delay in (0, 1, 7, 8, 34)),
            bar(volume=-1),
        ]
    )
    lateness = feed.feed_lateness(spark, write_input_tables(tmp_path, raw_bars=records))
    assert collect_sorted(lateness) == [(date(2024, 6, 1), 5, 3, 2, 1, 10.0, 34)]


def test_charts_are_served_from_latest_refresh(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingTableError):
        dashboard.ticker_charts(spark, output_dir, "a")
    for symbols, close in [("AB", 10.0), ("A", 12.0)]:
        history = [
            make_quote(10 * i + n, symbol, n, close)
            for i, symbol in enumerate(symbols)
            for n in range(7)
        ]
        dashboard.dashboard_refresh(
            spark,
            write_input_tables(tmp_path / symbols, vendor_history=history),
            output_dir,
        )
    chart_rows = dashboard.ticker_charts(spark, output_dir, " a", "5d").collect()
    assert [(row.trade_date, row.close_price) for row in chart_rows] == [
        (day(n), 12.0) for n in range(2, 7)
    ]
    assert dashboard.ticker_charts(spark, output_dir, "B").isEmpty()


def test_dividends_are_reinvested_at_close_of_latest_valid_quote(spark, tmp_path):
    dividend_quote = make_quote(3, "A", 1, 8.0, 2.0)
    history = [
        make_quote(1, "A", 0),
        make_quote(2, "A", 1, 9.0, 9.0),
        dividend_quote,
        dividend_quote,
        make_quote(4, "A", 1, math.nan, 9.0),
    ]
    history += [make_quote(5, "A", 2, 12.0, -1.0), make_quote(6, "A", 3, 4.0, 4.0)]
    series = market.total_return_series(
        spark, write_input_tables(tmp_path, vendor_history=history)
    )
    assert collect_sorted(series, "trade_date", "shares", "holding_value") == [
        (day(0), 1.0, 10.0),
        (day(1), 1.25, 10.0),
        (day(2), 1.25, 15.0),
        (day(3), 2.5, 10.0),
    ]


@pytest.mark.parametrize(
    "first_day",
    [date(1969, 6, 1), date(1969, 12, 31), date(1970, 1, 1), date(2023, 3, 1)],
)
def test_new_highs_and_lows_use_365_day_lookback(spark, tmp_path, first_day):
    def make_history(ticker: str, last_offset: int) -> list[dict]:
        start = (first_day - day(0)).days
        ranges = {0: 5.0, 100: 1.0, last_offset: 2.0}
        return [
            bar(ticker, start + n, high_price=10 + delta, low_price=10 - delta)
            for n, delta in ranges.items()
        ]

    records = with_record_ids(make_history("IN", 365) + make_history("OUT", 366))
    breadth = market.market_breadth(
        spark, write_input_tables(tmp_path, raw_bars=records)
    )
    assert [
        row[1:] for row in collect_sorted(breadth, "trade_day", "new_highs", "new_lows")
    ] == [(0, 0)] * 3 + [(1, 1)]


def test_stale_ticker_gets_shortest_sufficient_backfill_period(spark, tmp_path):
    last_offsets = {"FRESH": 0, "ONE": 1, "FIVE": 5, "SIX": 6}
    symbol_days = [
        (symbol, offset)
        for symbol, last_offset in last_offsets.items()
        for offset in range(last_offset + 1)
    ]
    symbol_days += [("LOST", offset) for offset in (1, *range(2000, 2005))]
    symbols = [*last_offsets, "LOST"]
    data_dir = write_input_tables(
        tmp_path,
        vendor_history=[
            make_quote(n, *symbol_day) for n, symbol_day in enumerate(symbol_days)
        ],
        dim_ticker=[
            {"ticker_key": key, "ticker_symbol": symbol}
            for key, symbol in enumerate(symbols)
        ],
        dim_date=[(20240101, day(0))],
        fact_stock_prices=[
            (key, key, 20240101, 1, *[Decimal(10)] * 4, 1, NOON)
            for key in range(len(symbols))
        ],
    )
    assert collect_sorted(
        star.stale_tickers(spark, data_dir), "symbol", "missing_days", "period_code"
    ) == [
        ("FIVE", 5, "5d"),
        ("LOST", 6, None),
        ("ONE", 1, "1d"),
        ("SIX", 6, "1mo"),
    ]


def test_outage_ends_at_next_successful_call_of_same_step(spark, tmp_path):
    statuses = [500, 201, None, 503, 500, 200, 500, 500]
    calls = [
        (100 - n, n, "load", minutes_after_noon(n), 1, status)
        for n, status in enumerate(statuses)
    ]
    calls += [calls[0], (1, 3, "refresh", minutes_after_noon(3), 1, 200)]
    assert collect_sorted(
        scheduler.service_outages(
            spark, write_input_tables(tmp_path, scheduler_calls=calls)
        )
    ) == [
        ("load", 94, minutes_after_noon(6), None, 2),
        ("load", 98, minutes_after_noon(2), minutes_after_noon(5), 3),
    ]


def test_service_health_is_based_on_median_latency(spark, tmp_path):
    durations_by_day = {0: [1000, 2000, 9000], 1: [2000, 2002], 2: [5001], 3: [None]}
    timings = [
        (NOON + timedelta(days=offset), ms)
        for offset, durations in durations_by_day.items()
        for ms in durations
    ]
    calls = [
        (n, n, "load", started_at, ms, 200 if ms else None)
        for n, (started_at, ms) in enumerate(timings)
    ]
    latency = scheduler.service_latency(
        spark, write_input_tables(tmp_path, scheduler_calls=calls * 2)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            latency, "call_day", "failed_calls", "slow_calls", "median_ms", "health"
        )
    ] == [
        (0, 1, 2000.0, "healthy"),
        (0, 1, 2001.0, "degraded"),
        (0, 1, 5001.0, "unhealthy"),
        (1, 0, None, "unhealthy"),
    ]


def test_pair_correlation_uses_only_overlapping_trading_days(spark, tmp_path):
    rng = np.random.default_rng(0)
    returns = rng.integers(-50, 50, size=(2, 400)).astype(float)
    traded_mask = rng.random((2, 400)) < 0.7
    pre_epoch_offset = (date(1969, 7, 1) - day(0)).days
    records = [
        bar("AB"[i], pre_epoch_offset + int(n), 100 + returns[i, n], 100.0)
        for i, n in zip(*np.nonzero(traded_mask))
    ]
    requests = [(1, NOON, "b, A,a"), (2, NOON, "A,B,NONE"), (3, NOON, "A")]
    data_dir = write_input_tables(
        tmp_path, raw_bars=with_record_ids(records), load_requests=requests
    )
    overlap_mask = traded_mask.all(axis=0)
    expected = pytest.approx(np.corrcoef(returns[:, overlap_mask])[0, 1], abs=1e-12)
    assert collect_sorted(market.watchlist_correlations(spark, data_dir)) == [
        ("A", "B", 2, overlap_mask.sum(), expected)
    ]
