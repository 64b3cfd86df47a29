"""Test jobs on small synthetic market datasets against hand-calculated results."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from typing import NamedTuple

import pytest

from barloom.catalog import get_full_table_jobs
from tests.builders import (
    NOON,
    bar,
    bars,
    write_input_tables,
    day,
    with_record_ids,
    collect_sorted,
)


class Example(NamedTuple):
    tables: dict[str, list]
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_timestamp(offset: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, tzinfo=timezone.utc) + timedelta(days=offset)


def make_feed_tables(*records: dict) -> dict[str, list]:
    return {"raw_bars": with_record_ids(records)}


def make_bars_from_returns(
    ticker: str, returns_pct: list[float], **fields
) -> list[dict]:
    """Build daily bars that open at 100 and have the given percentage returns."""
    return bars(
        ticker,
        [100 + return_pct for return_pct in returns_pct],
        opening=100.0,
        **fields,
    )


def make_intraday_bar(
    time_of_day: str, close: float, open_price: float | None = None, **fields
) -> dict:
    return bar(
        "A",
        0,
        close,
        open_price or close,
        bar_date=f"2024-01-01T{time_of_day}:00",
        **fields,
    )


def make_quote(
    quote_id: int,
    symbol: str,
    offset: int,
    close: float = 10.0,
    volume: int = 100,
    paid=None,
) -> tuple:
    return (
        quote_id,
        symbol,
        day(offset),
        10.0,
        max(10.0, close),
        min(10.0, close),
        close,
        volume,
        paid,
    )


def make_fact(
    fact_id: int, ticker_key: int, offset: int, close: int = 10, volume: int = 100
) -> tuple:
    prices = map(Decimal, (10, max(10, close), min(10, close), close))
    return fact_id, ticker_key, int(f"{day(offset):%Y%m%d}"), 1, *prices, volume, NOON


def version(
    key: int,
    symbol: str,
    start: int = 0,
    end: int | None = None,
    sector: str | None = "S",
) -> tuple:
    return (
        key,
        symbol,
        None,
        sector,
        None,
        None,
        day(start),
        None if end is None else day(end),
        end is None,
        1,
        NOON,
    )


def make_date_rows(*offsets: int) -> list[tuple]:
    return [(int(f"{day(offset):%Y%m%d}"), day(offset)) for offset in offsets]


def make_payload_record(ticker: str, offset: int, close: int) -> dict:
    prices = {"Open": 10, "High": 30, "Low": 1, "Close": close}
    return {
        "Ticker": ticker,
        "Date": day(offset).isoformat(),
        **prices,
        "Volume": 5,
        "sector": "S",
    }


EXAMPLES = {
    "daily_candles": Example(
        make_feed_tables(
            make_intraday_bar("16:00", 15.0, 14.0, volume=7),
            make_intraday_bar("10:00", 99.0, 1.0, volume=1000),
            make_intraday_bar("10:00", 20.0, 12.0, volume=3, sector="Fuels"),
            make_intraday_bar("17:00", 50.0, volume=-1),
            bar("a", 1, 9.0, sector="Tools"),
        ),
        "trade_day open_price high_price low_price close_price volume bars daily_return sector",
        [
            (day(0), 12, 20, 12, 15, 10, 2, 25, None),
            (day(1), 10, 10, 9, 9, 100, 1, -10, "Tools"),
        ],
    ),
    # 28 January 2024 is a Sunday.
    "weekly_monthly_candles": Example(
        make_feed_tables(
            bar("A", 27, 11.0), bar("A", 30, 8.0, 12.0), bar("A", 31, 14.0, 9.0)
        ),
        "grain period_start open_price high_price low_price close_price volume days",
        [
            ("1M", day(0), 10, 12, 8, 8, 200, 2),
            ("1M", day(31), 9, 14, 9, 14, 100, 1),
            ("1W", day(21), 10, 11, 10, 11, 100, 1),
            ("1W", day(28), 12, 14, 8, 14, 200, 2),
        ],
    ),
    "session_activity": Example(
        make_feed_tables(
            bar("A"),
            make_intraday_bar("09:29", 10.0, volume=20),
            make_intraday_bar("09:30", 10.0, volume=60),
            make_intraday_bar("16:59", 30.0, volume=20),
            make_intraday_bar("17:00", 40.0, volume=0),
        ),
        "trading_session bars volume avg_price volume_share",
        [
            ("after_hours", 1, 0, None, 0),
            ("pre_market", 1, 20, 10, 0.2),
            ("regular", 2, 80, 15, 0.8),
        ],
    ),
    "volume_trend": Example(
        make_feed_tables(
            *(
                bar("A", n, 9.0 if n == 7 else 10.0, volume=800 if n == 7 else 100)
                for n in range(8)
            ),
            bar("B"),
        ),
        "record_id volume_ma_7 volume_trend volume_direction",
        [(7, 100, 0, "up"), (8, 200, 300, "down"), (9, None, None, "up")],
        "record_id >= 7",
    ),
    # The short moving average rises above the long one, falls back to equal it, rises again, and only then crosses.
    "ma_crossovers": Example(
        make_feed_tables(*bars("A", [100] * 30 + [121, 79, 121, 58, 142])),
        "record_id direction ma_7 ma_30",
        [(34, "down", 97, 99.3), (35, "up", 103, 100.7)],
    ),
    # Gains and losses over the last 14 bars: 13:0, 13:1, 12:13, 11:89.
    "rsi_episodes": Example(
        make_feed_tables(*bars("A", [*range(100, 114), 112, 100, 24])),
        "episode_no zone start_time bars extreme_rsi is_open",
        [
            (1, "overbought", make_timestamp(13), 2, 100, False),
            (2, "oversold", make_timestamp(16), 1, 11, True),
        ],
    ),
    "drawdown_episodes": Example(
        make_feed_tables(*bars("A", [10, 8, 9, 8, 10, 20, 15]), *bars("UP", [1, 1, 2])),
        "peak_day trough_day recovery_day depth days_under",
        [(day(0), day(1), day(4), -0.2, 3), (day(5), day(6), None, -0.25, 1)],
    ),
    # The VaR threshold is -2 on all three tested days.
    "var_backtest": Example(
        make_feed_tables(
            *make_bars_from_returns("A", [0] * 57 + [-5, -4, -3, -2] + [-2, 1, -9]),
            *make_bars_from_returns("SHORT", [0] * 61),
        ),
        "ticker days_tested breaches breach_rate mean_excess",
        [("A", 3, 1, 1 / 3, 7)],
    ),
    "top_movers": Example(
        make_feed_tables(
            *(bar(ticker, 0, 11.0) for ticker in "KJIHGFEDCB"),
            bar("Z", 0, 12.0),
            bar("FLAT"),
            bar("DOWN", 0, 5.0),
        ),
        "side place ticker daily_return",
        [
            ("gainer", 1, "Z", 20),
            *(
                ("gainer", rank, ticker, 10)
                for rank, ticker in enumerate("BCDEFGHIJ", 2)
            ),
            ("loser", 1, "DOWN", -50),
        ],
    ),
    "sector_index": Example(
        make_feed_tables(
            *make_bars_from_returns("A", [20, -50], sector="S", market_cap=3),
            *make_bars_from_returns("B", [-20], sector="S", market_cap=1),
            *make_bars_from_returns("C", [70], sector="S", market_cap=0),
            *make_bars_from_returns("D", [70], sector="Unknown", market_cap=5),
        ),
        "sector trade_day members sector_return index_level",
        [("S", day(0), 2, 10, 110), ("S", day(1), 1, -50, 55)],
    ),
    "sector_beta": Example(
        make_feed_tables(
            *make_bars_from_returns("A", [1, 3, 5] * 10 + [9], sector="S"),
            *make_bars_from_returns("B", [0, 1, 2] * 10, sector="S"),
        ),
        "ticker days beta alpha correlation",
        [("A", 30, 2, 1, 1), ("B", 30, 0.5, -0.5, 1)],
    ),
    "sector_heatmap": Example(
        make_feed_tables(
            *make_bars_from_returns("A", [-30, 4], sector="S"),
            *make_bars_from_returns("B", [10], sector="S"),
            *make_bars_from_returns("C", [-1]),
            *make_bars_from_returns("D", [1], sector="Unknown"),
        ),
        "sector tickers avg_return heat",
        [("S", 2, 7, 5), (None, 1, -1, -1)],
    ),
    "group_average_returns": Example(
        make_feed_tables(
            *make_bars_from_returns(
                "A", [1, 2], sector="S", industry="Unknown", trailing_pe=12.0
            ),
            *make_bars_from_returns("B", [7], sector="S", industry="", trailing_pe=0.0),
        ),
        "group_kind label bars tickers avg_return avg_trailing_pe",
        [("industry", "", 1, 1, 7, None), ("sector", "S", 3, 2, 3.3333, 12)],
    ),
    # B's returns have mean 2 and standard deviation 1; A's returns have mean 0.
    "stock_screener": Example(
        make_feed_tables(
            *make_bars_from_returns("A", [1, 1, 0, -1, -1], sector="S", market_cap=1),
            *make_bars_from_returns("B", [1, 1, 2, 3, 3], sector="S", market_cap=1),
            *make_bars_from_returns("NEW", [9, 8], sector="S", market_cap=1),
        ),
        "place ticker close_price sharpe_ratio max_drawdown rsi_14",
        [
            (1, "B", 103, round(2 * math.sqrt(252), 4), 0, None),
            (2, "A", 99, 0, -0.0199, None),
        ],
    ),
    "trailing_dividends": Example(
        {
            "vendor_history": [
                make_quote(1, "A", -365, paid=9.0),
                make_quote(2, "A", -364, paid=7.0),
                make_quote(3, "A", -364, paid=0.5),
                make_quote(4, "A", 0, 20.0, paid=1.5),
                make_quote(5, "A", 1, math.nan, paid=3.0),
            ],
            "vendor_profiles": [
                {
                    "snapshot_id": 1,
                    "symbol": "A",
                    "fetched_at": NOON,
                    "dividend_rate": 1.9,
                }
            ],
        },
        "last_date last_close payments paid yield_pct stated_rate",
        [(day(0), 20, 2, 2, 10, 1.9)],
    ),
    # The portfolio's daily returns are 10, 0, -50, 0 and 100 percent.
    "watchlist_risk": Example(
        {
            "load_requests": [(1, NOON, "a,B,A", "1mo", None)],
            "vendor_history": [
                *(
                    make_quote(n, "A", n, close)
                    for n, close in enumerate([13.0, 10.0, 5.0, 10.0, 20.0])
                ),
                make_quote(9, "B", 0, 9.0),
            ],
        },
        "tickers days total_return max_drawdown value_at_risk_5",
        [(2, 5, 0.1, -0.5, -0.4)],
    ),
    "stats_panel": Example(
        {
            "vendor_history": [
                make_quote(1, "A", 0, 8.0, 10),
                make_quote(2, "A", 1, 10.0, 20),
                *[make_quote(3, "A", 2, 12.0, 60)] * 2,
            ]
        },
        "period_code last_close period_return period_high period_low avg_volume volatility data_points",
        [("1d", 12, 20, 12, 10, 60, None, 1), ("5d", 12, 20, 12, 8, 30, 20, 3)],
        "period_code IN ('1d', '5d')",
    ),
    "trend_line": Example(
        make_feed_tables(
            bar("A", 0, 10.0), bar("A", 2, 16.0), bar("A", 4, 16.0), *bars("B", [1, 2])
        ),
        "record_id trend_close slope_per_day",
        [(1, 11, 1.5), (2, 14, 1.5), (3, 17, 1.5), (4, None, None), (5, None, None)],
    ),
    "returns_histogram": Example(
        make_feed_tables(*make_bars_from_returns("A", [-0.1, 0, 0.4, 0.5])),
        "bin_no bin_start bars share",
        [(-1, -0.5, 1, 0.25), (0, 0, 2, 0.5), (1, 0.5, 1, 0.25)],
    ),
    "transform_posted_bodies": Example(
        {
            "transform_posts": [
                (
                    size,
                    NOON,
                    json.dumps(
                        {
                            "raw_data": [
                                make_payload_record("a", 7 - n, 18 - n)
                                for n in range(size)
                            ]
                        }
                    ),
                )
                for size in (7, 8)
            ]
        },
        "post_id daily_return ma_7 price_vs_ma7 sector_avg_return sector_relative_performance max_drawdown",
        [(7, 80, None, None, 50, 30, 0), (8, 80, 15, 20, 45, 35, 0)],
        "record_no = 1",
    ),
    "transform_extract_batches": Example(
        {
            "extract_responses": [
                (
                    1,
                    NOON,
                    json.dumps(
                        {
                            "data": {
                                t: [make_payload_record(t, n, c) for n in range(4)]
                                for t, c in zip("aA", (10, 17))
                            }
                        }
                    ),
                )
            ]
        },
        "record_no batch_id ticker ma_7 price_change_pct sector_avg_return",
        [
            (1, "unknown", "A", 10, None, 35),
            (5, "unknown", "A", 13.5, 70, 35),
            (8, "unknown", "A", 14, 70, 35),
        ],
        "record_no IN (1, 5, 8)",
    ),
    "transform_requested_batches": Example(
        {
            "load_requests": [
                (1, NOON, "A,b,none", "1mo", "same"),
                (2, NOON, "A", "1mo", "same"),
            ],
            "vendor_history": [
                *(make_quote(n, "A", n, 11.0) for n in range(7)),
                make_quote(7, "B", 0, 19.0),
            ],
        },
        "request_id list_position ticker ma_7 sector_avg_return",
        [(1, 1, "A", 11, 20), (1, 2, "B", None, 20), (2, 1, "A", None, 10)],
        "quote_id >= 6",
    ),
    "extract_company_info": Example(
        {
            "vendor_profiles": [
                {
                    "snapshot_id": 9,
                    "symbol": "A",
                    "fetched_at": make_timestamp(0),
                    "sector": "Old",
                    "market_cap": 1,
                },
                {
                    "snapshot_id": 1,
                    "symbol": "A",
                    "fetched_at": make_timestamp(1),
                    "sector": "Tied",
                    "market_cap": 2,
                },
                {
                    "snapshot_id": 2,
                    "symbol": "A",
                    "fetched_at": make_timestamp(1),
                    "sector": "New",
                },
            ]
        },
        "ticker fetched_at sector market_cap",
        [("A", make_timestamp(1), "New", None)],
    ),
    "approx_top_requests": Example(
        {
            "load_requests": [(1, NOON, "a,A,b", "1mo", None)] * 2
            + [(2, NOON, "A", "odd", None)]
        },
        "place ticker period_code requests",
        [(1, "A", "1mo", 2), (2, "B", "1mo", 1)],
    ),
    "clean_counts_by_batch": Example(
        make_feed_tables(
            bar(batch_id="x"),
            bar("A1", batch_id="x", volume=-1),
            bar(batch_id="x", volume=-1),
            bar(volume=None),
        ),
        "batch_id status records_in records_processed records_cleaned missing_field bad_ticker bad_volume",
        [
            ("x", "success", 3, 1, 2, 0, 1, 1),
            (None, "no_valid_records", 1, 0, 1, 1, 0, 0),
        ],
    ),
    "bar_revisions": Example(
        make_feed_tables(
            bar("A", received_at=make_timestamp(5)),
            bar(" a"),
            make_intraday_bar("00:00", 11.0, received_at=make_timestamp(3)),
            bar("A", 1),
        ),
        "bar_time deliveries variants first_close last_close first_received last_received",
        [(make_timestamp(0), 3, 2, 10, 11, make_timestamp(5), make_timestamp(3))],
    ),
    "field_completeness": Example(
        make_feed_tables(
            bar(sector="S", dividend=0.0),
            bar(sector=" "),
            bar(dividend=math.inf),
            bar(sector="S", volume=-1),
        ),
        "month_start field records null_values unusable_values complete_share",
        [
            (date(2024, 6, 1), "dividend", 4, 2, 1, 0.25),
            (date(2024, 6, 1), "sector", 4, 1, 1, 0.5),
            (date(2024, 6, 1), "volume", 4, 0, 0, 1),
        ],
        "field IN ('dividend', 'sector', 'volume')",
    ),
    "warehouse_stats": Example(
        {
            "fact_stock_prices": [
                make_fact(1, 1, 0),
                make_fact(2, 1, 0),
                make_fact(3, 99, 0),
            ],
            "dim_ticker": [version(1, "A"), version(2, "A"), version(3, "B", 0, 1)],
            "dim_date": make_date_rows(0, 1, 2, 3),
        },
        "total_price_records active_tickers date_range",
        [(3, 2, 4)],
    ),
    "star_rollup": Example(
        {
            "fact_stock_prices": [
                make_fact(1, 1, 0, 11, 1),
                make_fact(2, 2, 100, 13, 2),
                make_fact(3, 99, 0),
            ],
            "dim_ticker": [version(1, "A", 0, 50), version(2, "A", 50)],
            "dim_date": make_date_rows(0, 100),
            "dim_time": [(1, 16, 0, "1mo")],
        },
        "depth sector year quarter facts tickers total_volume traded_value avg_return",
        [
            (0, None, None, None, 2, 1, 3, 37, 20),
            (1, "S", None, None, 2, 1, 3, 37, 20),
            (2, "S", 2024, None, 2, 1, 3, 37, 20),
            (3, "S", 2024, 1, 1, 1, 1, 11, 10),
            (3, "S", 2024, 2, 1, 1, 2, 26, 30),
        ],
    ),
    "facts_point_in_time": Example(
        {
            "fact_stock_prices": [
                make_fact(offset, 1, offset) for offset in (0, 1, 2, 4, 9)
            ],
            "dim_ticker": [version(1, "A", 1, 3, "Old"), version(2, "A", 2, 4, "New")],
            "dim_date": make_date_rows(0, 1, 2, 4),
        },
        "fact_id valid_key sector key_differs",
        [
            (0, None, None, False),
            (1, 1, "Old", False),
            (2, 2, "New", True),
            (4, None, None, False),
        ],
    ),
    "ticker_history_audit": Example(
        {
            "dim_ticker": [
                *(
                    version(1, "A", 0, 5),
                    version(2, "A", 4, 6, None),
                    version(3, "A", 7, None, None),
                ),
                *(version(4, "B", 0, 5), version(5, "B", 5)),
            ]
        },
        "ticker_symbol versions current_rows overlap_count hole_count sector_changes is_sound",
        [("A", 3, 1, 1, 1, 1, False), ("B", 2, 1, 0, 0, 0, True)],
    ),
    "missing_trading_days": Example(
        {
            "fact_stock_prices": [
                make_fact(1, 1, 1),
                make_fact(2, 2, 8),
                make_fact(3, 2, 10),
                make_fact(4, 99, 4),
            ],
            "dim_ticker": [version(1, "A", 0, 5), version(2, "A", 5)],
            "dim_date": make_date_rows(0, 1, 4, 7, 8, 9, 10, 11),
        },
        "gap_start gap_end missing_days",
        [(day(4), day(7), 2), (day(9), day(9), 1)],
    ),
    "warehouse_reconciliation": Example(
        {
            "fact_stock_prices": [
                make_fact(1, 1, 0),
                make_fact(2, 1, 0, 12),
                make_fact(3, 1, 1, volume=7),
                make_fact(4, 1, 3),
            ],
            "vendor_history": [
                make_quote(0, "A", 0, 11.0),
                *(make_quote(1 + n, "A", n) for n in (0, 1, 2, 5)),
                make_quote(9, "B", 0),
            ],
            "dim_ticker": [version(1, "A")],
            "dim_date": make_date_rows(0, 1, 2, 3),
        },
        "symbol matching_days differing_days vendor_only_days stored_only_days",
        [("A", 1, 1, 1, 1), ("B", 0, 0, 1, 0)],
    ),
    # Facts 1 and 2 map to version 1 and fact 3 to version 3. Fact 4 has no dim_date match, so it uses its merged version.
    "warehouse_history_repair": Example(
        {
            "fact_stock_prices": [
                make_fact(1, 3, 0),
                make_fact(2, 1, 2),
                make_fact(3, 1, 5),
                make_fact(4, 2, 9),
                make_fact(5, 99, 0),
            ],
            "dim_ticker": [
                version(1, "A", 1, 2),
                version(2, "A", 1),
                version(3, "A", 5, 6),
            ],
            "dim_date": make_date_rows(0, 2, 5),
        },
        "ticker_key version_no end_date is_current rows_merged facts facts_moved",
        [(1, 1, day(5), False, 1, 3, 2), (3, 2, None, True, 0, 1, 1)],
    ),
    # Trade 1 enters at 20, has closing equity of 1.5 then 0.05, and exits at 25. Trade 2 enters at 10 and is still open at 8.
    "crossover_backtest": Example(
        make_feed_tables(
            *bars("A", [100] * 29 + [171]),
            *(
                bar("A", 30, 30.0, 20.0),
                bar("A", 31, 1.0, 5.0),
                bar("A", 32, 300.0, 25.0),
                bar("A", 33, 8.0, 10.0),
            ),
            *bars("SHORT", [10] * 30),
        ),
        "days trades winning_trades strategy_return hold_return max_drawdown",
        [(4, 2, 1, 0, -0.6, 0.05 / 1.5 - 1)],
    ),
    # Covers a 2:1 split, one corrected to 5:1, one cancelled, one after the last bar, and one with an invalid ratio.
    "split_adjusted_bars": Example(
        {
            "traded_bars": [
                (n, "A.X", make_timestamp(n, 23), 100.0, 100.0, 100.0, 100.0, 3, 1.0)
                for n in (0, 1, 1, 4)
            ],
            "corporate_actions": [
                (n, "A.X", NOON, day(offset), ratio)
                for n, (offset, ratio) in enumerate(
                    [(1, 2), (4, 4), (4, 5), (2, 3), (2, 1), (5, 7), (1, 0)]
                )
            ],
        },
        "bar_id split_factor close_price volume dividend",
        [(0, 10, 10, 30, 0.1), (1, 5, 20, 15, 0.2), (4, 1, 100, 3, 1)],
    ),
    "dashboard_publish": Example(
        {
            "vendor_history": [
                make_quote(1, "A", 0, 11.0),
                make_quote(2, "A", 1, 11.01),
                make_quote(3, "A", 1, 9.99),
            ]
        },
        "bin_no bin_start bars last_close data_points last_return",
        [(-1, -0.5, 1, 9.99, 3, -0.1), (20, 10, 2, 9.99, 3, -0.1)],
        "period_code = '1y'",
    ),
    # After the gap between runs, day 5 falls outside the one-month lookback window.
    "standing_watchlist_cycle": Example(
        {
            "dim_ticker": [version(1, " a"), version(2, "GONE", 0, 1)],
            "vendor_history": [
                *(make_quote(n, "A", n) for n in (0, 1, 5, 40, 50, 51)),
                make_quote(99, "GONE", 0),
            ],
            "scheduler_calls": [
                (n, n, "load", call_time, 1, 500)
                for n, call_time in enumerate(
                    [make_timestamp(1, 9), make_timestamp(1, 8), make_timestamp(50)]
                )
            ],
        },
        "ticker_symbol trade_day run_id",
        [("A", day(0), 1), ("A", day(1), 1), ("A", day(40), 2), ("A", day(50), 2)],
    ),
    "service_latency": Example(
        {
            "scheduler_calls": [
                (
                    100 * offset + n,
                    n,
                    "load",
                    make_timestamp(offset),
                    5,
                    500 if n < failures else 200,
                )
                for offset, failures in enumerate([0, 9, 50])
                for n in range(50)
            ]
        },
        "failed_calls median_ms health",
        [(0, 5, "healthy"), (9, 5, "degraded"), (50, 5, "unhealthy")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently because a single small job leaves cores idle."""
    jobs = get_full_table_jobs()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        tables, columns, _, where = EXAMPLES[name]
        return collect_sorted(
            jobs[name](spark, write_input_tables(base_dir / name, **tables)).filter(
                where
            ),
            *columns.split(),
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_example, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert list(map(to_approx_row, results[name].result())) == EXAMPLES[name].expected
