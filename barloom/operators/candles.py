"""Aggregate bars into candles: one canonical OHLCV row per ticker and day, week or month.

A ticker has at most one candle per calendar day, regardless of its bar count. Computations on candles can
therefore use windows partitioned by ticker without skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import second_of_day, trading_session, utc_day
from barloom.operators.bar_metrics import TYPICAL_PRICE, with_daily_return
from barloom.scaling.hot_keys import HotKeys, repartition_for_window
from barloom.sources.schemas import PRICES

DAILY_WINDOW_SPEC = "PARTITION BY ticker ORDER BY trade_day"


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Return the latest record per ticker and bar time. Partial aggregation deduplicates each task before the shuffle."""
    latest_exprs = {
        name: f"max_by({name}, record_id)"
        for name in bars.columns
        if name not in ("ticker", "bar_time")
    }
    return bars.groupBy("ticker", "bar_time").agg(*to_agg_columns(**latest_exprs))


def daily_candles(bars: DataFrame, hot_tickers: HotKeys) -> DataFrame:
    """Aggregate deduplicated bars into one candle per ticker and UTC day, with company fields from the day's last bar.

    Most tickers have about one bar per candle, so map-side aggregation would not help. They are shuffled once,
    by ticker, into partitions of bounded size that downstream per-ticker operations can reuse.
    Hot tickers are first reduced to one bar per day by distributed aggregations.
    """
    day_exprs = to_select_exprs(trade_day=utc_day("bar_time"), bars="1L")
    bars = bars.selectExpr(
        "record_id",
        "ticker",
        "bar_time",
        *day_exprs,
        *PRICES,
        "volume",
        "sector",
        "market_cap",
    )
    if hot_tickers:
        regular_bars, hot_bars = hot_tickers.separate(bars)
        bars = regular_bars.unionByName(_aggregate_by_day(deduplicate_bars(hot_bars)))
    bars = repartition_for_window(bars, ["ticker"], hot_tickers.all_rows)
    # Including the day in the ordering lets the daily aggregation reuse the window's sort.
    is_superseded = (
        f"lead(bar_time) OVER ({DAILY_WINDOW_SPEC}, bar_time, record_id) <=> bar_time"
    )
    deduplicated = bars.withColumns(to_column_map(superseded=is_superseded)).filter(
        "NOT superseded"
    )
    return with_daily_return(
        _aggregate_by_day(deduplicated).drop("record_id", "bar_time")
    )


def resample(candles: DataFrame) -> DataFrame:
    """Resample daily candles to weekly (``1W``, starting Monday) and monthly (``1M``) candles in one pass."""
    grains = "stack(2, '1W', trunc(trade_day, 'week'), '1M', trunc(trade_day, 'month')) AS (grain, period_start)"
    return (
        candles.selectExpr("*", grains)
        .groupBy("ticker", "grain", "period_start")
        .agg(*to_agg_columns(**_candle_agg_exprs("trade_day"), days="count(*)"))
    )


def session_activity(bars: DataFrame) -> DataFrame:
    """Compute volume and VWAP per ticker, day and trading session from intraday bars."""
    seconds = second_of_day("bar_time")
    daily_volume = "sum(double(volume)) OVER (PARTITION BY ticker, trade_day)"
    return (
        deduplicate_bars(bars.filter(f"{seconds} > 0"))
        .withColumns(
            to_column_map(
                trade_day=utc_day("bar_time"),
                trading_session=trading_session(f"{seconds} DIV 60"),
            )
        )
        .groupBy("ticker", "trade_day", "trading_session")
        .agg(
            *to_agg_columns(
                bars="count(*)",
                volume="try_sum(volume)",
                avg_price=f"try_divide(sum({TYPICAL_PRICE} * volume), sum(double(volume)))",
            )
        )
        .withColumns(to_column_map(volume_share=f"try_divide(volume, {daily_volume})"))
    )


def _aggregate_by_day(bars: DataFrame) -> DataFrame:
    last_bar_exprs = {
        name: f"max_by({name}, bar_time)"
        for name in ("record_id", "bar_time", "sector", "market_cap")
    }
    agg_columns = to_agg_columns(
        **_candle_agg_exprs("bar_time"), bars="sum(bars)", **last_bar_exprs
    )
    return bars.groupBy("ticker", "trade_day").agg(*agg_columns)


def _candle_agg_exprs(time_column: str) -> dict[str, str]:
    return {
        "open_price": f"min_by(open_price, {time_column})",
        "high_price": "max(high_price)",
        "low_price": "min(low_price)",
        "close_price": f"max_by(close_price, {time_column})",
        "volume": "try_sum(volume)",
    }
