"""Detect moving average crossovers, RSI episodes and drawdowns in a ticker's history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.operators.candles import DAILY_WINDOW_SPEC
from barloom.operators.feed import Feed
from barloom.operators.indicators import apply_with_indicators
from barloom.scaling.series import IS_LAST, MAX, POSITION, SUM, Series


def find_crossovers(feed: Feed) -> DataFrame:
    """Find bars where the short moving average crosses the long one. Equal averages do not count as a crossover."""

    def detect_crossovers(series: Series) -> DataFrame:
        with_sign = series.derive(_side="int(sign(ma_7 - ma_30))")
        # Forward-fill the last non-zero sign across bars where the two averages are equal.
        forward_filled = with_sign.running(
            "_stand", MAX, f"IF(_side <> 0, struct({POSITION}, _side), NULL)"
        )
        with_prev_sign = forward_filled.rolling(
            1, {"_side_before": f"lag(_stand._side) OVER {series.window()}"}
        )
        return with_prev_sign.rows.filter("_side = -_side_before").selectExpr(
            "record_id",
            "ticker",
            "bar_time",
            "IF(_side > 0, 'up', 'down') AS direction",
            "ma_7",
            "ma_30",
        )

    return apply_with_indicators(feed, detect_crossovers)


def rsi_episodes(feed: Feed) -> DataFrame:
    """Group consecutive bars that are all overbought or all oversold into episodes."""
    in_episode = "zone IN ('overbought', 'oversold')"

    def aggregate_episodes(series: Series) -> DataFrame:
        with_prev_zone = series.rolling(
            1, {"_zone_before": f"lag(zone) OVER {series.window()}"}
        )
        with_episode_no = with_prev_zone.running(
            "episode_no",
            SUM,
            f"IF({in_episode} AND zone IS DISTINCT FROM _zone_before, 1, 0)",
        )
        return (
            with_episode_no.rows.filter(in_episode)
            .groupBy("ticker", "episode_no", "zone")
            .agg(
                *to_agg_columns(
                    start_time="min(bar_time)",
                    end_time="max(bar_time)",
                    bars="count(*)",
                    extreme_rsi="IF(zone = 'overbought', max(rsi_14), min(rsi_14))",
                    is_open=f"bool_or({IS_LAST})",
                )
            )
        )

    return apply_with_indicators(feed, aggregate_episodes)


def drawdown_episodes(candles: DataFrame) -> DataFrame:
    """Group consecutive days that close below the running peak into episodes, with peak, trough and recovery dates."""
    cumulative_window = f"{DAILY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING"
    next_day = f"lead(trade_day) OVER ({DAILY_WINDOW_SPEC})"
    return (
        candles.withColumns(
            to_column_map(
                peak=f"max(close_price) OVER ({cumulative_window})", next_day=next_day
            )
        )
        .withColumns(
            to_column_map(
                peak_day=f"max(IF(close_price = peak, trade_day, NULL)) OVER ({cumulative_window})"
            )
        )
        .filter("close_price < peak")
        .groupBy("ticker", "peak_day")
        .agg(
            *to_agg_columns(
                trough_day="min(struct(close_price, trade_day)).trade_day",
                recovery_day="max_by(next_day, trade_day)",
                depth="try_divide(min(close_price) - max(peak), max(peak))",
                days_under="count(*)",
            )
        )
    )
