"""Rolling technical indicators. Windows are measured in bars, not days, and end at the current bar."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barloom.config import DEFAULT_CONFIG, TransformConfig
from barloom.functions.numbers import percent_change, round_result
from barloom.operators.feed import Feed
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.series import LENGTH, POSITION, Series

INDICATOR_COLUMNS = [
    "ma_7",
    "ma_30",
    "volatility_7",
    "volatility_30",
    "price_change_pct",
    "price_vs_ma7",
    "price_vs_ma30",
    "volume_ma_7",
    "volume_trend",
    "rsi_14",
]

# Input columns required to compute the indicators.
INDICATOR_INPUTS = ["close_price", "volume", "daily_return"]

# Inclusive RSI thresholds for the overbought and oversold zones.
OVERBOUGHT = 70
OVERSOLD = 30


def with_indicators(
    series: Series,
    batch_size: str | int = LENGTH,
    config: TransformConfig = DEFAULT_CONFIG,
) -> Series:
    """Add the ``INDICATOR_COLUMNS`` and the chart columns ``volatility_pct``, ``volume_direction`` and ``zone``.

    Indicators are null unless the series has at least ``config.short_period`` bars and its batch has more than that.
    ``batch_size`` is the batch's bar count, as an integer or SQL expression. It defaults to the series length.
    """
    short_period = config.short_period
    long_period = config.long_period
    volatility_window = config.volatility_window
    rsi_period = config.rsi_period

    def over_full_window(agg_expr: str, window_size: int) -> str:
        return f"IF({POSITION} >= {window_size}, {agg_expr} OVER {series.window(window_size)}, NULL)"

    rolling_stats = series.rolling(
        config.lookback,
        {
            "_previous": f"lag(close_price) OVER {series.window()}",
            "_fraction": "daily_return / 100",
        },
        {
            "_gain": "greatest(close_price - _previous, 0D)",
            "_loss": "greatest(_previous - close_price, 0D)",
        },
        {
            "_short_mean": f"avg(close_price) OVER {series.window(short_period)}",
            "_long_mean": over_full_window("avg(close_price)", long_period),
            "_short_deviation": f"stddev_samp(_fraction) OVER {series.window(short_period)}",
            "_slow_deviation": over_full_window(
                "stddev_samp(_fraction)", volatility_window
            ),
            "_volume_mean": f"avg(volume) OVER {series.window(short_period)}",
            "_gains": over_full_window("sum(_gain)", rsi_period),
            "_losses": over_full_window("sum(_loss)", rsi_period),
        },
    )
    indicator_exprs = {
        "ma_7": "_short_mean",
        "ma_30": "_long_mean",
        "volatility_7": "_short_deviation",
        "volatility_30": "_slow_deviation",
        "price_change_pct": percent_change("close_price", "_previous"),
        "price_vs_ma7": percent_change("close_price", "_short_mean"),
        "price_vs_ma30": percent_change("close_price", "_long_mean"),
        "volume_ma_7": "_volume_mean",
        "volume_trend": percent_change("volume", "_volume_mean"),
        "rsi_14": "100 * try_divide(_gains, _gains + _losses)",
    }
    has_enough_bars = f"{LENGTH} >= {short_period} AND {batch_size} > {short_period}"
    masked = rolling_stats.derive(
        **{
            name: f"IF({has_enough_bars}, {expr}, NULL)"
            for name, expr in indicator_exprs.items()
        }
    )
    return masked.derive(
        **{name: round_result(name) for name in INDICATOR_COLUMNS}
    ).derive(
        volatility_pct="volatility_7 * 100",
        volume_direction="IF(close_price < _previous, 'down', 'up')",
        zone=(
            f"CASE WHEN rsi_14 >= {OVERBOUGHT} THEN 'overbought' WHEN rsi_14 <= {OVERSOLD} THEN 'oversold' "
            "WHEN rsi_14 IS NOT NULL THEN 'neutral' END"
        ),
    )


def apply_with_indicators(
    feed: Feed,
    transform: Callable[[Series], DataFrame],
    extra_columns: Sequence[str] = (),
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply ``transform`` to each ticker's bars, including their indicators and ``extra_columns``.

    Window expressions for indicators that ``transform`` does not use are never evaluated.
    """
    batch_size, _ = run_concurrently(
        feed.records.sparkSession,
        lambda: feed.count_up_to(config.short_period + 1),
        lambda: feed.hot_tickers,
    )
    required_columns = list(dict.fromkeys([*INDICATOR_INPUTS, *extra_columns]))
    return feed.per_ticker(
        required_columns,
        lambda series: transform(with_indicators(series, batch_size, config)),
    )
