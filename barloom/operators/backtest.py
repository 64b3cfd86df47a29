"""Backtest a moving-average crossover strategy on daily candles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns
from barloom.functions.numbers import finite
from barloom.scaling.series import IS_LAST, POSITION, Series

# The short moving average must exceed the long one by this factor, so rounding error cannot open a trade on a flat price.
_MIN_CROSSOVER_RATIO = 1.000000001


def backtest_crossovers(
    candles: DataFrame, short_days: int, long_days: int
) -> DataFrame:
    """Return per-ticker results of holding a position only while the short moving average is above the long one.

    Trades execute at the open, using signals from earlier closes only. Costs, dividends and interest are ignored.
    """
    if not 0 < short_days < long_days:
        raise ValueError(
            f"need 0 < short_days < long_days; got {short_days} and {long_days}"
        )
    series = Series.bounded(
        candles.filter("open_price > 0 AND close_price > 0"), ["ticker"], ["trade_day"]
    )
    short_ma, long_ma = (
        f"avg(close_price) OVER {series.window(length)}"
        for length in (short_days, long_days)
    )
    positions = series.rolling(
        long_days + 1,
        {
            "signal": f"{POSITION} >= {long_days} AND {short_ma} > {_MIN_CROSSOVER_RATIO}D * {long_ma}"
        },
        {
            "holds": f"lag(signal, 1, false) OVER {series.window()}",
            "held": f"lag(signal, 2, false) OVER {series.window()}",
        },
        {
            "bought_at": f"last(IF(holds AND NOT held, open_price, NULL)) IGNORE NULLS OVER {series.window()}",
            "worth_before": f"IF(held, lag(close_price) OVER {series.window()}, open_price)",
            "worth": "IF(holds, close_price, open_price)",
        },
    )
    equity_curve = positions.compounded(
        "equity", "worth / worth_before", peak="peak"
    ).rows.filter(f"{POSITION} > {long_days}")
    return equity_curve.groupBy("ticker").agg(
        *to_agg_columns(
            days="count(*)",
            trades="count_if(holds AND NOT held)",
            winning_trades=f"count_if(IF(holds, {IS_LAST}, held) AND worth > bought_at)",
            strategy_return=finite("max_by(equity, trade_day) - 1"),
            hold_return=finite(
                "max_by(close_price, trade_day) / min_by(open_price, trade_day) - 1"
            ),
            max_drawdown=finite("min(equity / greatest(peak, 1) - 1)"),
        )
    )
