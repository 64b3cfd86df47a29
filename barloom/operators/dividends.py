"""Compute dividend yield and reinvestment returns from the vendor's quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.numbers import finite, is_finite
from barloom.operators.extraction import get_latest_profiles
from barloom.scaling.numbering import first_per_key
from barloom.scaling.series import Series


def compute_trailing_dividends(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return trailing twelve-month dividends as of each symbol's latest quote, with the vendor's stated rate."""
    trailing_dividends = (
        _daily_closes(history)
        .withColumns(
            to_column_map(last_date="max(trade_date) OVER (PARTITION BY symbol)")
        )
        .filter("trade_date > add_months(last_date, -12)")
        .groupBy("symbol", "last_date")
        .agg(
            *to_agg_columns(
                last_close="max_by(close_price, trade_date)",
                payments="count_if(dividend > 0)",
                paid="sum(dividend)",
            )
        )
        .withColumns(to_column_map(yield_pct="paid / last_close * 100"))
    )
    return trailing_dividends.join(
        get_latest_profiles(profiles).selectExpr(
            "symbol", "dividend_rate AS stated_rate"
        ),
        "symbol",
        "left",
    )


def reinvest_dividends(history: DataFrame) -> DataFrame:
    """Compute ``shares`` and ``holding_value`` for one initial share, reinvesting each dividend at that day's close."""
    closes = _daily_closes(history)
    series = Series.bounded(closes, ["symbol"], ["trade_date"])
    compounded = series.compounded("shares", "1 + dividend / close_price").rows
    holding_exprs = to_select_exprs(
        shares=finite("shares"), holding_value=finite("shares * close_price")
    )
    return compounded.selectExpr(*closes.columns, *holding_exprs)


def _daily_closes(history: DataFrame) -> DataFrame:
    """Return the latest quote with a valid close per symbol and day, which bounds each symbol's row count."""
    valid_quotes = history.filter(f"close_price > 0 AND {is_finite('close_price')}")
    dividend = f"IF(dividends > 0 AND {is_finite('dividends')}, dividends, 0D)"
    latest_quotes = first_per_key(
        valid_quotes, ["symbol", "trade_date"], "quote_id DESC"
    )
    return latest_quotes.selectExpr(
        "symbol", "trade_date", "close_price", f"{dividend} AS dividend"
    )
